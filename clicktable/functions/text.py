"""String expressions with Python-like whitespace rules.

Spark's one-argument ``trim`` only removes spaces, and ``split`` on a string
with leading blanks yields an empty first element.  The text formats treat
space, tab, CR and LF alike, so stripping uses ``btrim`` with that character
set (native and cheap, no regular expression).  Regular expressions anchor with ``\\A`` / ``\\z``
(``$`` would also match before a final line break).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four white-space characters the text formats recognise.
WS_CHARS = " \t\r\n"
WS = r"[ \t\r\n]"
# Integers between white space, for regular expressions of Arrow, which take linear time.
INTEGERS = rf"\A(?:[+-]?[0-9]+(?:{WS}+|\z))*\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing space, tab, CR and LF."""
    return F.btrim(col, F.lit(WS_CHARS))


def is_integer_text(col: Column) -> Column:
    """True when the text is an optional sign followed by ASCII digits."""
    return col.rlike(r"\A[+-]?[0-9]+\z")
