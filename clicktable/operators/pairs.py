"""Two-field ``number,word`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.functions.text import strip_ws


def parse_pairs(lines: DataFrame, key: str | None = "line_id", line_col: str = "line") -> DataFrame:
    """Accepted lines as ``key, c1 bigint, c2 string`` (no key column when ``key`` is None).

    A line (stripped of space, tab, CR and LF) must hold exactly one comma;
    ``c1`` is the stripped text before it, an optional sign and digits that
    fit a signed 64-bit integer; ``c2`` is the stripped text after it (may be
    empty).  Other lines are dropped.
    """
    s = strip_ws(F.col(line_col))
    parts = F.split(s, ",")
    number = strip_ws(F.try_element_at(parts, F.lit(1)))
    word = strip_ws(F.try_element_at(parts, F.lit(2)))
    keys = [F.col(key)] if key else []
    staged = lines.select(
        *keys,
        F.size(parts).alias("_n"),
        number.alias("_num"),
        word.alias("c2"),
    )
    ok = (F.col("_n") == 2) & F.col("_num").rlike(r"\A[+-]?[0-9]+\z") & F.col("_num").try_cast("bigint").isNotNull()
    return staged.filter(ok).select(*keys, F.col("_num").try_cast("bigint").alias("c1"), "c2")
