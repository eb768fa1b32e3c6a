"""Packed-token arithmetic.

A token is the decimal text of ``slot * 2**54 + value``.  Tokens are
unbounded integers in the text; only those in ``[0, 2**64)`` carry a slot
(below 1024) and a 54-bit value.  ANSI casts of such numbers to ``long``
overflow for slots of 512 and more, so the arithmetic runs on
``decimal(20, 0)``, which holds every 20-digit number exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_BITS = 54
VALUE_SPAN = 1 << VALUE_BITS  # 2**54
VALUE_MASK = VALUE_SPAN - 1
MAX_TOKEN_TEXT = str((1 << 64) - 1)  # largest token that carries a slot


def token_digits(token: Column) -> Column:
    """Magnitude digits of an integer text, without sign or leading zeros ('0' for zero)."""
    stripped = F.regexp_replace(token, r"\A[+-]?0*", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def token_in_range(token: Column) -> Column:
    """True when the integer text lies in ``[0, 2**64)``."""
    digits = token_digits(token)
    negative = token.startswith("-") & (digits != "0")
    short = F.length(digits) < len(MAX_TOKEN_TEXT)
    same_len = (F.length(digits) == len(MAX_TOKEN_TEXT)) & (digits <= F.lit(MAX_TOKEN_TEXT))
    return ~negative & (short | same_len)


def _token_decimal(token: Column) -> Column:
    return token_digits(token).try_cast("decimal(20,0)")


def token_slot(token: Column) -> Column:
    """Bits above 54 of an in-range token as int; null otherwise.

    Tokens below 2**63 take a cheap ``bigint`` path; only larger ones (slots
    512 to 1023, or out of range) go through ``decimal(20, 0)``.
    """
    n = token.try_cast("bigint")
    dec = _token_decimal(token)
    wide = F.when(token_in_range(token), F.floor(dec / F.lit(VALUE_SPAN)).cast("int"))
    return F.when(n.isNull(), wide).when(n >= 0, F.shiftright(n, VALUE_BITS).cast("int"))


def token_value(token: Column) -> Column:
    """Low 54 bits of an in-range token as bigint; null otherwise."""
    n = token.try_cast("bigint")
    dec = _token_decimal(token)
    wide = F.when(token_in_range(token), (dec % F.lit(VALUE_SPAN)).cast("bigint"))
    return F.when(n.isNull(), wide).when(n >= 0, n.bitwiseAND(F.lit(VALUE_MASK)))


def pack_token(slot: Column, value: Column) -> Column:
    """Inverse of unpacking: ``slot * 2**54 + value`` as decimal text.

    Slots of 512 and more overflow a signed long, so the sum is formed on
    ``decimal(20, 0)``.
    """
    dec = slot.cast("decimal(20,0)") * F.lit(VALUE_SPAN).cast("decimal(20,0)") + value.cast("decimal(20,0)")
    return dec.cast("decimal(20,0)").cast("string")
