"""Missing-value tests and strict decimal-number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, point and exponent, such as 1.5e+00.
# NaN, inf, "1,5", a lone "-" and words do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_missing(c: Column | str) -> Column:
    """True when a double is null or NaN (Spark keeps the two apart)."""
    if isinstance(c, str):
        c = F.col(c)
    return c.isNull() | F.isnan(c)


def is_present(c: Column | str) -> Column:
    """True when a double is neither null nor NaN."""
    return ~is_missing(c)


def all_present(cols: list[str]) -> Column:
    """True when none of ``cols`` is null or NaN."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & is_present(name)
    return cond
