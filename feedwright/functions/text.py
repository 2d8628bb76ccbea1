"""Text forms of numbers and timestamps that other systems can reproduce exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Double.toString form in scientific notation, e.g. 1.25E-4 or -3.5E7.
_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(col: Column | str) -> Column:
    """Shortest round-trip decimal text with at least one fractional digit.

    47.375 gives '47.375', 2 gives '2.0', 1e-4 gives '0.0001', -0.0 gives '0.0', NaN gives
    'NaN'. Spark prints doubles below 1e-3 or from 1e7 up in scientific notation; those are
    rewritten as plain decimals from their digits and exponent, without any rounding.
    """
    d = _col(col).cast("double")
    s = d.cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    digits_raw = F.concat(F.regexp_extract(s, _SCI, 2), F.regexp_extract(s, _SCI, 3))
    digits = F.regexp_replace(digits_raw, r"(\d)0+$", "$1")
    exp = F.regexp_extract(s, _SCI, 4).cast("int")
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole_len = exp + 1
    large = F.when(
        n <= whole_len,
        F.concat(sign, digits, F.repeat(F.lit("0"), whole_len - n), F.lit(".0")),
    ).otherwise(
        F.concat(sign, F.substr(digits, F.lit(1), whole_len), F.lit("."),
                 F.substr(digits, whole_len + 1))
    )
    plain = F.when(~s.rlike(_SCI), s).when(exp < 0, small).otherwise(large)
    return F.when(d == 0, F.lit("0.0")).otherwise(plain)


def iso_utc_text(ts: Column | str) -> Column:
    """A UTC timestamp as 'YYYY-MM-DDTHH:MM:SS.ffffff+00:00' (session time zone UTC)."""
    return F.concat(F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def second_text(ts: Column | str) -> Column:
    """A timestamp as 'YYYY-MM-DD HH:MM:SS'."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")
