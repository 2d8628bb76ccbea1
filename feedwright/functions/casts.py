"""Lenient casts: a bad value becomes NULL instead of failing the job.

Spark's ANSI ``try_cast`` is close but not what a feed needs: it accepts ``1d`` as a double,
truncates ``85.6`` to 85 and refuses ``'85.0'`` as a bigint. These expressions guard the text
with a number pattern first, round integer columns half away from zero and turn NaN into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optionally signed integer text.
INTEGER_PATTERN = r"^[+-]?\d+$"
# Optionally signed decimal number text, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Cell text treated as missing in uploaded files (compared lower-cased, trimmed).
NA_TOKENS = ["na", "n/a", "null", "nan"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(col: Column | str) -> Column:
    """NULL for NaN, the value otherwise (for double columns)."""
    c = _col(col)
    return F.when(~F.isnan(c), c)


def text_to_double(col: Column | str) -> Column:
    """Decimal text to double; anything else (including NaN text) gives NULL."""
    text = F.trim(_col(col))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def text_to_bigint(col: Column | str) -> Column:
    """Integer text exactly; other decimal text rounded half away from zero; else NULL."""
    text = F.trim(_col(col))
    exact = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    rounded = F.when(text.rlike(DECIMAL_PATTERN),
                     F.round(text.try_cast("double"), 0).try_cast("bigint"))
    return F.coalesce(exact, rounded)


def whole_number(col: Column | str) -> Column:
    """The 64-bit integer that decimal text states exactly (7, 7.00, 1.2e3); NULL for other text.

    Works on the digits, since a double would round long numbers.
    """
    text = _col(col)

    def part(i: int) -> Column:
        return F.regexp_extract(text, r"^([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$", i)

    written = F.concat(part(2), part(3))
    digits = F.regexp_replace(written, "0+$", "")
    exponent = F.when(part(4) == "", F.lit(0)).otherwise(part(4).try_cast("int")).cast("bigint")
    zeros = exponent - F.length(part(3)) + F.length(written) - F.length(digits)
    exact = (F.when(digits == "", F.lit(0).cast("bigint"))
             .when(zeros.between(0, 18), F.concat(part(1), digits, F.repeat(F.lit("0"), zeros.cast("int"))).try_cast("bigint")))
    return F.when(text.rlike(DECIMAL_PATTERN), exact)


def lenient(df: DataFrame, name: str, target: str) -> Column:
    """Cast column ``name`` of ``df`` to ``target`` ('double', 'bigint' or 'string') leniently.

    The expression is chosen from the column's current type, so typed columns are not
    round-tripped through text.
    """
    source = df.schema[name].dataType
    c = F.col(name)
    if target == "string":
        return c.cast("string")
    if target == "double":
        if isinstance(source, T.StringType):
            return text_to_double(c)
        if isinstance(source, (T.DoubleType, T.FloatType)):
            return nan_to_null(c.cast("double"))
        return c.try_cast("double")
    if target == "bigint":
        if isinstance(source, T.StringType):
            return text_to_bigint(c)
        if isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
            return F.when(~F.isnan(c.cast("double")), F.round(c, 0).try_cast("bigint"))
        return c.try_cast("bigint")
    raise ValueError(f"unsupported lenient target type {target!r}")


def na_to_null(col: Column | str) -> Column:
    """NULL for an empty cell or an NA token (NA, N/A, null, NaN in any case, trimmed)."""
    c = _col(col)
    token = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when((c != "") & ~token.isin(NA_TOKENS), c)
