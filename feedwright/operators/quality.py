"""Data-quality assertions: not-null and unique, with their failing rows.

Each relation is checked with one aggregate (one scan) however many columns are asserted,
and every check runs even when others fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["relation", "column_name", "check_name", "failures", "passed"]


def not_null_counts(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: (relation, column_name, failures, passed)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("failures"))
        for i, c in enumerate(columns)
    ])
    return (counts.select(F.inline(pairs))
            .select(F.lit(relation).alias("relation"), "column_name", "failures",
                    (F.col("failures") == 0).alias("passed")))


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts; empty means unique."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def unique_check(df: DataFrame, relation: str, column: str) -> DataFrame:
    """One row: the number of distinct non-NULL values occurring more than once."""
    dup = duplicate_values(df, column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    return dup.select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
                      F.lit("unique").alias("check_name"), "failures",
                      (F.col("failures") == 0).alias("passed"))


def with_check_name(not_null: DataFrame) -> DataFrame:
    return not_null.select("relation", "column_name", F.lit("not_null").alias("check_name"),
                           "failures", "passed")
