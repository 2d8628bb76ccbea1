"""Dashboard reads: listings, series, preview and profile of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREVIEW_MIN, PREVIEW_MAX, PREVIEW_DEFAULT = 50, 2000, 500


def mart_listing(mart: DataFrame) -> DataFrame:
    """The mart, newest day first, NULL days last."""
    return mart.orderBy(F.col("event_date").desc_nulls_last())


def temperature_series(mart: DataFrame) -> DataFrame:
    """Daily high and low per place as (metric, value) pairs, oldest day first."""
    long = mart.select(
        "event_date", "latitude", "longitude",
        F.explode(F.array(
            F.struct(F.lit("max_temperature_2m").alias("metric"),
                     F.col("max_temperature_2m").alias("value")),
            F.struct(F.lit("min_temperature_2m").alias("metric"),
                     F.col("min_temperature_2m").alias("value")),
        )).alias("point"),
    ).select("event_date", "latitude", "longitude", "point.metric", "point.value")
    return long.orderBy(F.col("event_date").asc_nulls_last())


def precipitation_series(mart: DataFrame) -> DataFrame:
    """Daily total precipitation per place, oldest day first."""
    return (mart.select("event_date", "latitude", "longitude", "total_precipitation")
            .orderBy(F.col("event_date").asc_nulls_last()))


def table_preview(df: DataFrame, n: int = PREVIEW_DEFAULT) -> DataFrame:
    """Any ``n`` rows of the table (50 to 2000), all columns; the limit is pushed to the scan."""
    if not PREVIEW_MIN <= n <= PREVIEW_MAX:
        raise ValueError(f"preview size must be between {PREVIEW_MIN} and {PREVIEW_MAX}, got {n}")
    return df.limit(n)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type name, and the table's row count."""
    spark = df.sparkSession
    columns = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    total = df.agg(F.count(F.lit(1))).scalar()
    return columns.withColumn("total_rows", total).orderBy("position")
