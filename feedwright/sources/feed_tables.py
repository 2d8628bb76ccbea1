"""The feed's landed tables, read from a source folder.

A source folder holds one Parquet table per name: ``weather_raw`` (the raw weather table with
its load columns), ``forecast_responses`` (landed service responses), ``upload_files`` (files
posted for ingest), ``data_files`` (a listing of warehouse files) and ``locations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("weather_raw", "forecast_responses", "upload_files", "data_files", "locations")


def feed_table_path(source_dir: str, name: str) -> str:
    if name not in FEED_TABLES:
        raise ValueError(f"unknown feed table {name!r}")
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_table_path(source_dir, name))
