"""Jobs over table history and warehouse listings, taking ``(spark, source_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators.rollup import daily_rollup
from feedwright.plans import weather
from feedwright.sources import listing
from feedwright.sources.feed_tables import feed_table_path, read_feed_table
from feedwright.sources.raw_files import register_source_view
from feedwright.tables import store

RAW_VIEW = "raw_weather_events"
DEFAULT_AS_OF = dt.datetime(2026, 4, 15, 0, 0, 0)


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed_table(spark, source_dir, "weather_raw")


def raw_source_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register ``raw_weather_events`` over the raw files (twice, to show it is idempotent)."""
    path = feed_table_path(source_dir, "weather_raw")
    register_source_view(spark, path, RAW_VIEW)
    return register_source_view(spark, path, RAW_VIEW)


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return store.load_history(_raw(spark, source_dir))


def read_as_of_load(spark: SparkSession, source_dir: str, as_of_load_id: int | None = None) -> DataFrame:
    raw = _raw(spark, source_dir)
    load_id = store.lower_median_load_id(raw) if as_of_load_id is None else as_of_load_id
    return store.as_of_load(raw, load_id)


def read_as_of_time(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    raw = _raw(spark, source_dir)
    return store.as_of_load(raw, store.resolve_time(raw, as_of))


def daily_mart_as_of(spark: SparkSession, source_dir: str, as_of_load_id: int | None = None) -> DataFrame:
    """The daily mart as it stood right after a load (default: the lower-median load)."""
    raw = read_as_of_load(spark, source_dir, as_of_load_id)
    return daily_rollup(weather.stage_weather(raw))


def _listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed_table(spark, source_dir, "data_files")


def compaction_candidates(spark: SparkSession, source_dir: str, target_bytes: int = 134217728) -> DataFrame:
    return listing.compaction_candidates(_listing(spark, source_dir), target_bytes)


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing.table_inventory(_listing(spark, source_dir))


def namespace_tables(spark: SparkSession, source_dir: str, namespace: str = "raw") -> DataFrame:
    return listing.namespace_tables(_listing(spark, source_dir), namespace)
