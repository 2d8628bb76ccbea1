"""Incremental upkeep of stored staged readings and of the daily mart.

Both stored tables are Parquet partitioned by ``event_date``. A merge reads only the day
partitions its new rows touch (partition pruning), decides winners there with the same rule
as a full rebuild, and replaces just those partitions with dynamic partition overwrite.
Merges are idempotent: replaying a batch picks the same winners, so a replayed micro-batch
changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.latest import latest_per_key
from feedwright.operators.rollup import DAILY_COLUMNS, DAILY_KEYS, daily_rollup
from feedwright.plans import weather
from feedwright.tables import fs

STORED_STAGED_COLUMNS = weather.STAGED_COLUMNS + weather.TIEBREAK_COLUMNS
# The raw weather layout, used to derive the stored tables' schemas without reading data.
RAW_PROBE_SCHEMA = ("event_time string, temperature_2m double, relative_humidity_2m bigint, "
                    "wind_speed_10m double, precipitation double, weather_code bigint, "
                    "surface_pressure double, latitude double, longitude double, timezone string, "
                    "fetched_at string, _load_id bigint")
# Touched-key lists are broadcast into joins only below this many keys.
BROADCAST_KEYS_LIMIT = 1_000_000
# A day with more rows is written as several files, each by a task of its own.
ROWS_PER_FILE = 1_000_000


def _probe(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RAW_PROBE_SCHEMA)


def stored_staged_schema(spark: SparkSession):
    return weather.stage_weather(_probe(spark), keep_tiebreak=True).schema


def mart_schema(spark: SparkSession):
    return daily_rollup(weather.stage_weather(_probe(spark))).select(*DAILY_COLUMNS).schema


def _touched_days(touched: DataFrame) -> tuple[list, bool]:
    """(non-NULL days, whether the NULL day is touched): one small row per day."""
    rows = touched.select("event_date").distinct().collect()
    return ([r["event_date"] for r in rows if r["event_date"] is not None],
            any(r["event_date"] is None for r in rows))


def _in_days(values: list, with_null: bool) -> Column:
    cond = F.col("event_date").isin(values) if values else F.lit(False)
    return (cond | F.col("event_date").isNull()) if with_null else cond


def _key_match(left: DataFrame, keys: DataFrame) -> Column:
    """Null-safe equality on the daily keys (NULL days and places are real keys)."""
    cond = None
    for k in DAILY_KEYS:
        c = left[k].eqNullSafe(keys[k])
        cond = c if cond is None else cond & c
    return cond


def _sized(keys: DataFrame, n: int) -> DataFrame:
    return F.broadcast(keys) if n < BROADCAST_KEYS_LIMIT else keys


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.names)


def _replace_days(df: DataFrame, path: str) -> None:
    """Stage ``df`` then overwrite exactly its day partitions under ``path``, large days in several files."""
    spark = df.sparkSession
    staging = f"{path}/_staging/{uuid.uuid4().hex}"
    df.write.mode("overwrite").partitionBy("event_date").parquet(staging)
    staged = read_stored(spark, staging, df.schema)
    sizes = staged.groupBy(F.col("event_date").alias("__day")).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE).alias("__files"))
    slotted = (staged.join(F.broadcast(sizes), F.col("event_date").eqNullSafe(F.col("__day")))
               .withColumn("__slot", F.pmod(F.xxhash64(*df.columns), F.col("__files"))))
    (slotted.repartition("event_date", "__slot").select(*df.columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))
    spark.catalog.refreshByPath(path)
    fs.delete_own(spark, staging)


def write_full_staged(raw: DataFrame, staged_path: str) -> None:
    """Build a stored staged table from scratch."""
    weather.stage_weather(raw, keep_tiebreak=True).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "event_date").parquet(staged_path)


def write_full_mart(staged: DataFrame, mart_path: str) -> None:
    """Build a stored daily mart from scratch, partitioned by day."""
    daily_rollup(staged).select(*DAILY_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "event_date").parquet(mart_path)


def read_staged(spark: SparkSession, staged_path: str) -> DataFrame:
    """The stored staged table as the view shows it (tie-break columns dropped)."""
    return read_stored(spark, staged_path, stored_staged_schema(spark)).select(*weather.STAGED_COLUMNS)


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    return read_stored(spark, mart_path, mart_schema(spark))


def merge_latest(raw_batch: DataFrame, staged_path: str) -> DataFrame:
    """Merge raw rows into the stored staged table; a slot changes only for a newer fetch.

    Returns the (event_date, latitude, longitude) keys the batch touched, for mart upkeep.
    """
    spark = raw_batch.sparkSession
    fresh = weather.stage_weather(raw_batch, keep_tiebreak=True).checkpoint()
    touched = fresh.select(*DAILY_KEYS).distinct().checkpoint()
    values, with_null = _touched_days(touched)
    if not values and not with_null:
        return touched
    stored = read_stored(spark, staged_path, fresh.schema).where(_in_days(values, with_null))
    merged = latest_per_key(stored.unionByName(fresh), weather.SLOT_KEYS,
                            weather.winner_order(True, "_slot_text"))
    _replace_days(merged, staged_path)
    return touched


def refresh_mart(spark: SparkSession, staged_path: str, mart_path: str, touched: DataFrame) -> None:
    """Recompute the mart rows of the touched keys; other rows of those days stay as stored."""
    values, with_null = _touched_days(touched)
    if not values and not with_null:
        return
    keys = _sized(touched, touched.count())
    staged = read_staged(spark, staged_path).where(_in_days(values, with_null))
    fresh = daily_rollup(staged.join(keys, _key_match(staged, keys), "left_semi")).select(*DAILY_COLUMNS)
    stored = read_mart(spark, mart_path).where(_in_days(values, with_null))
    kept = stored.join(keys, _key_match(stored, keys), "left_anti")
    _replace_days(kept.unionByName(fresh), mart_path)
