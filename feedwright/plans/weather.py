"""The weather models: raw feed -> staged readings (view) -> daily mart (table) -> checks.

Every step is a DataFrame transform, so the whole chain is one Catalyst plan: the null filter
and the column projection reach the Parquet scan, and the only exchanges are the latest-fetch
window (keyed by slot and place) and the daily aggregate (keyed by day and place). Rows are dealt
out by slot and place before they are sorted: a scan task can hold tens of millions of them. Keeping
the window keyed by slot rather than by day spreads a dominant place over its slots, and
the aggregate's partial step absorbs that place again before the second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.casts import lenient
from feedwright.functions.keys import md5_hex, slot_key_text
from feedwright.functions.timeparse import day_of, parse_fetch_time, parse_slot_time
from feedwright.operators import quality
from feedwright.operators.latest import latest_per_key
from feedwright.operators.partitioning import spread
from feedwright.operators.rollup import daily_rollup

RAW_COLUMNS = [
    "event_time", "temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation",
    "weather_code", "surface_pressure", "latitude", "longitude", "timezone", "fetched_at",
]
LOAD_COLUMNS = ["_load_id", "_loaded_at", "_load_date"]

# The eleven typed staging columns, in order, with their lenient target types.
TYPED_COLUMNS = [
    ("event_ts", "timestamp_ntz"),
    ("temperature_2m", "double"),
    ("relative_humidity_2m", "bigint"),
    ("wind_speed_10m", "double"),
    ("precipitation", "double"),
    ("surface_pressure", "double"),
    ("weather_code", "bigint"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("timezone", "string"),
    ("fetched_at", "timestamp_ntz"),
]
STAGED_COLUMNS = [name for name, _ in TYPED_COLUMNS] + ["event_id", "event_date"]
SLOT_KEYS = ["event_ts", "latitude", "longitude"]

STAGING_VIEW = "stg_weather"
MART_TABLE = "fct_weather_daily"


def raw_null_filter(raw: DataFrame) -> DataFrame:
    """Drop rows whose slot text is NULL; empty and junk text stay for the checks."""
    return raw.where(F.col("event_time").isNotNull())


def typed_projection(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project rows onto the eleven staging columns with lenient types.

    ``keep`` names extra raw columns to carry along (for example ``_load_id`` as a tie
    breaker); any other raw column is dropped.
    """
    exprs = []
    for name, target in TYPED_COLUMNS:
        if name == "event_ts":
            exprs.append(parse_slot_time("event_time").alias(name))
        elif name == "fetched_at":
            exprs.append(parse_fetch_time(F.col("fetched_at").cast("string")).alias(name))
        elif name in raw.columns:
            exprs.append(lenient(raw, name, target).alias(name))
        else:
            exprs.append(F.lit(None).cast(target).alias(name))
    return raw.select(*exprs, *[F.col(k) for k in keep])


# Remaining tie breakers, so that rows tied on fetch and load resolve the same way every run.
TIEBREAK_MEASURES = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation",
                     "surface_pressure", "weather_code", "timezone"]


def winner_order(has_load_id: bool = True, slot_text: str = "__slot_text") -> list:
    """Latest fetch first (NULL last), then the later load, then stable tie breakers."""
    order = [F.col("fetched_at").desc_nulls_last()]
    if has_load_id:
        order.append(F.col("_load_id").desc_nulls_last())
    order += [F.col(slot_text).asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in TIEBREAK_MEASURES]
    return order


def keyed(typed: DataFrame) -> DataFrame:
    """Add the surrogate key and the day to typed rows."""
    return (typed.withColumn("event_id", md5_hex(slot_key_text()))
            .withColumn("event_date", day_of("event_ts")))


# Columns a stored staged table keeps beyond the view, so later merges pick the same winner.
TIEBREAK_COLUMNS = ["_load_id", "_slot_text"]


def stage_weather(raw: DataFrame, keep_tiebreak: bool = False) -> DataFrame:
    """Staged readings: one row per (event_ts, latitude, longitude), the latest fetch winning.

    With ``keep_tiebreak`` the winner's ``_load_id`` and raw slot text are kept as last
    columns; a stored staged table needs them to decide later merges exactly as a full
    rebuild would.
    """
    if "_load_id" not in raw.columns:
        raw = raw.withColumn("_load_id", F.lit(None).cast("bigint"))
    typed = typed_projection(spread(raw_null_filter(raw)), keep=("_load_id", "event_time")).withColumnRenamed(
        "event_time", "_slot_text")
    # The window takes over this partitioning by a hash, but not one by floating-point columns themselves.
    dealt = typed.withColumn("__place", F.xxhash64("latitude", "longitude")).repartition("event_ts", "__place")
    latest = latest_per_key(dealt, [*SLOT_KEYS, "__place"], winner_order(True, "_slot_text"))
    out = keyed(latest)
    return out.select(*STAGED_COLUMNS, *(TIEBREAK_COLUMNS if keep_tiebreak else []))


def register_staging_view(spark: SparkSession, raw: DataFrame, name: str = STAGING_VIEW) -> DataFrame:
    """Expose staged readings as a temporary view, re-evaluated on every read."""
    stage_weather(raw).createOrReplaceTempView(name)
    return spark.table(name)


def build_daily_mart(staged: DataFrame, path: str) -> DataFrame:
    """Rebuild the daily mart at ``path`` (replacing it whole) and return it read back."""
    daily_rollup(staged).write.mode("overwrite").parquet(path)
    return staged.sparkSession.read.parquet(path)


def surrogate_keys(raw: DataFrame) -> DataFrame:
    """Key text and MD5 for every distinct (event_ts, latitude, longitude) of non-NULL slots."""
    typed = typed_projection(raw_null_filter(raw)).select(*SLOT_KEYS).distinct()
    key = slot_key_text()
    return typed.select(*SLOT_KEYS, key.alias("key_text"), md5_hex(key).alias("event_id"))


def parse_event_times(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL slot text (exact, white space included) with its parse."""
    texts = raw.select("event_time").where(F.col("event_time").isNotNull()).distinct()
    ts = parse_slot_time("event_time")
    return texts.select("event_time", ts.alias("event_ts"), day_of(ts).alias("event_date"))


def parse_fetched_at(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL fetch-time text with its UTC timestamp."""
    texts = raw.select("fetched_at").where(F.col("fetched_at").isNotNull()).distinct()
    return texts.select("fetched_at", parse_fetch_time("fetched_at").alias("fetched_ts"))


# The eight not-null assertions, as (relation, columns).
NOT_NULL_ASSERTIONS = [
    ("raw", ["event_time"]),
    ("staging", ["event_id", "event_ts", "event_date"]),
    ("mart", ["event_date", "latitude", "longitude", "hourly_records"]),
]


def not_null_report(raw: DataFrame, staged: DataFrame, mart: DataFrame) -> DataFrame:
    rels = {"raw": raw, "staging": staged, "mart": mart}
    parts = [quality.not_null_counts(rels[r], r, cols) for r, cols in NOT_NULL_ASSERTIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_suite(raw: DataFrame, staged: DataFrame, mart: DataFrame) -> DataFrame:
    """All nine assertions: eight not-null and unique on the staged event_id."""
    return quality.with_check_name(not_null_report(raw, staged, mart)).unionByName(
        quality.unique_check(staged, "staging", "event_id"))


def failure_rows(raw: DataFrame) -> DataFrame:
    """Raw rows behind failing not-null assertions, with the first assertion they fail.

    raw_event_time: NULL slot text; staging_event_ts: slot text that does not parse;
    staging_event_id: NULL latitude or longitude (NaN counts as NULL). Rows are listed
    whether or not they would win the staging dedup.
    """
    ts = parse_slot_time("event_time")
    lat_missing = F.col("latitude").isNull() | F.isnan("latitude")
    lon_missing = F.col("longitude").isNull() | F.isnan("longitude")
    reason = (F.when(F.col("event_time").isNull(), F.lit("raw_event_time"))
              .when(ts.isNull(), F.lit("staging_event_ts"))
              .when(lat_missing | lon_missing, F.lit("staging_event_id")))
    return raw.withColumn("failed_check", reason).where(F.col("failed_check").isNotNull())
