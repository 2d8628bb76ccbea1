"""How well the weather feed does: stalled places, forecast volatility and accuracy, missing hours.

All of these read raw readings with the staging types. Rows are first reduced per slot and place,
which spreads a dominant place over its slots; what remains per place is hours or days, not readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions.timeparse import day_of
from feedwright.operators.rollup import DAILY_KEYS, exact_avg
from feedwright.plans import weather
from feedwright.sources import forecast_payload as fp
from feedwright.sources.feed_tables import read_feed_table

PLACE = ["latitude", "longitude"]
HOUR_MICROS = 3_600_000_000


def _complete(raw: DataFrame) -> DataFrame:
    """Typed readings with their load id, without those that lack a slot, place or fetch time."""
    typed = weather.typed_projection(weather.raw_null_filter(raw), keep=("_load_id",))
    return typed.dropna(subset=[*weather.SLOT_KEYS, "fetched_at"])


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down (so half an hour back is -1)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.call_function("div", micros - F.pmod(micros, F.lit(HOUR_MICROS)), F.lit(HOUR_MICROS))


def freshness(raw: DataFrame, responses: DataFrame, max_lag: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per requested place, its newest response and the newest staged fetch of the coordinates it got.

    ``stalled`` tells places without a staged fetch, or whose newest response is more than
    ``max_lag`` later. Failed responses count as responses, so a place that gets only errors shows.
    """
    answer = F.from_json("body", "latitude double, longitude double")
    good = F.struct("fetched_at", "landed_at", "response_id", answer.alias("at"))
    places = fp.classify(responses).groupBy("location_id").agg(
        F.max("fetched_at").alias("newest_response_at"),
        F.max(F.when(F.col("reason").isNull(), good)).getField("at").alias("at"))
    typed = weather.typed_projection(weather.raw_null_filter(raw))
    staged = typed.groupBy(*PLACE).agg(F.max("fetched_at").cast("timestamp").alias("newest_staged_at"))
    both = places.select("location_id", "at.latitude", "at.longitude", F.col("newest_response_at").cast("timestamp")
                         .alias("newest_response_at")).join(staged, PLACE, "left")
    late = F.col("newest_response_at") > F.col("newest_staged_at") + F.lit(max_lag)
    return both.select("location_id", *PLACE, "newest_response_at", "newest_staged_at",
                       (F.col("newest_staged_at").isNull() | F.coalesce(late, F.lit(False))).alias("stalled"))


def churn(raw: DataFrame) -> DataFrame:
    """Per day and place, how often a later fetch replaced a slot's reading as loads came in.

    A slot's reading after each load is the one with the latest fetch, then load, then the greater
    temperature. First readings, replays and late older fetches are no revisions.
    """
    reading = F.struct("fetched_at", "_load_id", "temperature_2m")
    per_load = _complete(raw).groupBy(*weather.SLOT_KEYS, "_load_id").agg(F.max(reading).alias("new"))
    earlier = Window.partitionBy(*weather.SLOT_KEYS).orderBy("_load_id").rowsBetween(Window.unboundedPreceding, -1)
    steps = per_load.withColumn("old", F.max("new").over(earlier))
    revised = F.coalesce(F.col("new.fetched_at") > F.col("old.fetched_at"), F.lit(False))
    changed = revised & ~F.col("new.temperature_2m").eqNullSafe(F.col("old.temperature_2m"))
    return steps.withColumn("event_date", day_of("event_ts")).groupBy(*DAILY_KEYS).agg(
        F.count_if(F.col("old").isNull()).alias("slots"),
        F.count_distinct(F.when(revised, F.col("new.fetched_at"))).alias("revising_fetches"),
        F.count_if(revised).alias("slot_revisions"), F.count_if(changed).alias("temperature_changes"))


def accuracy(raw: DataFrame) -> DataFrame:
    """Per place and lead time, how far temperature forecasts were from the slot's last fetch."""
    slot = Window.partitionBy(*weather.SLOT_KEYS)
    # Dealt by slot once; both the aggregate and the window then find their rows together.
    readings = _complete(raw).repartition(*weather.SLOT_KEYS).groupBy(*weather.SLOT_KEYS, "fetched_at").agg(
        F.max(F.struct("_load_id", "temperature_2m")).getField("temperature_2m").alias("forecast"))
    compared = readings.withColumn("last", F.max(F.struct("fetched_at", "forecast")).over(slot)).select(
        *PLACE, "forecast", F.col("last.forecast").alias("final"), (F.col("fetched_at") < F.col("last.fetched_at")).alias("earlier"),
        hours_between(F.col("fetched_at"), F.col("event_ts")).alias("lead_hours")
    ).where("earlier AND forecast IS NOT NULL AND final IS NOT NULL").withColumn("error", F.abs(F.col("forecast") - F.col("final")))
    return compared.groupBy(*PLACE, "lead_hours").agg(
        F.count(F.lit(1)).alias("readings"), exact_avg("forecast").alias("mean_forecast"),
        exact_avg("final").alias("mean_final"), exact_avg("error").alias("mean_abs_error"))


def gaps(raw: DataFrame) -> DataFrame:
    """Unbroken runs of hours without any reading, between a place's first and last hour."""
    typed = weather.typed_projection(weather.raw_null_filter(raw)).dropna(subset=weather.SLOT_KEYS)
    hours = typed.select(*PLACE, F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("hour")).distinct()
    following = F.lead("hour").over(Window.partitionBy(*PLACE).orderBy("hour"))
    missing = hours.withColumn("next", following).withColumn(
        "missing_hours", hours_between(F.col("hour"), F.col("next")) - 1).where("missing_hours > 0")
    return missing.select(*PLACE, F.timestamp_add("HOUR", F.lit(1), "hour").alias("gap_start"),
                          F.timestamp_add("HOUR", F.lit(-1), "next").alias("gap_end"), "missing_hours")


def mart_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places whose feed has stalled."""
    return freshness(read_feed_table(spark, source_dir, "weather_raw"),
                     read_feed_table(spark, source_dir, "forecast_responses"))


def revision_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast volatility per day and place."""
    return churn(read_feed_table(spark, source_dir, "weather_raw"))


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean forecast error per place and lead time."""
    return accuracy(read_feed_table(spark, source_dir, "weather_raw"))


def missing_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours to fetch again, as gaps per place."""
    return gaps(read_feed_table(spark, source_dir, "weather_raw"))
