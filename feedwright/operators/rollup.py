"""Daily rollup of staged readings and the headline figures over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_KEYS = ["event_date", "latitude", "longitude"]

# Sums run in exact decimal arithmetic and are rounded to double at the end, so a mart row does not
# depend on how rows were partitioned or in which order they were added: incremental upkeep, streaming
# upkeep and a full rebuild give identical rows. Values up to 2**53 count to 12 places, and larger ones,
# which are whole, up to 27 digits; both leave room for ten billion rows in a group. What a value has
# beyond that (nothing at the feed's precision) is added as a double, which overflows to infinity.
LARGEST_PLAIN = 2**53


def exact_sum(name: str):
    """Sum of a number column, exact in decimal, then rounded to double; NULL if none."""
    value = F.col(name)
    plain = value.between(-LARGEST_PLAIN, LARGEST_PLAIN)
    small = F.coalesce(F.when(plain, value.try_cast("decimal(28,12)")), F.lit(0).cast("decimal(28,12)"))
    large = F.coalesce(F.when(~plain, value.try_cast("decimal(27,0)")), F.lit(0).cast("decimal(27,0)"))
    rest = value - small.cast("double") - large.cast("double")
    return F.sum(small).cast("double") + F.sum(large).cast("double") + F.sum(rest)


def exact_avg(name: str):
    """Mean of a double column from its exact sum; NULL when every value is NULL."""
    return F.try_divide(exact_sum(name), F.count(name).cast("double"))


# The mart's measures, in column order: (name, aggregate over staged rows).
DAILY_MEASURES = [
    ("max_temperature_2m", lambda: F.max("temperature_2m")),
    ("min_temperature_2m", lambda: F.min("temperature_2m")),
    ("avg_temperature_2m", lambda: exact_avg("temperature_2m")),
    ("avg_humidity", lambda: exact_avg("relative_humidity_2m")),
    ("max_wind_speed", lambda: F.max("wind_speed_10m")),
    ("total_precipitation", lambda: exact_sum("precipitation")),
    ("avg_surface_pressure", lambda: exact_avg("surface_pressure")),
    ("hourly_records", lambda: F.count(F.lit(1))),
    ("last_fetched_at", lambda: F.max("fetched_at")),
]

DAILY_COLUMNS = DAILY_KEYS + [name for name, _ in DAILY_MEASURES]


def daily_rollup(staged: DataFrame) -> DataFrame:
    """One row per (event_date, latitude, longitude); NULL keys group together.

    A partial aggregate runs before the shuffle, so a place holding a large share of the
    readings sends one partial row per map task and day, not its rows.
    """
    return staged.groupBy(*DAILY_KEYS).agg(*[fn().alias(name) for name, fn in DAILY_MEASURES])


def headline_kpis(mart: DataFrame) -> DataFrame:
    """One row over the whole mart, all places pooled.

    The temperature figure is the unweighted mean of daily means; precipitation sums to 0
    when every value is NULL. Values are not rounded.
    """
    return mart.agg(
        exact_avg("avg_temperature_2m").alias("avg_daily_temperature"),
        F.max("max_wind_speed").alias("max_wind_speed"),
        F.coalesce(exact_sum("total_precipitation"), F.lit(0.0)).alias("total_precipitation"),
        F.count(F.lit(1)).alias("mart_rows"),
    )
