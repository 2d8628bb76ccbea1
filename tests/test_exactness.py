import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from feedwright.functions.timeparse import nanos_to_timestamp
from feedwright.operators.ranking import global_rank
from feedwright.operators.rollup import exact_avg, exact_sum
from feedwright.plans import incremental
from feedwright.tables.store import align, resolve_time


def test_global_rank_of_many_wide_rows(spark):
    rows = spark.range(150_000, numPartitions=12).select(
        F.pmod(F.col("id") * 7919, F.lit(150_000)).alias("key"), F.repeat(F.lit("wide "), 30).alias("a"), F.xxhash64("id").alias("b"))
    ranked = global_rank(rows, [F.col("key")], "rank")
    assert ranked.where("rank = key + 1").count() == ranked.select("rank").distinct().count() == 150_000


def test_sums_keep_small_and_infinite_values(spark):
    df = spark.createDataFrame([(1e-13, 1.5, None), (3e-13, float("inf"), None)], "small double, large double, none double")
    r = df.select(exact_avg("small"), exact_sum("large"), exact_sum("none")).first()
    assert r[0] == pytest.approx(2e-13) and r[1] == float("inf") and r[2] is None


def test_huge_values_add_up_in_any_order(spark):
    rows = [(9e25, 2**63 - 1)] * 20 + [(0.1, 1), (-1e300, -2**63), (1e300, 0), (2.0**53 + 2, 5), (1e16, None)] * 3 + [(None, None)]
    sums = set()
    for order in (1, -1):
        for parts in (1, 7):
            df = spark.createDataFrame(rows[::order], "x double, n long").where("x IS NULL OR abs(x) < 1e299").repartition(parts)
            sums.add(df.select(exact_sum("x"), exact_sum("n"), exact_avg("n")).first())
    (x, n, mean), = sums
    assert x == pytest.approx(1.8e27) and n == pytest.approx(20 * 2.0**63) and mean == pytest.approx(n / 26)
    most = spark.createDataFrame([(1.7e308,)] * 3, "x double")
    assert most.select(exact_sum("x")).first()[0] == float("inf")


def test_nanoseconds_are_cut_not_rounded(spark):
    micros = [1_774_310_400_123_457, 1_780_000_000_999_999, -1, 0]
    df = spark.createDataFrame([(m, m * 1000 + 999) for m in micros], "m long, n long")
    assert df.where(F.unix_micros(nanos_to_timestamp("n")) == F.col("m")).count() == 4


def test_times_are_utc_in_any_zone(spark, monkeypatch):
    loads = spark.sql("SELECT 1L AS _load_id, timestamp'2026-03-01 10:00:00' AS _loaded_at UNION ALL SELECT 2L, timestamp'2026-03-01 12:00:00'")
    try:
        for zone in ("UTC", "America/New_York"):
            monkeypatch.setitem(os.environ, "TZ", zone)
            time.tzset()
            assert resolve_time(loads, dt.datetime(2026, 3, 1, 11)) == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_names_with_dots(spark):
    df = spark.createDataFrame([(1,)], ["a.b"])
    assert align(df, df.schema).first()[0] == 1


def test_full_rebuild_leaves_no_old_day(spark, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for day in ("2026-03-01", "2026-03-02"):
            staged = spark.createDataFrame([(1.0, 2.0, 3.0, 50, 4.0, 0.0, 1000.0, dt.datetime(2026, 3, 3))],
                                           "latitude double, longitude double, temperature_2m double, relative_humidity_2m long, wind_speed_10m double, "
                                           "precipitation double, surface_pressure double, fetched_at timestamp").withColumn("event_date", F.lit(day).cast("date"))
            incremental.write_full_mart(staged, scratch)
        assert [str(r[0]) for r in spark.read.parquet(scratch).select("event_date").collect()] == ["2026-03-02"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
