"""Weather models against their reference SQL, and staging rules on made-up odd rows."""

import datetime as dt
import math

import duckdb
import pytest

from feedwright.operators.rollup import daily_rollup, headline_kpis
from feedwright.plans import weather, weather_jobs, weather_sql, table_jobs


def _norm(rows):
    def v(x):
        if isinstance(x, float):
            return "nan" if math.isnan(x) else round(x, 6)
        if isinstance(x, dt.datetime) and x.tzinfo is not None:
            return x.replace(tzinfo=None)
        return x
    return sorted((tuple(v(x) for x in r) for r in rows), key=lambda t: [(x is None, str(x)) for x in t])


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.sql("set TimeZone='UTC'")
    con.sql(f"create view weather_raw as select * from '{data_dir}/sf0.01/weather_raw.parquet'")
    return con


@pytest.mark.parametrize("job,sql", [
    (weather_jobs.staged_weather, weather_sql.STAGED_WEATHER_SQL),
    (weather_jobs.daily_weather_mart, weather_sql.DAILY_WEATHER_MART_SQL),
    (weather_jobs.dashboard_kpis, weather_sql.DASHBOARD_KPIS_SQL),
    (weather_jobs.check_unique, weather_sql.CHECK_UNIQUE_SQL),
    (weather_jobs.parse_event_times, weather_sql.PARSE_EVENT_TIMES_SQL),
    (weather_jobs.raw_null_filter, weather_sql.RAW_NULL_FILTER_SQL),
    (table_jobs.load_history, weather_sql.LOAD_HISTORY_SQL),
])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    got = job(spark, f"{data_dir}/sf0.01").collect()
    assert _norm(got) == _norm(duck.sql(sql).fetchall())


def test_not_null_counts_match(spark, data_dir, duck):
    got = [(r.relation, r.column_name, r.failures) for r in
           weather_jobs.check_not_null(spark, f"{data_dir}/sf0.01").collect()]
    assert sorted(got) == sorted(duck.sql(weather_sql.CHECK_NOT_NULL_SQL).fetchall())


RAW_DDL = ("event_time string, temperature_2m double, relative_humidity_2m bigint, wind_speed_10m double, "
           "precipitation double, weather_code bigint, surface_pressure double, latitude double, "
           "longitude double, timezone string, fetched_at string, _load_id bigint")


def _raw(spark, rows):
    full = [r + (None,) * (12 - len(r)) if len(r) < 12 else r for r in rows]
    return spark.createDataFrame(full, RAW_DDL)


def test_latest_fetch_wins_whole_row(spark):
    # made-up revisions of one slot: the newest fetch wins even with NULL measures
    rows = [
        ("2026-03-01T05:00", 10.0, 50, 1.0, 0.1, 1, 1000.0, 47.375, 9.125, "UTC", "2026-03-01T04:00:00+00:00", 1),
        ("2026-03-01T05:00", None, None, None, None, 2, None, 47.375, 9.125, "UTC", "2026-03-01T06:00:00+02:00", 3),
        ("2026-03-01 05:00:00", 12.0, 55, 2.0, 0.2, 3, 1001.0, 47.375, 9.125, "UTC", "2026-03-01T04:30:00Z", 2),
        ("2026-03-01T05:00", 99.0, 99, 9.0, 9.0, 9, 999.0, 47.375, 9.125, "UTC", None, 9),
        ("junk", 1.0, 1, 1.0, 1.0, 1, 1.0, 47.375, 9.125, "UTC", "2026-03-01T04:00:00Z", 1),
        (None, 1.0, 1, 1.0, 1.0, 1, 1.0, 47.375, 9.125, "UTC", "2026-03-01T04:00:00Z", 1),
        ("2026-03-01T06:00", float("nan"), 1, 1.0, 1.0, 1, 1.0, None, 9.125, "UTC", "2026-03-01T04:00:00Z", 1),
    ]
    staged = weather.stage_weather(_raw(spark, rows))
    got = {(r.event_ts, r.latitude): r for r in staged.collect()}
    win = got[(dt.datetime(2026, 3, 1, 5), 47.375)]
    assert win.fetched_at == dt.datetime(2026, 3, 1, 4, 30) and win.temperature_2m == 12.0
    assert win.event_id is not None and win.event_date == dt.date(2026, 3, 1)
    junk = got[(None, 47.375)]
    assert junk.event_id is None and junk.event_date is None
    nan_row = got[(dt.datetime(2026, 3, 1, 6), None)]
    assert nan_row.temperature_2m is None and nan_row.event_id is None
    assert len(got) == 3
    # newest fetch tied: the later load wins
    tied = [("2026-03-01T05:00", 1.0) + (None,) * 5 + (1.0, 2.0, "UTC", "2026-03-01T04:00:00Z", 1),
            ("2026-03-01T05:00", 2.0) + (None,) * 5 + (1.0, 2.0, "UTC", "2026-03-01T04:00:00Z", 5)]
    assert weather.stage_weather(_raw(spark, tied)).first().temperature_2m == 2.0


def test_staging_is_order_free_and_idempotent(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/weather_raw.parquet")
    a = weather.stage_weather(raw)
    b = weather.stage_weather(raw.repartition(7).orderBy("fetched_at"))
    keys = ["event_ts", "latitude", "longitude", "fetched_at", "event_id"]
    assert a.select(*keys).exceptAll(b.select(*keys)).count() == 0
    replayed = weather.stage_weather(raw.unionByName(raw))  # every load arriving twice
    assert replayed.select(*keys).exceptAll(a.select(*keys)).count() == 0
    assert replayed.count() == a.count()


def test_daily_row_by_hand(spark):
    # two hourly readings of one made-up place; the mart row worked out by hand
    rows = [("2026-04-02T18:00", 19.5, 61, 11.25, 1.5, 61, 998.0, -33.875, 151.25, "UTC", "2026-04-02T17:45:00+00:00", 1),
            ("2026-04-02T19:00", 16.0, 66, 14.5, 2.25, 3, 1001.0, -33.875, 151.25, "UTC", "2026-04-02T17:45:00+00:00", 1)]
    mart = daily_rollup(weather.stage_weather(_raw(spark, rows))).first()
    assert (mart.max_temperature_2m, mart.min_temperature_2m) == (19.5, 16.0)
    assert mart.avg_temperature_2m == 17.75 and mart.avg_humidity == 63.5
    assert mart.max_wind_speed == 14.5 and mart.total_precipitation == 3.75
    assert mart.avg_surface_pressure == 999.5 and mart.hourly_records == 2
    kpi = headline_kpis(daily_rollup(weather.stage_weather(_raw(spark, rows)))).first()
    assert kpi.mart_rows == 1 and kpi.total_precipitation == 3.75


def test_checks_fail_on_dirty_rows(spark):
    rows = [("junk", 1.0) + (None,) * 5 + (1.0, 2.0, "UTC", "2026-03-01T04:00:00Z", 1),
            (None, 1.0) + (None,) * 5 + (1.0, 2.0, "UTC", "2026-03-01T04:00:00Z", 1)]
    raw = _raw(spark, rows)
    staged = weather.stage_weather(raw)
    res = {(r.relation, r.column_name, r.check_name): r for r in
           weather.check_suite(raw, staged, daily_rollup(staged)).collect()}
    assert len(res) == 9
    assert not res[("raw", "event_time", "not_null")].passed
    assert not res[("staging", "event_ts", "not_null")].passed
    assert res[("staging", "event_id", "unique")].passed
    fails = {r.failed_check for r in weather.failure_rows(raw).collect()}
    assert fails == {"raw_event_time", "staging_event_ts"}


def test_rows_are_dealt_out_once_before_they_are_sorted(spark, scratch, capsys):
    """A scan task can hold far more rows than one sort should; places are floating-point keys, made up here."""
    rows = spark.range(0, 100, 1, 64).selectExpr("'2026-03-01T09:00' AS event_time", "IF(id % 2 = 0, 0.0D, -0.0D) AS latitude",
                                                 "double('NaN') AS longitude", "string(NULL) AS fetched_at")
    rows.write.mode("overwrite").parquet(scratch)
    staged = weather.stage_weather(spark.read.parquet(scratch))
    staged.explain()
    below = capsys.readouterr().out.split("Exchange hashpartitioning")
    assert len(below) == 2 and "Sort [" not in below[1]
    assert staged.count() == 1
