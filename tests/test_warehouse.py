import datetime as dt
import uuid

from feedwright.plans import weather
from feedwright.plans.warehouse import RAW_SCHEMA, WeatherWarehouse

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def reading(slot, temperature, fetched, latitude=47.0, longitude=9.0):
    return (slot, temperature, 50, 1.0, float("nan"), 3, 1000.0, latitude, longitude, "UTC", fetched)


def later_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    return session


def test_view_gives_the_staged_readings(spark, scratch, data_dir):
    """The SQL of the view and the DataFrame model agree, odd values included."""
    warehouse = WeatherWarehouse.create(spark, f"feed_{uuid.uuid4().hex}", scratch)
    odd = [reading(" 2026-03-01T05:00 ", 1.0, "2026-03-01T05:00:00.5+02:00", 1.25e-4, -0.0), reading("junk", 1.0, None),
           reading("2026-02-30T05:00", 1.0, "yesterday"), reading("2026-03-01 05:00:00", None, "2026-03-01T05:00:00Z", -3e-7, 123456.5),
           reading(None, 1.0, None), reading("2026-03-01T05:00", float("nan"), "2026-03-01T04:00:00", None, float("nan"))]
    warehouse.append(spark.createDataFrame(odd, RAW_SCHEMA), NOON)
    warehouse.append(spark.read.parquet(f"{data_dir}/sf0.001/weather_raw.parquet"), NOON)
    expected, got = weather.stage_weather(warehouse.raw.read()), warehouse.staged()
    assert got.columns == expected.columns and got.count() > 100
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_later_sessions_go_on_by_name(spark, scratch):
    database = f"feed_{uuid.uuid4().hex}"
    WeatherWarehouse.create(spark, database, scratch)
    days = ["2026-03-01", "2026-03-02", "2026-03-02"]
    for run, day in enumerate(days, start=1):
        warehouse = WeatherWarehouse(later_session(spark), database)
        rows = warehouse.spark.createDataFrame([reading(f"{day}T05:00", float(run), f"{day}T0{run}:00:00")] * 2, RAW_SCHEMA)
        assert warehouse.append(rows, NOON) == 2 and warehouse.append(rows.limit(0), NOON) == 0
        warehouse.rebuild_mart()
        found = WeatherWarehouse(later_session(spark), database).summary()
        places = len(set(days[:run]))
        assert (found.appends, found.raw_rows, found.staged_rows, found.mart_rows) == (2 * run, 2 * run, places, places)
    newest = WeatherWarehouse(spark, database).mart().orderBy("event_date").collect()[-1]
    assert newest.max_temperature_2m == 3.0 and newest.last_fetched_at == dt.datetime(2026, 3, 2, 3)
