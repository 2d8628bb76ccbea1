import datetime as dt
import json

from pyspark.sql import types as T

from feedwright.plans import feed_health
from feedwright.plans.backfill import backfill
from feedwright.plans.known_forecast import with_known_forecast
from feedwright.plans.warehouse import RAW_SCHEMA
from feedwright.tables.store import LoadTable

MARCH = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def hour(h, minute=0):
    return dt.datetime(2026, 3, 1, h, minute)


def reading(h, temperature=1.0, fetched="2026-03-01T00:00:00"):
    return (f"2026-03-01T{h:02}:00", temperature, 50, 1.0, 0.0, 3, 1000.0, 47.0, 9.0, "UTC", fetched)


def response(i, fetched_hour, hours, temperature, latitude=47.0):
    """A made-up forecast response."""
    body = {"latitude": latitude, "longitude": 9.0, "hourly": {"time": [f"2026-03-01T{h:02}:30" for h in hours], "temperature_2m": [temperature] * len(hours)}}
    fetched = MARCH + dt.timedelta(hours=fetched_hour)
    return (i, 1, fetched, 200, fetched, json.dumps(body), latitude, 9.0)


def test_backfill_takes_the_newest_response_and_only_once(spark, scratch, data_dir):
    table = LoadTable(spark, scratch)
    table.create(T.StructType.fromDDL(RAW_SCHEMA))
    table.append(spark.createDataFrame([reading(h) for h in (1, 5, 9)], RAW_SCHEMA), 1, MARCH)
    schema = spark.read.parquet(f"{data_dir}/sf0.001/forecast_responses.parquet").schema
    names = ["response_id", "location_id", "fetched_at", "http_status", "landed_at", "body", "requested_latitude", "requested_longitude"]
    rows = [response(1, 1, [1, 2, 3], 11.0), response(2, 2, [3, 4], None), response(3, 2, [6], 13.0, 48.0), response(4, 0, [3, 20], 14.0)]
    made = [{**dict.fromkeys(schema.names), **dict(zip(names, row))} for row in rows]
    responses = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in made], schema)
    filled = backfill(table, responses, MARCH)
    assert sorted((r.missing_hour.hour, r.response_id, r.temperature_2m) for r in filled.collect()) == [(2, 1, 11.0), (3, 2, None), (4, 2, None)]
    assert [(g.gap_start, g.gap_end) for g in feed_health.gaps(table.read()).collect()] == [(hour(6), hour(8))]
    assert backfill(table, responses, MARCH).isEmpty() and table.history().count() == 2


def test_events_see_no_later_loads(spark):
    loads = [(*reading(5, 1.0, "2026-03-01T01:00:00"), 1, hour(1)), (*reading(5, 2.0, "2026-03-01T05:10:00"), 2, hour(5, 20)),
             (*reading(5, 3.0, None), 3, hour(5, 30)), (*reading(7, 4.0), 4, hour(8))]
    raw = spark.createDataFrame([(*r[:-1], r[-1].replace(tzinfo=dt.timezone.utc)) for r in loads], RAW_SCHEMA + ", _load_id bigint, _loaded_at timestamp")
    events = [(1, hour(5)), (2, hour(5, 20)), (3, hour(5, 59)), (4, hour(7, 30)), (5, None), (5, None), (6, hour(12))]
    got = with_known_forecast(spark.createDataFrame(events, "id int, event_at timestamp_ntz"), raw, 47.0, 9.0).collect()
    assert sorted((r.id, r.temperature_2m) for r in got if r.id < 4) == [(1, 1.0), (2, 2.0), (3, 2.0)]
    assert [r.temperature_2m for r in got if r.id > 3] == [None] * 4
    assert with_known_forecast(spark.createDataFrame(events, "id int, event_at timestamp_ntz"), raw, 1.0, 9.0).count() == 7
