"""Forecast payload classification, flattening and the CSV round trip, on made-up bodies."""

import datetime as dt
import json

from feedwright.plans import forecast_jobs
from feedwright.sources import forecast_payload as fp


def _body(**over):
    doc = {"latitude": -33.875, "longitude": 151.25, "timezone": "UTC",
           "hourly": {"time": ["2026-04-02T18:00", "2026-04-02T19:00", "2026-04-02T20:00"],
                      "temperature_2m": [19.4, 18.6, -0.5], "relative_humidity_2m": [61, 64, 70],
                      "wind_speed_10m": [11.3, 0.0, 7.7], "precipitation": [1.4, 0.0, 2.3],
                      "weather_code": [61, 3, 80], "surface_pressure": [998.2, 999.1, 1001.6]}}
    doc.update(over)
    return json.dumps(doc)


def _responses(spark, bodies):
    t = dt.datetime(2026, 4, 2, 17, 45)
    rows = [(i + 1, 1, -33.9, 151.2, t, t + dt.timedelta(minutes=i), status, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id bigint, location_id bigint, requested_latitude double, "
                                       "requested_longitude double, fetched_at timestamp, landed_at timestamp, "
                                       "http_status int, body string")


def test_reasons(spark):
    good = _body()
    no_tz = json.loads(good)
    del no_tz["timezone"]
    ragged = json.loads(good)
    ragged["hourly"]["temperature_2m"] = [1.0]
    extra = json.loads(good)
    extra["hourly"]["apparent_temperature"] = [17.2, None, 3.1]
    del extra["hourly"]["precipitation"]
    bodies = [(200, good), (503, "<html>busy</html>"), (200, "  "), (200, good[:40]),
              (200, good + " trailing"), (200, json.dumps({"latitude": 1})), (200, json.dumps(ragged)),
              (200, json.dumps(no_tz)), (200, json.dumps(extra)),
              (200, json.dumps({"hourly": {"time": "2026-04-02T18:00"}}))]
    got = {r.response_id: r.reason for r in fp.classify(_responses(spark, bodies)).collect()}
    assert got == {1: None, 2: "http_error", 3: "empty", 4: "invalid_json", 5: "invalid_json",
                   6: "no_hourly", 7: "ragged", 8: None, 9: None, 10: "no_hourly"}


def test_strict_reasons(spark):
    """Made-up faulty bodies that a lenient parser would take."""
    good = _body()

    def with_hourly(**arrays):
        doc = json.loads(good)
        doc["hourly"].update(arrays)
        return json.dumps(doc)

    expected = {
        good.replace('"', "'"): "invalid_json",
        good.replace('"UTC"', '"U\nTC"'): "invalid_json",
        good + "]": "invalid_json", good + "] [1": "invalid_json", good + "," + good: "invalid_json", good + good: "invalid_json",
        "[" + good + "]": "invalid_json", good.replace("19.4", "NaN"): "invalid_json", "null": "invalid_json",
        '{"a":' * 3000 + "1" + "}" * 3000: "invalid_json",
        with_hourly(**{"soil.moisture": [1]}): "ragged", with_hourly(**{"a[0]": [1, 2, 3, 4]}): "ragged",
        with_hourly(**{"it's": []}): "ragged", with_hourly(**{"$": [[1], 2]}): "ragged",
        with_hourly(**{"soil.moisture": [1, None, 3], "a[0]": "text", "b": {"c": [1]}, "": None}): None,
        "\n " + good + "\r\n": None, good.replace('"UTC"', '"\\ud800"'): None, good[:-1] + ', "timezone": "GMT"}': None,
        good.replace('"hourly"', '"Hourly"'): "no_hourly",
    }
    got = {r.body: r.reason for r in fp.classify(_responses(spark, [(200, body) for body in expected])).collect()}
    assert got == expected
    nothing = fp.classify(_responses(spark, [(None, good), (200, None)])).orderBy("response_id").collect()
    assert [r.reason for r in nothing] == ["http_error", "empty"]


def test_flatten(spark):
    extra = json.loads(_body())
    extra["hourly"]["apparent_temperature"] = [17.2, None, 3.1]
    del extra["hourly"]["precipitation"]
    del extra["timezone"]
    rows = fp.flatten(fp.good_responses(_responses(spark, [(200, _body()), (200, json.dumps(extra))]))).collect()
    assert len(rows) == 6
    first = [r for r in rows if r.response_id == 1 and r.slot_index == 0][0]
    assert (first.event_time, first.temperature_2m, first.relative_humidity_2m) == ("2026-04-02T18:00", 19.4, 61)
    assert (first.latitude, first.longitude, first.timezone) == (-33.875, 151.25, "UTC")
    assert first.fetched_at == "2026-04-02T17:45:00.000000+00:00"
    second = [r for r in rows if r.response_id == 2 and r.slot_index == 1][0]
    assert second.precipitation is None and second.apparent_temperature is None and second.timezone == "UTC"


def test_csv_round_trip(spark, scratch):
    odd = json.loads(_body())
    odd["hourly"]["time"] = ['18:00, "quoted"', "line\nbreak ", ""]  # made-up odd slot text
    odd["timezone"] = ""
    flat = fp.flatten(fp.good_responses(_responses(spark, [(200, json.dumps(odd)), (200, _body())])))
    forecast_jobs.export_csv(flat, f"{scratch}/csv")
    back = forecast_jobs.read_csv_export(spark, f"{scratch}/csv", flat.schema)
    assert back.exceptAll(flat).count() == 0 and flat.exceptAll(back).count() == 0


def test_land_responses(spark, scratch):
    from feedwright.tables.store import LoadTable
    table = LoadTable(spark, f"{scratch}/raw.db/weather_events")
    bodies = [(200, _body()), (500, "{}"), (200, _body())]
    receipts = {r.response_id: r for r in forecast_jobs.land_responses(
        _responses(spark, bodies), table, f"{scratch}/quarantine").collect()}
    assert (receipts[1].status, receipts[1].rows_written, receipts[1].load_seq) == ("appended", 3, 1)
    assert (receipts[2].status, receipts[2].rows_written, receipts[2].load_seq) == ("quarantined", 0, None)
    assert receipts[3].load_seq == 2
    assert sorted((h.load_id, h.row_count) for h in table.history().collect()) == [(1, 3), (2, 3)]


def test_new_hourly_variables_become_columns(spark, scratch):
    from feedwright.tables.store import LoadTable
    table = LoadTable(spark, f"{scratch}/raw.db/weather_events")

    def land(first, **variables):
        doc = json.loads(_body())
        doc["hourly"].update(variables)
        forecast_jobs.land_responses(_responses(spark, [(200, json.dumps(doc)), (200, _body())]), table,
                                     f"{scratch}/quarantine", first_load_id=first)

    land(1, dew_point_2m=[8.5, None, 9], **{"sky.state": ["clear", "7", None]}, latitude=[1, 2, 3])
    land(3, dew_point_2m=["n/a", 4.25, 5])
    assert table.data_schema()["dew_point_2m"].dataType.simpleString() == "double"
    rows = table.read().orderBy("_load_id", "event_time").collect()
    assert [r["dew_point_2m"] for r in rows] == [8.5, None, 9.0] + [None] * 4 + [4.25, 5.0] + [None] * 3
    assert [r["sky.state"] for r in rows[:4]] == ["clear", "7", None, None]
    assert {r["latitude"] for r in rows} == {-33.875}


def test_each_body_is_parsed_once(spark):
    responses = _responses(spark, [(200, _body()), (503, "busy"), (200, "{")])
    for found, ids in ((fp.good_responses(responses), [1]), (fp.quarantine(responses), [2, 3])):
        assert "parseJson" not in found._jdf.queryExecution().optimizedPlan().toString()  # parsed before the filter
        assert sorted(r.response_id for r in found.collect()) == ids
