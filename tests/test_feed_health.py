"""Feed health over hand-made readings of one place."""

import datetime as dt

import pytest

from feedwright.plans import feed_health as health

COLUMNS = "event_time string, temperature_2m double, latitude double, longitude double, fetched_at string, _load_id bigint"
ROWS = [
    ("2026-03-01T10:00", 5.0, 1.0, 2.0, "2026-03-01T08:30:00+00:00", 1),
    ("2026-03-01T10:00", 6.0, 1.0, 2.0, "2026-03-01T09:30:00+00:00", 2),   # a revision
    ("2026-03-01T10:00", 6.0, 1.0, 2.0, "2026-03-01T09:30:00+00:00", 3),   # the same fetch again
    ("2026-03-01T10:00", 9.0, 1.0, 2.0, "2026-03-01T07:30:00+00:00", 4),   # a late older fetch
    ("2026-03-01T10:00", 6.0, 1.0, 2.0, "2026-03-01T10:30:00+00:00", 5),   # a revision of equal temperature
    ("2026-03-01T13:20:00", None, 1.0, 2.0, "2026-03-01T10:30:00+00:00", 5),
    ("2026-03-01T14:00", 4.0, 1.0, 2.0, None, 5),
    ("junk", 4.0, 1.0, 2.0, "2026-03-01T23:00:00+00:00", 5),
    ("2026-03-01T20:00", 4.0, None, 2.0, "2026-03-01T10:30:00+00:00", 5),
    (None, 4.0, 1.0, 2.0, "2026-03-02T00:00:00+00:00", 5),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def test_churn_counts_only_later_fetches(raw):
    assert [tuple(r) for r in health.churn(raw).collect()] == [(dt.date(2026, 3, 1), 1.0, 2.0, 2, 2, 2, 1)]


def test_accuracy_compares_with_the_last_fetch(raw):
    found = {r.lead_hours: tuple(r)[3:] for r in health.accuracy(raw).collect()}
    assert found == {0: (1, 6.0, 6.0, 0.0), 1: (1, 5.0, 6.0, 1.0), 2: (1, 9.0, 6.0, 3.0)}


def test_gaps_are_whole_runs_of_hours(raw):
    assert [tuple(r) for r in health.gaps(raw.union(raw)).collect()] == [
        (1.0, 2.0, dt.datetime(2026, 3, 1, 11), dt.datetime(2026, 3, 1, 12), 2)]


def test_freshness_flags_late_and_failing_places(spark, raw):
    utc = lambda hour, minute: dt.datetime(2026, 3, 1, hour, minute, tzinfo=dt.timezone.utc)
    body = '{"latitude": 1.0, "longitude": 2.0, "hourly": {"time": []}}'
    responses = spark.createDataFrame(
        [(1, 1, utc(23, 5), utc(23, 6), 200, body), (2, 2, utc(22, 0), utc(22, 0), 200, body),
         (3, 2, utc(23, 6), utc(23, 6), 500, "down"), (4, 3, utc(9, 0), utc(9, 0), 500, "")],
        "response_id bigint, location_id bigint, fetched_at timestamp, landed_at timestamp, http_status int, body string")
    found = {r.location_id: (r.latitude, r.stalled) for r in health.freshness(raw, responses).collect()}
    assert found == {1: (1.0, False), 2: (1.0, True), 3: (None, True)}
