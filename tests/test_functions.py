import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedwright.functions.casts import na_to_null, text_to_bigint, text_to_double
from feedwright.functions.keys import md5_hex, slot_key_text
from feedwright.functions.text import double_text, iso_utc_text
from feedwright.functions.timeparse import nanos_to_timestamp, parse_fetch_time, parse_slot_time


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2026-03-01T05:00", dt.datetime(2026, 3, 1, 5, 0)),
    ("2026-03-01T05:00 ", dt.datetime(2026, 3, 1, 5, 0)),
    ("2026-03-01 05:00:00", dt.datetime(2026, 3, 1, 5, 0)),
    ("2026-03-01T05:00:07.25", dt.datetime(2026, 3, 1, 5, 0, 7, 250000)),
    ("2026-04-31T10:00", None), ("2026-04-01T24:00", None), ("24:00", None),
    ("2026/04/02 07:00", None), ("n/a", None), ("", None), ("  ", None), ("NaT", None),
    ("2026-04-01", None),
])
def test_slot_time(spark, text, expected):
    assert _one(spark, parse_slot_time("x"), text, "x string") == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-03-01T05:00:00+02:00", dt.datetime(2026, 3, 1, 3, 0)),
    ("2026-03-01T01:00:00-02:30", dt.datetime(2026, 3, 1, 3, 30)),
    ("2026-03-01T05:00:00.123456Z", dt.datetime(2026, 3, 1, 5, 0, 0, 123456)),
    ("2026-03-01T05:00:00.5", dt.datetime(2026, 3, 1, 5, 0, 0, 500000)),
    ("2026-03-01T00:30:00+01:00", dt.datetime(2026, 2, 28, 23, 30)),
    ("2026-03-01 05:00:00", None), ("garbage", None),
])
def test_fetch_time(spark, text, expected):
    assert _one(spark, parse_fetch_time("x"), text, "x string") == expected


@pytest.mark.parametrize("value,expected", [
    (47.375, "47.375"), (2.0, "2.0"), (-3.5, "-3.5"), (0.0001, "0.0001"), (-0.0, "0.0"),
    (0.00012345, "0.00012345"), (12345678.5, "12345678.5"), (1e7, "10000000.0"),
    (float("nan"), "NaN"),
])
def test_double_text(spark, value, expected):
    assert _one(spark, double_text("x"), value, "x double") == expected


@pytest.mark.parametrize("text,as_long,as_double", [
    ("85", 85, 85.0), ("85.0", 85, 85.0), ("85.6", 86, 85.6), ("-2.5", -3, -2.5), ("x", None, None),
    ("1d", None, None), ("NaN", None, None), (" 7 ", 7, 7.0), ("", None, None),
    ("9223372036854775807", 9223372036854775807, 9.223372036854776e18),
])
def test_lenient(spark, text, as_long, as_double):
    assert _one(spark, text_to_bigint("x"), text, "x string") == as_long
    assert _one(spark, text_to_double("x"), text, "x string") == as_double


@pytest.mark.parametrize("text,expected", [
    ("NA", None), (" n/a ", None), ("Null", None), ("nan", None), ("", None), (" ", " "),
    ("unknown", "unknown"), ("0", "0"),
])
def test_na_tokens(spark, text, expected):
    assert _one(spark, na_to_null("x"), text, "x string") == expected


def test_slot_key(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 5), 47.375, -0.0), (None, 1.0, 2.0)],
                               "event_ts timestamp_ntz, latitude double, longitude double")
    rows = df.select(slot_key_text().alias("k"), md5_hex(slot_key_text()).alias("h")).collect()
    import hashlib
    assert rows[0]["k"] == "2026-03-01 05:00:00|47.375|0.0"
    assert rows[0]["h"] == hashlib.md5(rows[0]["k"].encode()).hexdigest()
    assert rows[1]["k"] is None and rows[1]["h"] is None


def test_nanos(spark):
    ns = 1772325608716734999  # 2026-03-01T00:40:08.716734999Z
    got = _one(spark, nanos_to_timestamp("x"), ns, "x bigint")
    assert got == dt.datetime(2026, 3, 1, 0, 40, 8, 716734)
    text = _one(spark, iso_utc_text(F.col("x")), dt.datetime(2026, 3, 1, 0, 0, 8, 5), "x timestamp")
    assert text == "2026-03-01T00:00:08.000005+00:00"


def test_whole_number(spark):
    from feedwright.functions.casts import whole_number
    want = {"7": 7, "-7.00": -7, "+1.2e3": 1200, "1200e-2": 12, "0.0": 0, "-0e-5": 0, "9007199254740993.0": 9007199254740993,
            "9223372036854775807.": 9223372036854775807, "9223372036854775808": None, "7.00000000000000000001": None,
            "1e99999999999": None, "5e-1": None, "1e18": 10**18, "1e19": None, ".": None, "": None, "x": None, "00012": 12}
    rows = spark.createDataFrame([(k,) for k in want], "text string").select("text", whole_number("text").alias("n")).collect()
    assert {r.text: r.n for r in rows} == want
