"""Tables with clashing names, views that follow them, compaction that settles."""

import datetime as dt
import json

from pyspark.sql import functions as F

from feedwright.ingest import typed_batches
from feedwright.plans import forecast_jobs, incremental, weather
from feedwright.sources import forecast_payload as fp
from feedwright.tables.store import LoadTable

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_staging_view_shows_later_appends(spark, scratch):
    table = LoadTable(spark, f"{scratch}/t")
    rows = lambda slot: spark.createDataFrame([(slot, 1.0, 2.0, None)], "event_time string, latitude double, longitude double, fetched_at string")
    table.create(rows("").schema)
    table.append(rows("2026-03-01T09:00"), 1, DAY)
    weather.register_staging_view(spark, table.read(), "staged_for_test")
    for n in (2, 3):
        table.append(rows(f"2026-03-0{n}T10:00"), n, DAY + dt.timedelta(days=n))
        assert spark.sql("SELECT count(*) FROM staged_for_test").first()[0] == n


def test_every_hourly_variable_becomes_a_column(spark, scratch):
    def body(**hourly):
        return json.dumps({"latitude": 1.0, "longitude": 2.0, "hourly": {"time": ["2026-03-01T00:00", "2026-03-01T01:00"], **hourly}})
    responses = spark.createDataFrame(
        [(1, 1, DAY, DAY, 200, body(dew=[1, None])), (2, 1, DAY, DAY, 200, body(Dew=["wet", "dry"], latitude=[7, 8]))],
        "response_id bigint, location_id bigint, fetched_at timestamp, landed_at timestamp, http_status int, body string")
    table = LoadTable(spark, f"{scratch}/t")
    forecast_jobs.land_responses(responses, table, f"{scratch}/bad").collect()
    names = table.stored_names()
    rows = table.read().orderBy("response_id", "slot_index").select(*[f"`{names[n]}`" for n in ("dew", "Dew", "hourly_latitude", "latitude")])
    assert [tuple(r) for r in rows.collect()] == [(1.0, None, None, 1.0), (None, None, None, 1.0), (None, "wet", 7.0, 1.0), (None, "dry", 8.0, 1.0)]
    assert {tuple(r) for r in fp.variable_coverage(responses).collect()} == {
        ("dew", 1, 1, 1, 3), ("Dew", 2, 1, 2, 2), ("latitude", 2, 1, 2, 2)}


def test_typed_batches_keep_their_values(spark, scratch):
    batch = spark.sql("SELECT 1S AS a, double('NaN') AS b, array(1, 2) AS c, 1.50BD AS d, 'x' AS e "
                      "UNION ALL SELECT NULL, 2.5D, NULL, NULL, '7'")
    table = LoadTable(spark, f"{scratch}/t", "raw.t")
    report = typed_batches.ingest_batch(batch, table, DAY)
    assert [tuple(r)[1:] for r in report.orderBy("position").collect()] == [
        (1, "a", "int", 2, 1), (2, "b", "double", 2, 1), (3, "c", "string", 2, 1), (4, "d", "string", 2, 1), (5, "e", "string", 2, 0)]
    assert {tuple(r)[:5] for r in table.read().collect()} == {(1, None, "[1,2]", "1.50", "x"), (None, 2.5, None, None, "7")}


def test_a_large_day_is_replaced_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "ROWS_PER_FILE", 100, raising=False)
    day = F.when(F.col("id") < 1000, F.lit("2026-05-01")).when(F.col("id") < 1050, F.lit("2026-05-02")).cast("date")
    rows = spark.range(2050).select("id", day.alias("event_date"))  # the last thousand have no day
    path = f"{scratch}/table"
    # Tasks this small would be run as one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        incremental._replace_days(rows, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = incremental.read_stored(spark, path, rows.schema)
    assert sorted(r.id for r in stored.collect()) == list(range(2050))
    files = {r.event_date and str(r.event_date): r.n for r in stored.withColumn("file", F.input_file_name())
             .groupBy("event_date").agg(F.countDistinct("file").alias("n")).collect()}
    assert files["2026-05-01"] > 1 and files["2026-05-02"] == 1 and files[None] > 1
