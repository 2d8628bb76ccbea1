"""Events with the forecast that was known when they happened, so that no later knowledge slips in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.casts import na_to_null
from feedwright.functions.timeparse import parse_slot_time
from feedwright.ingest.plan import IngestPlan, plan_ingest
from feedwright.plans import weather
from feedwright.sources.feed_tables import read_feed_table

EVENTS_TABLE = "raw.events"


def uploaded_events(plan: IngestPlan, table_name: str = EVENTS_TABLE) -> DataFrame:
    """One row per data row of the accepted uploads to a table: file_id, row_number, event_id, event_type, event_at."""
    accepted = plan.decisions.where(F.col("accepted") & (F.col("table_name") == table_name)).select("file_id")
    rows = plan.parsed.join(accepted, "file_id", "left_semi").select(
        "file_id", "format", "parsed.columns", F.posexplode("parsed.rows").alias("at", "values"))

    def cell(name: str):
        text = F.try_element_at("values", F.array_position("columns", F.lit(name)).cast("int"))
        present = F.when(F.array_contains("columns", F.lit(name)), text)
        return F.when(F.col("format") == "csv", na_to_null(present)).otherwise(present)

    return rows.select("file_id", (F.col("at") + 1).cast("bigint").alias("row_number"), cell("event_id").alias("event_id"),
                       cell("event_type").alias("event_type"), parse_slot_time(cell("event_time")).alias("event_at"))


def with_known_forecast(events: DataFrame, raw: DataFrame, latitude: float, longitude: float) -> DataFrame:
    """``events`` with the place's forecast for their hour, out of what was loaded by ``event_at``.

    The latest fetch wins, then the later load. Events without a time or forecast stay, with NULLs. What
    one place was told about one hour fits in a row, so events are joined by hour and never grouped.
    """
    typed = weather.typed_projection(weather.raw_null_filter(raw), keep=("_load_id", "_loaded_at"))
    reading = F.struct("fetched_at", "_load_id", "temperature_2m", "precipitation")
    known = (typed.where((F.col("latitude") == latitude) & (F.col("longitude") == longitude) & F.col("event_ts").isNotNull())
             .groupBy("event_ts", F.col("_loaded_at").cast("timestamp_ntz").alias("since")).agg(F.max(reading).alias("reading"))
             .groupBy(F.col("event_ts").alias("hour")).agg(F.collect_list(F.struct("since", "reading")).alias("versions")))
    hour = F.date_trunc("hour", "event_at").cast("timestamp_ntz")
    in_time = F.filter("versions", lambda v: v["since"] <= F.col("event_at"))
    best = F.array_max(F.transform(in_time, lambda v: v["reading"]))
    return events.withColumn("hour", hour).join(known, "hour", "left").withColumn("best", best).select(
        *events.columns, "best.temperature_2m", "best.precipitation", F.col("best.fetched_at").alias("forecast_fetched_at"))


def events_with_known_forecast(spark: SparkSession, source_dir: str, latitude: float = 47.375, longitude: float = 9.125) -> DataFrame:
    """Uploaded events beside the forecast that the raw table held for a place at that moment."""
    events = uploaded_events(plan_ingest(read_feed_table(spark, source_dir, "upload_files")))
    return with_known_forecast(events, read_feed_table(spark, source_dir, "weather_raw"), latitude, longitude)
