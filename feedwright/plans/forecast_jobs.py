"""Forecast feed jobs: landed responses -> raw weather table -> staging -> daily mart.

Each good response becomes one load of the raw table, with load ids rising in landed order.
All loads of a run are written in one distributed append (each row tagged with its own load),
which leaves the table exactly as one append per response would, without one job per response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.operators.latest import latest_per_key
from feedwright.operators.partitioning import spread
from feedwright.operators.ranking import global_rank
from feedwright.operators.rollup import daily_rollup
from feedwright.plans import weather
from feedwright.session import run_dir
from feedwright.sources import forecast_payload as fp
from feedwright.sources.feed_tables import read_feed_table
from feedwright.tables.store import LOAD_DATE, LOAD_ID, LOADED_AT, LoadTable

RAW_TABLE_SCHEMA = T.StructType(
    [T.StructField("event_time", T.StringType())]
    + [T.StructField(n, T.DoubleType() if k == "double" else T.LongType())
       for n, k in fp.HOURLY_VARIABLES if n != "apparent_temperature"]
    + [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
       T.StructField("timezone", T.StringType()), T.StructField("fetched_at", T.StringType()),
       T.StructField("response_id", T.LongType()), T.StructField("slot_index", T.IntegerType())]
)
# Raw column order of the weather table: the hourly measures follow the weather raw layout.
RAW_TABLE_SCHEMA = T.StructType([RAW_TABLE_SCHEMA[n] for n in weather.RAW_COLUMNS]
                                + [RAW_TABLE_SCHEMA["response_id"], RAW_TABLE_SCHEMA["slot_index"]])
def landed_order() -> list:
    """Landed order: landing time, ties by response id."""
    return [F.col("landed_at").asc(), F.col("response_id").asc()]


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed_table(spark, source_dir, "forecast_responses")


def flatten_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return fp.flatten(fp.good_responses(_responses(spark, source_dir)))


def forecast_payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set-aside responses, written to a quarantine table and read back."""
    bad = fp.quarantine(_responses(spark, source_dir))
    path = f"{run_dir(spark, 'quarantine')}/forecast_responses"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*fp.QUARANTINE_COLUMNS)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with one header line: RFC 4180 quoting, NULL as an empty field, text kept verbatim."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read :func:`export_csv` output back, casting each column to ``schema``'s type.

    A quoted empty field reads as empty text and an unquoted one as NULL.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("nullValue", "\u0000\u0001").schema(text_schema).csv(path))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_export_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = flatten_forecast(spark, source_dir)
    path = f"{run_dir(spark, 'landing')}/forecast_csv"
    export_csv(rows, path)
    return read_csv_export(spark, path, rows.schema)


def latest_response_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recent response of each place (ties: later landing, then greater id)."""
    latest = latest_per_key(_responses(spark, source_dir), ["location_id"],
                            [F.col("fetched_at").desc(), F.col("landed_at").desc(),
                             F.col("response_id").desc()])
    return latest.select("location_id", "response_id", "fetched_at", "http_status")


def land_responses(responses: DataFrame, table: LoadTable, quarantine_path: str,
                   first_load_id: int = 1, quarantine_mode: str = "append") -> DataFrame:
    """Append every good response as one load of ``table``; quarantine the rest.

    Loads that the table has already are not written again, so a landing that stopped can be repeated
    with the same ``first_load_id`` and a quarantine folder of its own that is overwritten.

    Hourly variables that the table lacks become new columns, under their exact names; one that is
    named like a column of something else (latitude, say) becomes hourly_latitude. Returns one receipt per response: response_id, status ('appended' or 'quarantined'),
    rows_written and load_seq (rank among appended responses in landed order).
    """
    classified = fp.classify(spread(responses)).checkpoint()  # parse every body once
    (classified.where(F.col("reason").isNotNull())
     .select("response_id", "location_id", "fetched_at", "reason",
             F.length("body").cast("int").alias("body_chars"))
     .write.mode(quarantine_mode).parquet(quarantine_path))
    good = classified.where(F.col("reason").isNull()).drop("reason")
    ranked = global_rank(good, landed_order(), "load_seq")
    if not table.exists():
        table.create(RAW_TABLE_SCHEMA)
    carries = good.where(fp.carries_variable(good, "apparent_temperature")).limit(1).count() > 0
    if carries and "apparent_temperature" not in table.data_schema().names:
        table.add_columns([T.StructField("apparent_temperature", T.DoubleType())])
    schema = table.data_schema()
    stored = {f.name: f.dataType.simpleString() for f in schema.fields}
    new = [(n, f"hourly_{n}" if n in (*fp.FLAT_COLUMNS, "load_seq", "landed_at") else n, kind)
           for n, kind in fp.new_variables(good)]
    table.add_columns([T.StructField(column, T.DoubleType() if kind == "double" else T.StringType())
                       for _, column, kind in new if column not in stored])
    names = table.stored_names()
    flat = fp.flatten(ranked, extra=("load_seq", "landed_at"),
                      more=[(n, stored.get(column, kind), names[column]) for n, column, kind in new])
    tagged = (flat.withColumn(LOAD_ID, F.col("load_seq") + F.lit(first_load_id - 1))
              .withColumn(LOADED_AT, F.col("landed_at"))
              .withColumn(LOAD_DATE, F.to_date(F.col("landed_at"))))
    table.append_loads(tagged, ranked.select((F.col("load_seq") + F.lit(first_load_id - 1)).alias("load_id"), F.col("landed_at").alias("loaded_at")))
    counts = ranked.select("response_id", "load_seq",
                           F.json_array_length(F.get_json_object("body", "$.hourly.time"))
                           .cast("bigint").alias("slots"))
    receipts = classified.select("response_id", "reason").join(counts, "response_id", "left")
    return receipts.select(
        "response_id",
        F.when(F.col("reason").isNull(), F.lit("appended")).otherwise(F.lit("quarantined")).alias("status"),
        F.when(F.col("reason").isNull(), F.col("slots")).otherwise(F.lit(0)).cast("bigint").alias("rows_written"),
        (F.col("load_seq") + F.lit(first_load_id - 1)).cast("bigint").alias("load_seq"))


def _warehouse_raw(spark: SparkSession) -> tuple[LoadTable, str, str]:
    root = run_dir(spark, "warehouse")
    return (LoadTable(spark, f"{root}/raw.db/weather_events", "raw.weather_events"),
            f"{root}/quarantine/forecast_responses", root)


def forecast_fetch_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    table, quarantine_path, root = _warehouse_raw(spark)
    receipts = land_responses(_responses(spark, source_dir), table, quarantine_path)
    path = f"{root}/receipts/forecast_ingest"
    receipts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forecast_variable_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every hourly variable as a column; tell since when and how completely each arrives."""
    responses = _responses(spark, source_dir)
    table, quarantine_path, _ = _warehouse_raw(spark)
    land_responses(responses, table, quarantine_path)
    return fp.variable_coverage(fp.good_responses(spread(responses)))


def forecast_to_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses -> raw loads -> staging view -> daily mart table, read back."""
    table, quarantine_path, root = _warehouse_raw(spark)
    land_responses(_responses(spark, source_dir), table, quarantine_path)
    staged = weather.register_staging_view(spark, table.read())
    return weather.build_daily_mart(staged, f"{root}/marts.db/{weather.MART_TABLE}")
