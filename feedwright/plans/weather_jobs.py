"""Runnable weather jobs over a source folder (see :mod:`feedwright.sources.feed_tables`).

Each job takes ``(spark, source_dir)`` and returns a DataFrame. Jobs that materialise a table
write it under a fresh folder inside the session's shared folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions.casts import text_to_bigint, text_to_double
from feedwright.functions.timeparse import strip_space
from feedwright.ingest.upload_jobs import run_ingest
from feedwright.operators import reports
from feedwright.operators.rollup import daily_rollup, headline_kpis
from feedwright.plans import weather
from feedwright.session import run_dir
from feedwright.sources.feed_tables import read_feed_table
from feedwright.tables.store import LOAD_ID, LoadTable, quoted


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed_table(spark, source_dir, "weather_raw")


def staged_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged readings, exposed as the ``stg_weather`` view."""
    return weather.register_staging_view(spark, _raw(spark, source_dir))


def daily_weather_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild ``fct_weather_daily`` from the staged view; return the stored table."""
    staged = weather.register_staging_view(spark, _raw(spark, source_dir))
    path = f"{run_dir(spark, 'warehouse')}/{weather.MART_TABLE}"
    mart = weather.build_daily_mart(staged, path)
    mart.createOrReplaceTempView(weather.MART_TABLE)
    return mart


def uploaded_readings(table: LoadTable) -> DataFrame:
    """Raw readings of a table whose column types came from uploads: columns by exact name, absent ones NULL."""
    names, rows = table.stored_names(), table.read()
    numeric = {"bigint", "double"}

    def cell(name: str):
        if name not in names:
            return F.lit(None).cast("string").alias(name)
        column = F.col(quoted(names[name]))
        if name in ("event_time", "fetched_at", "timezone") or rows.schema[names[name]].dataType.simpleString() in numeric:
            return column.alias(name)
        return strip_space(column.cast("string")).alias(name)

    return rows.select(*[cell(name) for name in weather.RAW_COLUMNS], LOAD_ID)


def weather_uploads_to_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uploaded weather files -> raw loads -> staging view -> daily mart table, read back."""
    root = run_dir(spark, "warehouse")
    table = run_ingest(spark, read_feed_table(spark, source_dir, "upload_files"), root)["warehouse"].table("raw.weather_events")
    if not table.exists():
        table.create(T.StructType([T.StructField(name, T.StringType()) for name in weather.RAW_COLUMNS]))
    raw = uploaded_readings(table)
    staged = weather.register_staging_view(spark, raw)
    return weather.build_daily_mart(staged, f"{root}/marts.db/{weather.MART_TABLE}")


def _mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_rollup(weather.stage_weather(_raw(spark, source_dir)))


def model_build_and_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the staging view and the mart table, then report all nine assertions."""
    raw = _raw(spark, source_dir)
    weather.register_staging_view(spark, raw)
    # The view stays lazy for its readers; the checks and the mart share one materialised copy.
    staged = weather.stage_weather(raw).checkpoint()
    path = f"{run_dir(spark, 'warehouse')}/{weather.MART_TABLE}"
    mart = weather.build_daily_mart(staged, path)
    mart.createOrReplaceTempView(weather.MART_TABLE)
    return weather.check_suite(raw, staged, mart)


def dashboard_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return headline_kpis(_mart(spark, source_dir))


def mart_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.mart_listing(_mart(spark, source_dir))


def temperature_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.temperature_series(_mart(spark, source_dir))


def precipitation_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.precipitation_series(_mart(spark, source_dir))


def table_preview(spark: SparkSession, source_dir: str, n: int = reports.PREVIEW_DEFAULT) -> DataFrame:
    return reports.table_preview(_raw(spark, source_dir), n)


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.table_profile(_raw(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    staged = weather.stage_weather(raw)
    return weather.not_null_report(raw, staged, daily_rollup(staged))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    from feedwright.operators.quality import duplicate_values
    return duplicate_values(weather.stage_weather(_raw(spark, source_dir)), "event_id")


def check_failure_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows failing a not-null assertion, written to a quarantine table and read back."""
    rows = weather.failure_rows(_raw(spark, source_dir))
    path = f"{run_dir(spark, 'quarantine')}/weather_check_failures"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*rows.columns)


def raw_null_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather.raw_null_filter(_raw(spark, source_dir))


def parse_event_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather.parse_event_times(_raw(spark, source_dir))


def parse_fetched_at(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather.parse_fetched_at(_raw(spark, source_dir))


def typed_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather.typed_projection(weather.raw_null_filter(_raw(spark, source_dir)))


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather.surrogate_keys(_raw(spark, source_dir))


def cast_measure_text(texts: DataFrame) -> DataFrame:
    """Lenient casts of measure text: humidity rounds to bigint, temperature reads as double.

    Takes columns ``humidity_text`` and ``temperature_text`` (other columns pass through).
    Bad values ('x', 'NaN', blanks) become NULL; '85.6' rounds half away from zero to 86.
    """
    return texts.withColumn("humidity", text_to_bigint("humidity_text")).withColumn(
        "temperature", text_to_double("temperature_text"))
