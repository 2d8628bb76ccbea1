"""A weather warehouse that later sessions find by name: raw table, staging view and daily mart.

All three live in a database of the session's catalog. The staging view is SQL over the raw table, so any
session reads it, and it follows every append. Each run writes the mart to a folder of its own and then
points the table there, so readers see the old mart or the new one, never half of it. Folders of earlier
runs stay, since readers may still use them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions.timeparse import FETCH_PATTERN, SLOT_MINUTE_PATTERN, SLOT_SECOND_PATTERN
from feedwright.operators.rollup import DAILY_COLUMNS, daily_rollup
from feedwright.plans import weather
from feedwright.tables.store import LoadTable, quoted

RAW_TABLE = "weather_events"
RAW_SCHEMA = ("event_time string, temperature_2m double, relative_humidity_2m bigint, wind_speed_10m double, precipitation double, "
              "weather_code bigint, surface_pressure double, latitude double, longitude double, timezone string, fetched_at string")

#: A coordinate as plain decimal text; Spark prints small numbers with an exponent.
_COORDINATE_TEXT = r"""CASE WHEN {0} = 0 THEN '0.0' WHEN NOT contains(CAST({0} AS STRING), 'E') THEN CAST({0} AS STRING)
        ELSE regexp_replace(CAST(CAST(CAST({0} AS STRING) AS DECIMAL(38, 28)) AS STRING), r'(\.\d+?)0+$', '$1') END"""

#: Staged readings as a query over the raw table {raw}: the same rows as ``weather.stage_weather`` gives.
STAGING_VIEW_SQL = rf"""
WITH texts AS (
  SELECT *, regexp_replace(event_time, r'^\s+|\s+$', '') AS slot FROM {{raw}} WHERE event_time IS NOT NULL
), typed AS (
  SELECT CASE WHEN slot RLIKE r'{SLOT_MINUTE_PATTERN}' OR slot RLIKE r'{SLOT_SECOND_PATTERN}' THEN try_cast(slot AS TIMESTAMP_NTZ) END AS event_ts,
    nullif(temperature_2m, double('NaN')) AS temperature_2m, relative_humidity_2m,
    nullif(wind_speed_10m, double('NaN')) AS wind_speed_10m, nullif(precipitation, double('NaN')) AS precipitation,
    nullif(surface_pressure, double('NaN')) AS surface_pressure, weather_code,
    nullif(latitude, double('NaN')) AS latitude, nullif(longitude, double('NaN')) AS longitude, timezone,
    CASE WHEN fetched_at RLIKE r'{FETCH_PATTERN}' THEN CAST(try_cast(fetched_at AS TIMESTAMP) AS TIMESTAMP_NTZ) END AS fetched_at,
    _load_id, event_time
  FROM texts
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_ts, latitude, longitude ORDER BY fetched_at DESC NULLS LAST, _load_id DESC NULLS LAST,
    event_time, temperature_2m NULLS LAST, relative_humidity_2m NULLS LAST, wind_speed_10m NULLS LAST, precipitation NULLS LAST,
    surface_pressure NULLS LAST, weather_code NULLS LAST, timezone NULLS LAST) AS place
  FROM typed
)
SELECT {", ".join(name for name, _ in weather.TYPED_COLUMNS)},
  md5(concat(date_format(event_ts, 'yyyy-MM-dd HH:mm:ss'), '|', {_COORDINATE_TEXT.format("latitude")}, '|',
      {_COORDINATE_TEXT.format("longitude")})) AS event_id,
  to_date(event_ts) AS event_date
FROM ranked WHERE place = 1
"""


class Summary(NamedTuple):
    appends: int
    raw_rows: int
    staged_rows: int
    mart_rows: int
    last_fetched_at: dt.datetime | None


class WeatherWarehouse:
    """The warehouse in ``database``. Sessions must use UTC; one writer at a time is assumed."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        self.root = spark.catalog.getDatabase(quoted(database)).locationUri.rstrip("/")
        self.raw = LoadTable(spark, f"{self.root}/{RAW_TABLE}", self.name(RAW_TABLE))

    @classmethod
    def create(cls, spark: SparkSession, database: str, root: str) -> WeatherWarehouse:
        """A new database under the folder ``root``, with an empty raw table and the staging view over it."""
        spark.sql(f"CREATE DATABASE {quoted(database)} LOCATION '{root}'")
        warehouse = cls(spark, database)
        warehouse.raw.create(T.StructType.fromDDL(RAW_SCHEMA))
        warehouse._declare(RAW_TABLE, warehouse.raw.full_schema(), warehouse.raw.path)
        query = STAGING_VIEW_SQL.replace("{raw}", warehouse.name(RAW_TABLE))
        spark.sql(f"CREATE VIEW {warehouse.name(weather.STAGING_VIEW)} AS {query}")
        return warehouse

    def name(self, relation: str) -> str:
        return f"{quoted(self.database)}.{quoted(relation)}"

    def _declare(self, relation: str, schema: T.StructType, path: str) -> None:
        columns = ", ".join(f"{quoted(c.name)} {c.dataType.simpleString()}" for c in schema)
        self.spark.sql(f"CREATE TABLE {self.name(relation)} ({columns}) USING parquet LOCATION '{path}'")

    def append(self, readings: DataFrame, loaded_at: dt.datetime) -> int:
        """Append raw readings (columns by name, others left out) as one load, empty ones too; returns their number."""
        known = [c for c in readings.columns if c in self.raw.data_schema().names]
        rows = self.raw.append(readings.select(known), self.raw.next_load_id(), loaded_at)
        self.spark.catalog.refreshTable(self.name(RAW_TABLE))
        return rows

    def staged(self) -> DataFrame:
        return self.spark.table(self.name(weather.STAGING_VIEW))

    def mart(self) -> DataFrame:
        return self.spark.table(self.name(weather.MART_TABLE))

    def rebuild_mart(self) -> None:
        """Build the daily mart from the staging view and put it in the place of the last one."""
        path = f"{self.root}/_marts/{weather.MART_TABLE}-{uuid.uuid4().hex[:12]}"
        mart = daily_rollup(self.staged()).select(*DAILY_COLUMNS)
        mart.write.parquet(path)
        if self.spark.catalog.tableExists(self.name(weather.MART_TABLE)):
            self.spark.sql(f"ALTER TABLE {self.name(weather.MART_TABLE)} SET LOCATION '{path}'")
        else:
            self._declare(weather.MART_TABLE, mart.schema, path)

    def summary(self) -> Summary:
        """What any session finds now."""
        rows, newest = self.mart().agg(F.count(F.lit(1)), F.max("last_fetched_at")).first()
        return Summary(self.raw.history().count(), self.spark.table(self.name(RAW_TABLE)).count(), self.staged().count(), rows, newest)
