"""Fill hours that staging lacks from forecast responses that landed but never reached the raw table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.timeparse import parse_slot_time
from feedwright.operators.latest import latest_per_key
from feedwright.operators.partitioning import spread
from feedwright.plans.feed_health import PLACE, gaps
from feedwright.sources import forecast_payload as fp
from feedwright.tables.store import LoadTable

MEASURES = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation", "weather_code", "surface_pressure"]
FILLED_COLUMNS = [*PLACE, "missing_hour", "response_id", "slot_index", *MEASURES]


def fillings(raw: DataFrame, responses: DataFrame) -> DataFrame:
    """For each missing hour of a place, the reading of the newest response that has one, as flattened.

    Ties between fetches go to the later landing, then the greater response and slot. Places must be equal.
    """
    hours = gaps(raw).select(*PLACE, F.explode(F.sequence("gap_start", "gap_end", F.expr("INTERVAL 1 HOUR"))).alias("missing_hour"))
    readings = fp.flatten(fp.good_responses(spread(responses)), extra=("landed_at",)).withColumn(
        "missing_hour", F.date_trunc("hour", parse_slot_time("event_time")).cast("timestamp_ntz"))
    keys = [*PLACE, "missing_hour"]
    newest = [F.col(c).desc() for c in ("fetched_at", "landed_at", "response_id", "slot_index")]
    # Joined first: ranking sorts what it gets, and most readings are of hours that aren't missing.
    return latest_per_key(readings.dropna(subset=keys).join(hours, keys, "left_semi"), keys, newest)


def backfill(table: LoadTable, responses: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Append the fillings to the raw table as one load and return them; without any, nothing is appended."""
    filled = fillings(table.read(), responses).checkpoint()
    if not filled.isEmpty():
        names = table.data_schema().names
        table.append(filled.select([c for c in filled.columns if c in names]), table.next_load_id(), loaded_at)
    return filled.select(FILLED_COLUMNS)
