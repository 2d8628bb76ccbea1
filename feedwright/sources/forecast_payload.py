"""Forecast service responses: classify, set aside the bad ones, flatten the good ones.

A good body is one JSON object with ``latitude``, ``longitude``, an optional ``timezone``
and ``hourly``: parallel arrays ``time``, ``temperature_2m``, ... of equal length. Whether a body is
good is judged on Spark's VARIANT type, whose parser is strict; good bodies are read with its JSON
functions. No Python runs, one response is one row, so the work spreads over the cluster with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions.casts import DECIMAL_PATTERN, text_to_bigint, text_to_double
from feedwright.functions.text import iso_utc_text

# Hourly variables every reading has a column for, with their raw-table types, in raw column order.
HOURLY_VARIABLES = [
    ("temperature_2m", "double"),
    ("relative_humidity_2m", "bigint"),
    ("wind_speed_10m", "double"),
    ("precipitation", "double"),
    ("weather_code", "bigint"),
    ("surface_pressure", "double"),
    ("apparent_temperature", "double"),
]

FLAT_COLUMNS = (["response_id", "slot_index", "event_time"] + [n for n, _ in HOURLY_VARIABLES]
                + ["latitude", "longitude", "timezone", "fetched_at"])

QUARANTINE_COLUMNS = ["response_id", "location_id", "fetched_at", "reason", "body_chars"]


def _hourly_text(body: Column) -> Column:
    return F.get_json_object(body, "$.hourly")


def _parsed(responses: DataFrame) -> DataFrame:
    """``responses`` with ``__doc``, the body as a strictly parsed variant: NULL unless it is one complete JSON document.

    The parser stops after the first document and ignores the rest, so the body is parsed as the
    first of two array elements, the second being its own hash: what follows the body must be read too.
    A name that an object has twice counts with its last value.
    """
    mark = F.xxhash64("body")
    both = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), mark.cast("string"), F.lit("]")))
    conf, key = responses.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(key)
    conf.set(key, "true")  # read when the expression is analysed, just below
    try:
        read = responses.withColumn("__both", both)
    finally:
        conf.set(key, before)
    whole = (F.array_size(F.try_variant_get("__both", "$", "array<variant>")) == 2) & (F.try_variant_get("__both", "$[1]", "bigint") == mark)
    return read.withColumn("__doc", F.when(whole, F.try_variant_get("__both", "$[0]", "variant"))).drop("__both")


def classify(responses: DataFrame) -> DataFrame:
    """Responses with a ``reason``: the first one why a response cannot be flattened, NULL when it can.

    http_error, empty, invalid_json (the body is not one complete JSON object), no_hourly (hourly is
    not an object or hourly.time is not an array), ragged (an array under hourly, whatever its name,
    differs in length from hourly.time). Missing variables, timezone or null elements are fine.
    """
    hourly = F.try_variant_get("__doc", "$.hourly", "map<string,variant>")
    lengths = F.transform_values(hourly, lambda _, v: F.array_size(F.try_variant_get(v, "$", "array<variant>")))
    read = _parsed(responses).withColumn("__lengths", lengths)
    n_time = F.try_element_at("__lengths", F.lit("time"))
    reason = (F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http_error"))
              .when(F.col("body").isNull() | (F.regexp_replace("body", r"\s", "") == ""), F.lit("empty"))
              .when(F.try_variant_get("__doc", "$", "map<string,variant>").isNull(), F.lit("invalid_json"))
              .when(n_time.isNull(), F.lit("no_hourly"))
              .when(F.exists(F.map_values("__lengths"), lambda n: n.isNotNull() & (n != n_time)), F.lit("ragged")))
    return read.withColumn("reason", reason).drop("__doc", "__lengths")


def quarantine(responses: DataFrame) -> DataFrame:
    """Responses set aside, with their reason and body length in characters."""
    judged = classify(responses).select("response_id", "location_id", "fetched_at", "reason",
                                        F.length("body").cast("int").alias("body_chars"))
    return judged.checkpoint().where(F.col("reason").isNotNull())


def good_responses(responses: DataFrame) -> DataFrame:
    """Responses that can be flattened; checkpointed, as a filter by reason would parse a body again for each condition."""
    return classify(responses).checkpoint().where(F.col("reason").isNull()).drop("reason")


def hourly_arrays(good: DataFrame, without: tuple[str, ...] = ()) -> DataFrame:
    """(response_id, landed_at, name, values): each array under hourly but time, by its exact name."""
    arrays = good.select("response_id", "landed_at", F.explode(F.map_filter(
        F.from_json(_hourly_text(F.col("body")), "map<string,string>"),
        lambda name, _: ~name.isin("time", *without))).alias("name", "text"))
    return arrays.where(F.json_array_length("text").isNotNull()).select(
        "response_id", "landed_at", "name", F.from_json("text", "array<string>").alias("values"))


def variable_coverage(good: DataFrame) -> DataFrame:
    """Per hourly variable: the first response with it, how many have it, and the slots with and without a value."""
    slots = good.agg(F.sum(F.json_array_length(F.get_json_object("body", "$.hourly.time")))).first()[0] or 0
    present = F.sum(F.size(F.filter("values", lambda v: v.isNotNull()))).cast("bigint")
    return hourly_arrays(good).groupBy(F.col("name").alias("variable")).agg(
        F.min_by("response_id", F.struct("landed_at", "response_id")).alias("first_response_id"),
        F.count(F.lit(1)).alias("responses"), present.alias("readings"),
        (F.lit(slots).cast("bigint") - present).alias("missing_readings"))


def new_variables(good: DataFrame) -> list[tuple[str, str]]:
    """(name, type) of the hourly arrays besides the usual ones; double if every value is a number, else string."""
    values = hourly_arrays(good, tuple(name for name, _ in HOURLY_VARIABLES))
    numeric = F.forall("values", lambda v: v.isNull() | v.rlike(DECIMAL_PATTERN))
    found = values.groupBy("name").agg(F.bool_and(numeric).alias("numeric")).orderBy("name")
    return [(r["name"], "double" if r["numeric"] else "string") for r in found.collect()]


def _body_schema(variables: list[tuple[str, str]]) -> T.StructType:
    arrays = [T.StructField(name, T.ArrayType(T.StringType())) for name in ["time", *(n for n, _ in variables)]]
    return T.StructType([T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
                         T.StructField("timezone", T.StringType()), T.StructField("hourly", T.StructType(arrays))])


def _typed(cell: Column, kind: str) -> Column:
    return {"double": text_to_double, "bigint": text_to_bigint}.get(kind, lambda c: c)(cell)


def flatten(good: DataFrame, extra: tuple[str, ...] = (), more: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """One raw reading per response and hourly slot (slot_index from 0).

    Coordinates and time zone are the body's (time zone 'UTC' when absent or null); the fetch
    time is the response's, as ISO text with a +00:00 offset. ``extra`` carries response
    columns along (for example ``landed_at``), and ``more`` lists further hourly variables to
    read, as (name, type, output column).
    """
    hourly = F.from_json(_hourly_text(F.col("body")), "map<string,string>")
    others = [F.from_json(F.try_element_at(hourly, F.lit(name)), "array<string>").alias(f"__{i}")
              for i, (name, _, _) in enumerate(more or [])]
    parsed = good.select("response_id", "fetched_at", *extra,
                         F.from_json("body", _body_schema(HOURLY_VARIABLES)).alias("p"), *others)
    slots = parsed.select(
        "response_id", "fetched_at", *extra, "p", *[f"__{i}" for i in range(len(others))],
        F.posexplode("p.hourly.time").alias("slot_index", "event_time"))
    idx = F.col("slot_index") + 1
    values = []
    for name, kind in HOURLY_VARIABLES:
        cell = F.try_element_at(F.col("p.hourly").getField(name), idx)
        values.append(_typed(cell, kind).alias(name))
    for i, (_, kind, column) in enumerate(more or []):
        values.append(_typed(F.try_element_at(F.col(f"__{i}"), idx), kind).alias(column))
    return slots.select(
        "response_id", F.col("slot_index").cast("int").alias("slot_index"),
        F.col("event_time").cast("string").alias("event_time"), *values,
        F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"),
        F.coalesce(F.col("p.timezone"), F.lit("UTC")).alias("timezone"),
        iso_utc_text("fetched_at").alias("fetched_at"), *extra)


def carries_variable(good: DataFrame, name: str) -> Column:
    """True for responses whose hourly object has the variable ``name``."""
    return F.array_contains(F.json_object_keys(_hourly_text(F.col("body"))), F.lit(name))
