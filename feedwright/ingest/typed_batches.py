"""Ingest of batches that already have column types, such as other systems' tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.tables.store import LoadTable, quoted

#: Table types by the type of the batch's column; every other type is stored as JSON text.
TABLE_TYPES = {"tinyint": "int", "smallint": "int", "int": "int", "bigint": "long", "float": "float", "double": "double",
               "boolean": "boolean", "date": "date", "timestamp": "timestamp", "timestamp_ntz": "timestamp", "string": "string"}


def table_value(field: T.StructField) -> tuple[str, Column]:
    """The table type of a column and its values in that type: NaN becomes NULL, times are UTC."""
    column, source = F.col(quoted(field.name)), field.dataType.simpleString()
    kind = TABLE_TYPES.get(source)
    if kind is None:  # JSON functions take no plain values, so the value is written as a list of one
        text = F.to_json(F.array(column), {"ignoreNullFields": "false"})
        return "string", F.when(column.isNotNull(), F.substring(text, F.lit(2), F.length(text) - 2))
    if kind in ("float", "double"):
        column = F.when(~F.isnan(column), column)
    return kind, column.cast(kind)


def ingest_batch(batch: DataFrame, table: LoadTable, loaded_at: dt.datetime) -> DataFrame:
    """Append ``batch`` whole as one load of the new table; report each column as it reads back.

    Returns table_name, position, column_name, type, rows_written and null_values.
    """
    values = [(f.name, *table_value(f)) for f in batch.schema.fields]
    typed = batch.select(*[column.alias(name) for name, _, column in values])
    table.create(typed.schema)
    names = table.stored_names()
    written = table.append(typed.toDF(*[names[name] for name, _, _ in values]), 1, loaded_at)
    report = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"), F.lit(kind).alias("type"),
                                F.lit(written).cast("bigint").alias("rows_written"),
                                F.count_if(F.col(quoted(names[name])).isNull()).alias("null_values"))
                       for i, (name, kind, _) in enumerate(values, start=1)])
    return table.read().agg(report.alias("report")).select(F.lit(table.name).alias("table_name"), F.inline("report"))
