"""Scans of raw Parquet files: evolving columns, day-partition folders, mixed column types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC_RANK = {T.ByteType: 0, T.ShortType: 1, T.IntegerType: 2, T.LongType: 3,
                 T.FloatType: 4, T.DoubleType: 5}


def read_evolving(spark: SparkSession, paths: Sequence[str] | str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Files whose column sets and orders differ, aligned by name (absent columns NULL).

    Uses Parquet schema merging, which needs every column to have one type across files;
    use :func:`read_unified` when types differ. ``columns`` fixes the output order.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    if columns is None:
        return df
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns])


def read_partitioned(spark: SparkSession, root: str, partition_column: str,
                     partition_type: str = "date") -> DataFrame:
    """A table stored in ``column=value`` folders under ``root``.

    Only the partition folders are scanned (files directly under the root are not part of
    the table); hidden and underscore files are skipped by Spark's file index, and the
    partition column is restored from folder names with the given type.
    """
    df = (spark.read.option("basePath", root).option("mergeSchema", "true")
          .parquet(f"{root.rstrip('/')}/{partition_column}=*"))
    return df.withColumn(partition_column, F.col(partition_column).cast(partition_type))


def common_type(types: Sequence[T.DataType]) -> T.DataType:
    """The widest of the given types: numbers widen to the widest number, else string."""
    distinct = {t.simpleString(): t for t in types}
    if len(distinct) == 1:
        return next(iter(distinct.values()))
    if all(type(t) in _NUMERIC_RANK for t in distinct.values()):
        return max(distinct.values(), key=lambda t: _NUMERIC_RANK[type(t)])
    return T.StringType()


def read_unified(spark: SparkSession, groups: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Files in schema groups (one path each) whose column types differ between groups.

    Each group is read with its own schema, every column is cast to the common type across
    groups, and the groups are unioned by name (absent columns NULL). The driver reads one
    schema per group, not per file.
    """
    frames = [spark.read.parquet(p) for p in groups]
    by_name: dict[str, list[T.DataType]] = {}
    order: list[str] = []
    for df in frames:
        for f in df.schema.fields:
            if f.name not in by_name:
                by_name[f.name] = []
                order.append(f.name)
            by_name[f.name].append(f.dataType)
    target = {name: common_type(ts) for name, ts in by_name.items()}
    out = None
    for df in frames:
        cast = df.select(*[F.col(c).cast(target[c]).alias(c) for c in df.columns])
        out = cast if out is None else out.unionByName(cast, allowMissingColumns=True)
    names = list(columns) if columns is not None else order
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).alias(c) for c in names])


def register_source_view(spark: SparkSession, paths: Sequence[str] | str, name: str) -> DataFrame:
    """Expose raw files under a SQL name; registering again replaces the view harmlessly."""
    read_evolving(spark, paths).createOrReplaceTempView(name)
    return spark.table(name)
