"""Warehouse file listings: which paths are table data files, and of which table and partition.

A listing row is (file_path, file_size_bytes, modified_at, record_count) with paths shaped
``/warehouse/<namespace>.db/<table>/[_load_date=<day>/]<file>``. Markers, checksums, attempt
folders and other hidden names are not data; a path listed twice counts once (latest row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.latest import latest_per_key

TABLE_PATTERN = r"^/warehouse/([^/]+)\.db/([^/]+)/"
PARTITION_PATTERN = r"/_load_date=([^/]*)/"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def data_files(listing: DataFrame) -> DataFrame:
    """Data files with namespace, table, table_name and partition_value columns."""
    parts = F.split(F.col("file_path"), "/")
    visible = F.forall(parts, lambda c: ~(c.startswith("_") | c.startswith("."))
                       | c.startswith("_load_date="))
    is_data = F.col("file_path").endswith(".parquet") & visible & F.col("file_path").rlike(TABLE_PATTERN)
    files = latest_per_key(listing.where(is_data), ["file_path"],
                           [F.col("modified_at").desc_nulls_last(),
                            F.col("file_size_bytes").desc_nulls_last()])
    value = F.regexp_extract(F.col("file_path"), PARTITION_PATTERN, 1)
    has_dir = F.col("file_path").rlike(PARTITION_PATTERN)
    return files.select(
        "*",
        F.regexp_extract(F.col("file_path"), TABLE_PATTERN, 1).alias("namespace"),
        F.regexp_extract(F.col("file_path"), TABLE_PATTERN, 2).alias("table"),
        F.when(has_dir & (value != F.lit(NULL_PARTITION)) & (value != ""), value).alias("partition_value"),
    ).withColumn("table_name", F.concat_ws(".", "namespace", "table"))


def compaction_candidates(listing: DataFrame, target_bytes: int = 134217728) -> DataFrame:
    """Partitions with at least two small files (below ``target_bytes``), with a file plan."""
    files = data_files(listing)
    small = F.col("file_size_bytes") < F.lit(target_bytes)
    stats = files.groupBy("table_name", "partition_value").agg(
        F.count_if(small).cast("bigint").alias("small_files"),
        F.coalesce(F.sum(F.when(small, F.col("file_size_bytes"))), F.lit(0)).cast("bigint").alias("small_bytes"),
        F.count(F.lit(1)).alias("total_files"),
        F.sum("file_size_bytes").cast("bigint").alias("total_bytes"),
    )
    planned = F.greatest(F.lit(1), F.ceil(F.col("small_bytes") / F.lit(target_bytes))).cast("bigint")
    return stats.where(F.col("small_files") >= 2).withColumn("planned_files", planned)


def table_inventory(listing: DataFrame) -> DataFrame:
    """One row per table with its files, bytes, rows, unknown-count files and partitions."""
    files = data_files(listing)
    return files.groupBy("namespace", F.col("table").alias("table_name")).agg(
        F.count(F.lit(1)).alias("data_files"),
        F.sum("file_size_bytes").cast("bigint").alias("total_bytes"),
        F.sum("record_count").cast("bigint").alias("total_records"),
        F.count_if(F.col("record_count").isNull()).cast("bigint").alias("unknown_record_files"),
        (F.count_distinct("partition_value")
         + F.max(F.when(F.col("partition_value").isNull(), 1).otherwise(0))).cast("bigint").alias("partitions"),
        F.max("modified_at").alias("last_modified"),
    )


def namespace_tables(listing: DataFrame, namespace: str = "raw") -> DataFrame:
    """Tables of ``namespace`` (compared exactly) that hold at least one data file."""
    files = data_files(listing).where(F.col("namespace") == F.lit(namespace))
    return files.select("namespace", F.col("table").alias("table_name")).distinct()
