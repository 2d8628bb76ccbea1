"""Consecutive ranks over a whole DataFrame without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here rows are range
partitioned (balanced by sampling), each partition numbers its own rows after a local sort,
and each partition's offset is the prefix sum of the partition sizes - a table with one row
per partition, small by construction and broadcast. The partitioned rows are checkpointed before
both parts read them: range bounds are sampled anew for each plan, and would differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in ``order`` (which must be a total order for exact ties)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id = (partition id << 33) + row index within the partition.
    tagged = ordered.withColumn("__mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("__part", F.shiftright(F.col("__mid"), 33))
              .withColumn("__local", F.col("__mid") - F.shiftleft(F.col("__part"), 33))).checkpoint()
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    ranked = tagged.join(F.broadcast(offsets), "__part")
    return ranked.withColumn(name, F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local") + 1).drop(
        "__mid", "__part", "__local", "__offset")
