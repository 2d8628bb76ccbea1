"""Parallelism guard for inputs stored in very few splits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's task slots when it has fewer splits than slots.

    A source held in one large row group scans as a single task, which would then also do all
    the parsing and pre-shuffle work alone. Large inputs have many splits already and pass
    through unchanged, so this adds no shuffle at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
