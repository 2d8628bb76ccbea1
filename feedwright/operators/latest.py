"""Latest row per key: the revision that wins among many versions of the same record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each key (NULL counting as a value), the first row under ``order``.

    ``order`` lists sort expressions, most significant first, e.g.
    ``[F.col("fetched_at").desc_nulls_last(), F.col("_load_id").desc_nulls_last()]``.
    The whole winning row is kept, NULL measures included.

    Planned as ``row_number() = 1``, which Spark turns into a WindowGroupLimit on both sides
    of the single exchange: each map task drops its losing revisions before the shuffle, so a
    key revised thousands of times still moves only one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
