"""Connected components of a large link table, by rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.corpus import discard, saved


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that it is connected to.

    Each round takes the smallest label among an id and its neighbours, then the label of that
    label, so that long chains shorten quickly; minima are combined before each shuffle. Null
    ids and loops are ignored; an empty table gives an empty result.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL AND a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = saved(links.distinct(), "links")
    both = links.union(links.select("b", "a"))
    labels = saved(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
                .join(labels, F.col("a") == F.col("id")).select("id", F.least("near", "component").alias("next"), "component"))
        far = labels.select(F.col("id").alias("next"), F.col("component").alias("jump"))
        new = saved(near.join(far, "next").select("id", F.least("next", "jump").alias("component"),
                                                  (F.least("next", "jump") < F.col("component")).alias("changed")), "labels")
        discard(labels)
        labels = new
        if new.where("changed").isEmpty():
            discard(links)
            return new.select("id", "component")
