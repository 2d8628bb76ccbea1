"""Find benchmark items in documents, also with a few characters changed.

An item that occurs with at most e edits leaves at least one of its e + 1 pieces untouched. An
Aho-Corasick automaton of all pieces finds those in one pass over a text; around each hit, Myers'
bit-parallel algorithm gives the least edit distance between the item and any part of the text.
"""

from __future__ import annotations

import math
from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedwright.llm.corpus import read_documents

BLOCK_CHARS = 1_000_000  # of benchmark text that is searched for at once


def plain(text: str) -> str:
    """Lower case, with white space reduced to single spaces."""
    return " ".join(text.lower().split())


def least_distance(item: str, text: str) -> int:
    """The least edit distance between ``item`` and any part of ``text``."""
    size = len(item)
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, distance, best = full, 0, size, size
    for c in text:
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        best = min(best, distance)
        rise, fall = rise << 1, fall << 1
        up, down = full & (fall | ~(diagonal | rise)), full & rise & diagonal
    return best


class ItemFinder:
    """Searches texts for all of ``items`` (plain texts), each with its own budget of edits."""

    def __init__(self, items: list[str], error_rate: float):
        self.items, self.budgets = items, [int(error_rate * len(t)) for t in items]
        pieces = defaultdict(list)
        for k, (item, budget) in enumerate(zip(items, self.budgets)):
            cuts = [i * len(item) // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[item[a:b]].append((k, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """(index, distance) of every item that occurs in ``text`` within its budget."""
        text, spans = plain(text), defaultdict(list)
        for end, (size, places) in self.automaton.iter(text):
            for k, offset in places:
                budget, start = self.budgets[k], end + 1 - size - offset
                a, b = max(0, start - budget), start + len(self.items[k]) + budget
                if spans[k] and a <= spans[k][-1][1] and a >= spans[k][-1][0]:
                    spans[k][-1][1] = max(b, spans[k][-1][1])
                else:
                    spans[k].append([a, b])
        found = []
        for k, places in sorted(spans.items()):
            item = self.items[k]
            distance = 0 if item in text else min(least_distance(item, text[a:b]) for a, b in places)
            if distance <= self.budgets[k]:
                found.append((k, distance))
        return found


def with_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 20,
               text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with a column leaks: an array of (item_id, distance) for the benchmark items in its text.

    Case and runs of white space don't count. An item may differ in ``error_rate`` of its characters;
    items of under ``min_chars`` characters, null or empty ones among them, are no evidence and are
    not searched for. Null and empty texts have no leaks, documents are judged row by row, and empty
    tables give empty results. Items that repeat are each reported. An input column leaks is replaced.

    The benchmark is searched in blocks of about ``BLOCK_CHARS`` characters, one after another, so
    that what tasks hold is bounded however long it is.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    leaks = F.array().cast("array<struct<item_id:long,distance:int>>")
    for block in range(blocks):
        own = [(r.item_id, plain(r.text)) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        own = sorted((x for x in own if len(x[1]) >= min_chars), key=str)
        if own:
            leaks = F.concat(leaks, _finder(spark, own, error_rate)(F.col(text_col)))
    return docs.withColumn("leaks", leaks)


def _finder(spark: SparkSession, items: list[tuple[int | None, str]], error_rate: float):
    shared, made = spark.sparkContext.broadcast(items), []

    @arrow_udf("array<struct<item_id:long,distance:int>>")
    def find(text: pa.Array) -> pa.Array:
        if not made:
            made.append(ItemFinder([t for _, t in shared.value], error_rate))
        return pa.array([[{"item_id": shared.value[k][0], "distance": d} for k, d in made[0].find(t.as_py() or "")] for t in text],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])))

    return find


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, item_id, distance): every benchmark item that a document contains, and how many edits it took."""
    found = with_leaks(read_documents(spark, sf_dir).select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    # A plain explode would first filter on the size of leaks, and search every text a second time for that.
    each = found.select("doc_id", F.explode_outer("leaks").alias("leak")).where("leak IS NOT NULL")
    return each.select("doc_id", "leak.item_id", "leak.distance")
