"""Hard negatives for contrastive training, found in packed R-trees over all vectors.

Vectors are sorted by one coordinate after another and cut into tiles of equal size (sort-tile-
recursive packing), whose bounding boxes form a tree. From a box and a query vector, each coordinate
gives an interval for its share of the inner product; their sums bound the scores inside. A search
opens the most promising box first, skips boxes outside its window of scores, and ends when no box
left can beat the results it has.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.corpus import discard, saved

LEAF, FAN_OUT = 256, 8
TREE, CHUNK = 32_768, 16_384  # vectors of one tree, and queries that search it in one task
TOGETHER = 256  # queries whose products with a leaf are taken at once


def tiled(vectors: np.ndarray) -> np.ndarray:
    """An order of the rows in which every ``LEAF`` of them lie close together."""
    widest = np.argsort(-vectors.std(0), kind="stable")

    def cut(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        rows = rows[np.argsort(vectors[rows, widest[depth % len(widest)]], kind="stable")]
        tiles = math.ceil(len(rows) / LEAF)
        if tiles < 2:
            return [rows]
        half = (tiles + 1) // 2 * LEAF
        return cut(rows[:half], depth + 1) + cut(rows[half:], depth + 1)

    return np.concatenate(cut(np.arange(len(vectors)), 0))


class RTree:
    """Boxes over ``vectors`` in tiled order; children of a node follow each other, leaves come first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        low, high = (f.reduceat(vectors, np.arange(0, len(ids), LEAF), axis=0) for f in (np.minimum, np.maximum))
        lows, highs, self.children, first = [low], [high], [], 0
        self.leaves = len(low)
        while len(low) > 1:
            starts = np.arange(0, len(low), FAN_OUT)
            self.children += [range(first + a, first + min(a + FAN_OUT, len(low))) for a in starts.tolist()]
            first += len(low)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            lows.append(low)
            highs.append(high)
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def together(self, queries: np.ndarray) -> Searches:
        return Searches(self, queries)


class Searches:
    """Searches of one tree by a few queries, which share the products with each leaf that one of them opens."""

    def __init__(self, tree: RTree, queries: np.ndarray):
        self.tree, self.queries, self.products = tree, queries, {}
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        self.most, self.least = up @ tree.high.T + down @ tree.low.T, up @ tree.low.T + down @ tree.high.T

    def first(self, q: int, own_id: int, label: int, same: bool, low: float, high: float, k: int) -> list[tuple[int, int]]:
        """(-score, id) of the ``k`` first rows with a score in the window and the same or another label, without ``own_id``."""
        tree, most, least = self.tree, self.most[q], self.least[q]
        best: list[tuple[int, int]] = []
        queue = [(-most[-1], len(most) - 1)]
        while queue:
            bound, node = heapq.heappop(queue)
            if len(best) == k and bound > best[-1][0]:
                break
            if node >= tree.leaves:
                for child in tree.children[node - tree.leaves]:
                    if most[child] >= low and least[child] <= high:
                        heapq.heappush(queue, (-most[child], child))
                continue
            rows = slice(node * LEAF, (node + 1) * LEAF)
            if node not in self.products:
                self.products[node] = self.queries @ tree.vectors[rows].T
            scores = self.products[node][q]
            least_wanted = max(low, -best[-1][0]) if len(best) == k else low
            hits = np.flatnonzero((scores >= least_wanted) & (scores <= high) & ((tree.labels[rows] == label) == same))
            if len(hits):
                found = zip((-scores[hits]).astype(np.int64).tolist(), tree.ids[rows][hits].tolist())
                best = heapq.nsmallest(k, best + [f for f in found if f[1] != own_id])
        return best


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, dimensions).astype(np.float64)


def packed_trees(rows: DataFrame, dimensions: int, trees: int) -> DataFrame:
    """(tree, ids, labels, vectors): each row holds one tree's vectors in tiled order."""
    def pack(batches):
        def tree():
            ids, labels, vectors = (np.concatenate(x) for x in zip(*held))
            order = tiled(vectors)
            return pa.RecordBatch.from_pydict({"ids": [ids[order].tobytes()], "labels": [labels[order].tobytes()],
                                               "vectors": pa.array([vectors[order].astype(np.int32).tobytes()], pa.binary())})

        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append((batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"], dimensions)))
                size += batch.num_rows
            if size >= 2 * TREE:
                yield tree()
                held, size = [], 0
        if size:
            yield tree()

    # Ids come last, so that many equal vectors spread over several trees.
    ranged = rows.repartitionByRange(trees, F.col("vector"), F.col("id"))
    packed = ranged.mapInArrow(pack, "ids binary, labels binary, vectors binary")
    return packed.select(F.monotonically_increasing_id().alias("tree"), "*")


def searched(trees: DataFrame, queries: DataFrame, dimensions: int) -> DataFrame:
    """(id, item, score, found) from ``queries`` (id, label, vector, same, k, windows): the ``k`` first rows of each tree.

    ``windows`` is an array of (item, low, high), each searched on its own. Queries are dealt in
    chunks, and a task searches one tree for one chunk.
    """
    chunks = max(1, math.ceil(queries.count() / CHUNK))
    dealt = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
    here = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    # Every chunk goes to every tree: a stated set of queries against all rows.
    everywhere = trees.select(F.col("tree").alias("at"), here.alias("part")).join(dealt, "part")

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if stored.num_rows and asked.num_rows:
            tree = RTree(np.frombuffer(stored["ids"][0].as_py(), np.int64), np.frombuffer(stored["labels"][0].as_py(), np.int64),
                         _matrix(stored["vectors"], dimensions))
            for start in range(0, asked.num_rows, TOGETHER):
                part = asked.slice(start, TOGETHER)
                searches = tree.together(_matrix(part["vector"], dimensions))
                for q, row in enumerate(part.drop_columns(["vector"]).to_pylist()):
                    for w in row["windows"]:
                        out += [(row["id"], w["item"], -s, i) for s, i in searches.first(q, row["id"], row["label"], row["same"], w["low"], w["high"], row["k"])]
        columns = zip(*out) if out else ((), (), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["id", "item", "score", "found"])

    stored = trees.select("*", here.alias("chunk"))
    return stored.groupBy("tree", "chunk").cogroup(everywhere.groupBy("at", "part")).applyInArrow(
        search, "id long, item long, score long, found long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("id", "item").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   steps: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` marks.

    A score is the inner product of two vectors whose components x are first rounded down to
    floor(steps * x). An anchor's positives are the ``positives`` other rows of its label with the
    highest scores. For each, its negatives are the ``negatives`` highest rows of other labels whose
    score is ``low`` to ``high`` percent of the positive's. Equal scores come in the order of ids.

    Rows with a null id, label or vector, or with a null or non-finite component take no part.
    Shorter vectors are filled up with zeros. Of rows that share an id, the one with the smallest
    label, then vector, counts. Labels are whole numbers; rounded components must fit 32 bits and
    scores 2**53. An empty table gives an empty result.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(F.lit(steps) * x.cast("double")))
    usable = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.cast("array<int>").alias("vector"),
                    F.coalesce(anchors, F.lit(False)).alias("anchor")))
    rows = saved(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"), "vectors")
    count, dimensions = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    dimensions = dimensions or 1

    def flat(batches):
        for batch in batches:
            out = np.zeros((batch.num_rows, dimensions), np.int32)
            for i, v in enumerate(batch["vector"]):
                out[i, :len(v.values)] = v.values.to_numpy()
            yield batch.drop_columns(["vector"]).append_column("vector", pa.array([v.tobytes() for v in out], pa.binary()))

    rows = rows.select("id", "label", "anchor", "vector").mapInArrow(flat, "id long, label long, anchor boolean, vector binary")
    slots = vectors.sparkSession.sparkContext.defaultParallelism
    trees = saved(packed_trees(rows, dimensions, max(math.ceil(count / TREE), slots)), "vector-trees")
    asked = saved(rows.where("anchor").select("id", "label", "vector"), "anchors")

    def window(item, low, high) -> Column:
        return F.struct(item.cast("long").alias("item"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    everything = F.array(window(F.lit(0), F.lit(-math.inf), F.lit(math.inf)))
    near = saved(_ranked(searched(trees, asked.select("*", F.lit(True).alias("same"), F.lit(positives).alias("k"), everything.alias("windows")),
                                  dimensions), positives).select("id", F.col("found").alias("positive"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    windows = near.where(score >= 0).groupBy("id").agg(F.collect_list(window(F.col("positive"), F.ceil(score * low / 100), F.floor(score * high / 100))).alias("windows"))
    found = _ranked(searched(trees, asked.join(windows, "id").select("id", "label", "vector", F.lit(False).alias("same"), F.lit(negatives).alias("k"), "windows"),
                             dimensions), negatives)
    result = saved(found.join(near, (found["id"] == near["id"]) & (found["item"] == near["positive"])).select(
        found["id"].alias("anchor_id"), F.col("item").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard-negatives")
    discard(trees, asked, near)
    return result
