"""Documents whose sets of word shingles are nearly the same, joined through a prefix tree.

Most documents share too few shingles with others to have a partner, so a first count over compact
keys puts them aside. Of the rest, those that have a rare shingle in common form candidate groups.
Each group stores its sets in a prefix tree, shingles from the rarest on, and looks up every set in
it: sets with the same beginning share the overlap counted so far, and a subtree is left as soon as
the shingles still to come can't reach the needed overlap.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.components import components
from feedwright.llm.corpus import (WindowHash, buffers, byte_codes, discard, keyed_texts, mixed, read_documents, saved,
                                   slices, words_of)

SLICE = 1 << 21  # bytes of text that are cut into shingles together
BUCKET = 5_000_000  # keys that a task compares at once
SEVERAL = 0xFFFF  # stands for the place of more than one set
MOST_SHINGLES, MOST_SETS = 2_000_000, 4096  # of one prefix tree

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct shingles of each text, all in one array, and the offsets of the texts in it."""
    data, offsets = buffers(texts)
    data = _LOWER[data]
    starts, ends = words_of(data, offsets)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    shingles = np.where(count == 0, 0, np.maximum(count - words + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], shingles)
    hashes = WindowHash(WindowHash(byte_codes(1)[data])(starts, ends - starts))(at, np.repeat(np.minimum(words, count), shingles))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][shingles > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def described_sets(texts: DataFrame, words: int) -> DataFrame:
    """(doc_id, n, sum_a, sum_b): the size of each document's set, and 128 bits that tell different sets apart."""
    def describe(batches):
        for batch in slices(batches, "text", SLICE):
            hashes, offsets = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n": np.diff(offsets),
                                              "sum_a": _sums(hashes, offsets).view(np.int64),
                                              "sum_b": _sums(mixed(hashes), offsets).view(np.int64)})

    return texts.mapInArrow(describe, "doc_id long, n long, sum_a long, sum_b long")


def shared_counts(texts: DataFrame, words: int, buckets: int) -> DataFrame:
    """(sum_a, shared): how many shingles of each set are in other sets too; a few may be counted wrongly as shared.

    A slice of documents sends the last 32 bits of its hashes to the tasks that compare them, and
    gets counts back. A shingle that several sets of a slice have is sent once.
    """
    packed = {"bucket": pa.int64(), "slice": pa.int64(), "names": pa.binary(), "keys": pa.binary(), "rows": pa.binary(), "counts": pa.binary()}

    def pack(batches):
        for batch in slices(batches, "text", SLICE):
            for part in (batch.slice(i, SEVERAL) for i in range(0, batch.num_rows, SEVERAL)):
                hashes, offsets = shingle_sets(part.column("text"), words)
                names, at = np.unique(_sums(hashes, offsets), return_index=True)
                place = np.full(len(offsets) - 1, -1)  # of each different set; copies take no part
                place[at] = np.arange(len(at))
                row = np.repeat(place, np.diff(offsets))
                hashes, row = hashes[row >= 0], row[row >= 0]
                order = np.argsort(hashes)
                hashes, row = hashes[order], row[order]
                again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[:len(hashes)]
                many = again.copy()
                many[:-1] |= again[1:]
                own = np.bincount(row[many], minlength=len(names)).astype(np.uint32)
                row, hashes = np.where(many, SEVERAL, row)[~again], hashes[~again]
                bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                keys, row = hashes[order].astype(np.uint32), row[order]
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
                label = xxhash.xxh64_intdigest(names.tobytes()) >> 1
                out = [(label % buckets, label, names[own > 0].tobytes(), b"", b"", own[own > 0].tobytes())]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        here, short = np.unique(row[a:b], return_inverse=True)
                        if here[-1] == SEVERAL:
                            short, here = np.where(row[a:b] == SEVERAL, SEVERAL, short), here[:-1]
                        out.append((k, label, names[here].tobytes(), keys[a:b].tobytes(), short.astype(np.uint16).tobytes(), b""))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), packed.values())], list(packed))

    def compare(group: pa.Table) -> pa.Table:
        names = [np.frombuffer(x.as_py(), np.uint64) for x in group["names"]]
        first = np.cumsum([0, *map(len, names)])
        rows = [np.frombuffer(x.as_py(), np.uint16).astype(np.uint64) for x in group["rows"]]
        rows = np.concatenate([np.where(r == SEVERAL, np.uint64(first[-1]), r + np.uint64(a)) for r, a in zip(rows, first)])
        keys = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in group["keys"]])
        pairs = keys.astype(np.uint64) << np.uint64(32) | rows
        pairs.sort()
        key, row = pairs >> np.uint64(32), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        counts = np.zeros(first[-1] + 1, np.uint32)
        if len(key):
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            name = np.concatenate([*names, np.zeros(1, np.uint64)])[row]  # zero stands for several sets
            shared = np.minimum.reduceat(name, starts) != np.maximum.reduceat(name, starts)
            counts += np.bincount(row[np.repeat(shared, np.diff(np.append(starts, len(key))))], minlength=len(counts)).astype(np.uint32)
        found = []
        for own, name, a in zip(group["counts"], names, first):
            n = np.frombuffer(own.as_py(), np.uint32) if own.as_py() else counts[a:a + len(name)]
            found.append((name[n > 0].tobytes(), n[n > 0].tobytes()))
        return pa.table({"slice": group["slice"], "names": pa.array([n for n, _ in found], pa.binary()),
                         "counts": pa.array([c for _, c in found], pa.binary())})

    def add(group: pa.Table) -> pa.Table:
        names = np.frombuffer(b"".join(group["names"].to_pylist()), np.int64)
        counts = np.frombuffer(b"".join(group["counts"].to_pylist()), np.uint32)
        names, row = np.unique(names, return_inverse=True)
        return pa.table({"sum_a": names, "shared": np.bincount(row, counts, len(names)).astype(np.int64)})

    packs = texts.mapInArrow(pack, "bucket long, slice long, names binary, keys binary, rows binary, counts binary")
    counts = packs.groupBy("bucket").applyInArrow(compare, "slice long, names binary, counts binary")
    return counts.groupBy("slice").applyInArrow(add, "sum_a long, shared long")


class PrefixTree:
    """Sets as sorted paths of shingle numbers; a node holds the shingles of one level, each level twice as long as all before."""

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray, percent: int):
        self.order = np.array(sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()), np.int64)
        paths, self.sizes, self.percent = [paths[i] for i in self.order], sizes[self.order], percent
        lengths = np.array([len(p) for p in paths], np.int64)
        common = np.zeros(len(paths), np.int64)  # length of the beginning that a path shares with the one before
        for i in range(1, len(paths)):
            n = min(lengths[i - 1], lengths[i])
            differs = paths[i][:n] != paths[i - 1][:n]
            common[i] = differs.argmax() if differs.any() else n
        self.blank = 1 + max((int(p[-1]) for p in paths if len(p)), default=0)
        self.present = np.zeros(self.blank + 1, bool)
        self.levels, begin, end, parent = [], 0, 8, np.zeros(len(paths), np.int64)
        while begin == 0 or (lengths > begin).any():
            at = np.flatnonzero(lengths > begin) if begin else np.arange(len(paths))
            new = common[at] < np.minimum(end, np.maximum(lengths[at], lengths[at - 1]))
            new[0] = True
            new[1:] |= np.diff(at) > 1
            first = np.flatnonzero(new)
            node = np.cumsum(new) - 1
            tokens = np.full((len(first), end - begin), self.blank, np.int64)
            for row, i in enumerate(at[first].tolist()):
                part = paths[i][begin:end]
                tokens[row, :len(part)] = part
            last = np.array([paths[i][:end][-1] if len(paths[i]) else -1 for i in at[first].tolist()], np.int64)
            done = lengths[at] <= end
            self.levels.append((parent[at[first]], tokens, last, at[first], at[np.append(first[1:], len(at)) - 1] + 1,
                                np.maximum(np.maximum.reduceat(lengths[at], first) - end, 0),
                                np.minimum.reduceat(self.sizes[at], first), np.maximum.reduceat(self.sizes[at], first),
                                at[done], node[done]))
            parent = np.zeros(len(paths), np.int64)
            parent[at] = node
            begin, end = end, 2 * end

    def partners(self, path: np.ndarray, size: int, wanted: np.ndarray) -> np.ndarray:
        """Places (in ``order``) of the ``wanted`` sets that are similar enough to a set of ``size`` shingles."""
        present, own = self.present, path[path < self.blank]
        present[own] = True
        left = np.concatenate([[0], np.cumsum(wanted)])
        found, overlap, p = [], np.zeros(1, np.int64), self.percent
        for parent, tokens, last, low, high, ahead, least, most, ended, node in self.levels:
            before = overlap[parent]
            alive = np.flatnonzero((before >= 0) & (left[high] > left[low]) & (100 * most >= p * size) & (p * least <= 100 * size))
            overlap = np.full(len(parent), -1, np.int64)
            if not len(alive):
                break
            now = before[alive] + present[tokens[alive]].sum(1)
            rest = np.minimum(len(path) - np.searchsorted(path, last[alive], "right"), ahead[alive])
            able = (100 + p) * (now + rest) >= p * (size + least[alive])
            overlap[alive[able]] = now[able]
            hit = wanted[ended] & ((100 + p) * overlap[node] >= p * (size + self.sizes[ended]))
            found.append(ended[hit])
        present[own] = False
        return np.concatenate([np.zeros(0, np.int64), *found])


def linked_sets(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], stored: np.ndarray, sought: np.ndarray,
                percent: int) -> list[tuple[int, int]]:
    """Enough links between ``sought`` and ``stored`` sets (flags) to connect all that the similar pairs connect."""
    if not (stored.any() and sought.any()):
        return []
    hashes, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.full(len(hashes), -1, np.int64)  # from the rarest on; what only one set has can't overlap
    common = np.flatnonzero(count > 1)
    rank[common[np.argsort(count[common], kind="stable")]] = np.arange(len(common))
    paths = [np.sort(x[x >= 0]) for x in np.split(rank[number], np.cumsum([len(s) for s in sets])[:-1])]
    at = np.flatnonzero(stored)
    tree = PrefixTree([paths[i] for i in at], sizes[at], percent)
    places = at[tree.order]  # the set at each place of the tree
    group, links = np.arange(len(ids)), []
    both = stored & sought
    for i in np.flatnonzero(sought).tolist():
        wanted = (group[places] != group[i]) & ~(both[places] & both[i] & (places < i))
        for k in places[tree.partners(paths[i], int(sizes[i]), wanted)].tolist() if wanted.any() else ():
            if group[k] != group[i]:
                links.append((int(ids[i]), int(ids[k])))
                group[group == group[k]] = group[i]
    return links


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(id, component) of sets that are connected by shingles among the rarest of two sets each.

    Of two similar sets, the rarest shingles (one more than may be missing) always have one in common.
    """
    shingles = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    own = Window.partitionBy("id")
    ranked = shingles.join(common, "shingle").select(
        "id", "shingle", "n", F.row_number().over(own.orderBy("sets", "shingle")).alias("k"), F.count("*").over(own).alias("common"))
    # Shingles of a single set come first of all, and count as places.
    rare = saved(ranked.where(F.expr(f"k + n - common <= n - ceil({percent} * n / 100) + 1")).select("id", "shingle"), "rare-shingles")
    least = rare.groupBy("shingle").agg(F.min("id").alias("least"))
    found = components(rare.join(least, "shingle").select(F.col("id").alias("a"), F.col("least").alias("b")))
    discard(rare)
    return found


def similar_sets(sets: DataFrame, percent: int, most_shingles: int, most_sets: int) -> DataFrame:
    """(a, b): links that connect all similar sets of (id, n, shingles), found in one prefix tree per candidate group.

    Groups beyond the limits are cut into blocks; each pair of blocks then is a task of its own.
    """
    groups = saved(sets.join(candidate_groups(sets, percent), "id"), "candidate-sets")
    sizes = groups.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n") / most_shingles), F.ceil(F.count("*") / most_sets)).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", other).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def look_up(group: pa.Table) -> pa.Table:
        block, low, high = group["block"].to_numpy(), group["low"][0].as_py(), group["high"][0].as_py()
        sets = [x.values.to_numpy() for x in group["shingles"]]
        links = linked_sets(group["id"].to_numpy(), group["n"].to_numpy(), sets, block == high, block == low, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return dealt.groupBy("component", "low", "high").applyInArrow(look_up, "a long, b long")


def similar_documents(docs: DataFrame, shingle_words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text",
                      most_shingles: int = MOST_SHINGLES, most_sets: int = MOST_SETS) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents grouped by chains of similar sets of word shingles.

    Two documents link when the shingles they share are at least ``percent`` of those that either
    has. component_id is the smallest id that a document reaches over links, itself included. Texts
    are taken in lower case (A-Z); one of fewer words than a shingle is one shingle. Null, empty and
    blank texts have no shingles and link with nothing. Rows with a null id are left out, rows that
    share an id each get a row, and an empty table gives an empty result. Documents with equal sets
    are compared once, as one set. ``docs`` must give the same rows in the same order whenever it is
    read, as tables of files do.
    """
    texts = keyed_texts(docs, id_col, text_col)
    described = saved(described_sets(texts, shingle_words), "described-sets")
    kinds = described.where("n > 0").groupBy("sum_a", "sum_b").agg(F.first("n").alias("n"), F.min("doc_id").alias("doc_id"))
    total = described.agg(F.sum("n")).first()[0] or 0
    buckets = max(1, math.ceil(total / BUCKET), docs.sparkSession.sparkContext.defaultParallelism)
    # A small set can't be similar to another without being equal.
    able = kinds.where(100 * F.col("n") >= percent * (F.col("n") + 1)).join(
        shared_counts(texts, shingle_words, buckets).groupBy("sum_a").agg(F.max("shared").alias("shared")), "sum_a")
    able = saved(able.where(100 * F.col("shared") >= percent * F.col("n")).select("doc_id").distinct(), "possible-sets")

    def cut(batches):
        for batch in slices(batches, "text", SLICE):
            hashes, offsets = shingle_sets(batch.column("text"), shingle_words)
            yield pa.RecordBatch.from_pydict({"id": _sums(hashes, offsets).view(np.int64), "n": np.diff(offsets), "shingles":
                                              pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))})

    sets = saved(texts.join(able, "doc_id", "left_semi").mapInArrow(cut, "id long, n long, shingles array<long>")
                 .dropDuplicates(["id"]), "sets")
    groups = components(similar_sets(sets, percent, most_shingles, most_sets))
    grouped = kinds.join(groups, F.col("sum_a") == F.col("id")).select("sum_a", "sum_b", "component", "doc_id")
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("least"))
    named = kinds.join(grouped.join(least, "component").select("sum_a", "sum_b", "least"), ["sum_a", "sum_b"], "left").select(
        "sum_a", "sum_b", F.coalesce("least", "doc_id").alias("component_id"))
    return described.join(named, ["sum_a", "sum_b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of similar documents."""
    return similar_documents(read_documents(spark, sf_dir))
