"""Remove every long byte string that occurs more than once, by sorting suffixes block by block.

Which suffixes agree in their first 200 bytes is settled as in a difference-cover suffix sort, with
names in place of ranks, because only ties matter here:

1. The cover sample holds 12 of every 133 positions of a text, chosen so that any two positions have
   a common distance, under 133, to a sample position. Equal 200-byte strings then have equal sample
   names (of 68 bytes) at that distance. The names are sorted one bucket at a time; positions whose
   name is alone drop out.
2. Long ties end here: each sample position left names all bytes around it that its strings can
   reach. Where two positions have the same surroundings, all strings there are repeated.
3. Only where a sample name has different surroundings, near the ends of a match, are the suffixes
   themselves named by their 200 bytes and sorted, again one bucket at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedwright.llm.corpus import WindowHash, buffers, byte_codes, discard, keyed_texts, mixed, read_documents, saved, slices

PERIOD = 133
#: A perfect difference set: every number from 1 to 132 is the difference of two members, modulo 133.
COVER = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)
IN_COVER = np.isin(np.arange(PERIOD), COVER)
SLICE = 1 << 21     # bytes of text that are hashed at once
BLOCK = 1 << 20     # names that a task sorts before it sends them
BUCKET = 1 << 18    # names that are sorted together after that
Named = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # names, bucket hashes, doc_ids, places


def _planes(values: np.ndarray) -> bytes:
    """64-bit values in as few bytes each as the largest needs, after a byte that says how many.

    The lowest bytes of all values stand together, then the next ones, so that they compress well.
    """
    most = int(np.bitwise_or.reduce(values.view(np.uint64))) if len(values) else 0
    width = max(1, (most.bit_length() + 7) // 8)
    return bytes([width]) + np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    parts = np.frombuffer(planes, np.uint8, offset=1).reshape(planes[0], -1)
    out = np.zeros((parts.shape[1], 8), np.uint8)
    out[:, :planes[0]] = parts.T
    return out.view(np.int64).ravel()


def _send(block: list[Named], buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows for the buckets. Of names that repeat within the block only one is sent to be compared.

    The others are known to be repeated and travel in rows of their own, marked by a negative
    bucket, so no bucket gets more than one copy of a name from each block.
    """
    names, route, ids, places = (np.concatenate(c) for c in zip(*block))
    bucket = ((route >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    # Names are told apart within their bucket only: equal ones in two buckets are different strings.
    order = np.lexsort((names, bucket))
    same = (names[order][1:] == names[order][:-1]) & (bucket[order][1:] == bucket[order][:-1])
    twin, many = np.zeros(len(names), bool), np.zeros(len(names), np.int64)
    twin[order[1:][same]] = True
    many[order[:-1][same]] = 1
    for own, sign in ((np.flatnonzero(~twin), 1), (np.flatnonzero(twin), -1)):
        key = bucket[own] if sign > 0 else -1 - (own * buckets // max(1, len(names)))
        own = own[np.argsort(key, kind="stable")]
        key = np.sort(key)
        cuts = np.flatnonzero(np.diff(key)) + 1
        parts = [np.split(own, cuts), key[np.concatenate([[0], cuts])]] if len(own) else [[], []]
        rows = {"bucket": [], "names": [], "ids": [], "places": [], "many": []}
        for part, k in zip(*parts):
            rows["bucket"].append(int(k))
            rows["names"].append(_planes(names[part]) if sign > 0 else b"")
            rows["ids"].append(_planes(np.diff(ids[part], prepend=0)))
            rows["places"].append(_planes(places[part]))
            rows["many"].append(_planes(many[part]) if sign > 0 else b"")
        if len(own):
            yield pa.RecordBatch.from_pydict(rows)


def _sort_bucket(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """(doc_ids, places) of the repeated names of one bucket."""
    ids = np.concatenate([np.cumsum(_values(r["ids"])) for r in rows])
    places = np.concatenate([_values(r["places"]) for r in rows])
    if rows[0]["bucket"] < 0:
        return ids, places
    names = np.concatenate([_values(r["names"]) for r in rows])
    hit = np.concatenate([_values(r["many"]) for r in rows]) > 0
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    return ids[hit], places[hit]


def _to_groups(found: list[tuple[np.ndarray, np.ndarray]], groups: int) -> Iterator[pa.RecordBatch]:
    """Pack places for groups of documents, so that a task sends a row for each group, not for each document."""
    ids, places = (np.concatenate(c) for c in zip(*found))
    group = (mixed(ids.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
    order = np.lexsort((places, ids, group))
    ids, places, group = ids[order], places[order], group[order]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]])
    parts = [slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]
    if parts:
        yield pa.RecordBatch.from_pydict({"group": [int(group[p.start]) for p in parts],
                                          "ids": [_planes(np.diff(ids[p], prepend=0)) for p in parts],
                                          "places": [_planes(np.diff(places[p], prepend=0)) for p in parts]})


def _by_document(rows: list[dict]) -> pa.RecordBatch:
    ids, places = (np.concatenate([np.cumsum(_values(r[c])) for r in rows]) for c in ("ids", "places"))
    order = np.lexsort((places, ids))
    docs, first = np.unique(ids[order], return_index=True)
    ends = np.append(first, len(ids)).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(docs), pa.ListArray.from_arrays(pa.array(ends), pa.array(places[order]))], ["doc_id", "places"])


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """Rows that follow one another with the same ``key``."""
    for _, rows in groupby((batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)), key=lambda r: r[key]):
        yield list(rows)


def repeated_places(texts: DataFrame, name: Callable[[pa.RecordBatch], Named], expected: int) -> DataFrame:
    """(doc_id, places): where the names that ``name`` gives to places in texts occur more than once.

    Documents with such places have one row each. ``expected`` is about the number of names, for the number of buckets.
    """
    buckets = max(1, math.ceil(expected / BUCKET))
    groups = max(1, buckets // 2)

    def send(batches):
        block, size = [], 0
        for batch in slices(batches, "text", SLICE):
            block.append(name(batch))
            size += len(block[-1][0])
            if size >= BLOCK:
                yield from _send(block, buckets)
                block, size = [], 0
        if size:
            yield from _send(block, buckets)

    def sort(batches):
        found, size = [], 0
        for rows in _runs(batches, "bucket"):
            found.append(_sort_bucket(rows))
            size += len(found[-1][0])
            if size >= BLOCK:
                yield from _to_groups(found, groups)
                found, size = [], 0
        if found:
            yield from _to_groups(found, groups)

    def unpack(batches):
        for rows in _runs(batches, "group"):
            yield _by_document(rows)

    sent = texts.mapInArrow(send, "bucket long, names binary, ids binary, places binary, many binary")
    repeated = (sent.repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(sort, "group long, ids binary, places binary"))
    return repeated.repartition("group").sortWithinPartitions("group").mapInArrow(unpack, "doc_id long, places array<long>")


def _hashes(batch: pa.RecordBatch, seeds: tuple[int, ...]) -> tuple[list[WindowHash], np.ndarray]:
    data, offsets = buffers(batch.column("text"))
    return [WindowHash(byte_codes(seed)[data]) for seed in seeds], offsets


def _listed(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each element of a list column, and the elements."""
    counts = np.diff(column.offsets.to_numpy())
    return np.repeat(np.arange(len(counts)), counts), column.flatten()


def sample_places(texts: DataFrame, length: int, n_bytes: int) -> DataFrame:
    """(doc_id, places): the cover positions whose sample name occurs more than once."""
    size = length - PERIOD + 1

    def name(batch: pa.RecordBatch) -> Named:
        (spans,), offsets = _hashes(batch, (1,))
        row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        place = np.arange(len(row)) - offsets[row]
        own = np.flatnonzero(IN_COVER[place % PERIOD] & (np.arange(len(row)) + size <= offsets[row + 1]))
        names = spans(own, size)
        # 40 bits besides the bucket are enough: a false repeat within a bucket costs work, not correctness.
        return names & np.uint64((1 << 40) - 1), names, batch.column("doc_id").to_numpy()[row[own]], place[own]

    return repeated_places(texts, name, n_bytes * len(COVER) // PERIOD)


def surroundings(marked: DataFrame, length: int) -> DataFrame:
    """One row for each place in ``marked``: its sample name, and the bytes that its strings reach, named."""
    def around(batches):
        for batch in slices(batches, "text", SLICE):
            spans, offsets = _hashes(batch, (1, 2))
            row, place = _listed(batch.column("places"))
            place = place.to_numpy()
            inside = place + length - PERIOD + 1 <= np.diff(offsets)[row]  # unless rows with one id have other texts
            row, place = row[inside], place[inside]
            start = np.maximum(0, place - PERIOD + 1)
            size = np.minimum(place + length, np.diff(offsets)[row]) - start
            row, place, start, size = (x[size >= length] for x in (row, place, start, size))
            names = [mixed(s(offsets[row] + start, size) + mixed((place - start).astype(np.uint64))).view(np.int64) for s in spans]
            yield pa.RecordBatch.from_pydict({
                "sample": spans[0](offsets[row] + place, length - PERIOD + 1).view(np.int64), "name_a": names[0], "name_b": names[1],
                "doc_id": batch.column("doc_id").to_numpy()[row], "start": start, "size": size})

    return marked.mapInArrow(around, "sample long, name_a long, name_b long, doc_id long, start long, size long")


def suffix_places(opened: DataFrame, length: int, expected: int) -> DataFrame:
    """(doc_id, places): suffixes in the ``spans`` (start, size) of texts whose first ``length`` bytes are repeated."""
    def name(batch: pa.RecordBatch) -> Named:
        spans, offsets = _hashes(batch, (1, 2))
        row, span = _listed(batch.column("spans"))
        start = offsets[row] + span.field("start").to_numpy()
        change = np.zeros(offsets[-1] + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + span.field("size").to_numpy() - length + 1, -1)
        own = np.flatnonzero(np.cumsum(change) > 0)
        row = np.searchsorted(offsets, own, "right") - 1
        return spans[0](own, length), spans[1](own, length), batch.column("doc_id").to_numpy()[row], own - offsets[row]

    return repeated_places(opened, name, expected)


def repeated_bytes(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, spans): for each document, (size, starts) of spans whose bytes all lie in repeated strings."""
    about = saved(texts.select("doc_id", F.length("text").alias("size"), F.unhex(F.sha2("text", 256)).alias("digest")), "digests")
    n_bytes = about.agg(F.sum("size")).first()[0] or 0
    # Whole copies need no search: all their bytes go, and the first one stands for them in what follows.
    copied = saved(about.where(F.col("size") >= length).groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1"), "copied")
    copies = saved(about.join(copied, "digest").select("doc_id", "size", (F.col("doc_id") > F.col("first")).alias("later")).distinct(), "copies")
    discard(about, copied)

    found = saved(sample_places(texts, length, n_bytes), "sample-places")
    marked = saved(texts.join(found.join(copies.where("later"), "doc_id", "left_anti"), "doc_id"), "marked-texts")
    discard(found)
    places = saved(surroundings(marked, length), "surroundings")
    # Saved before the joins back, so that adaptive execution can split a hot name there.
    equal = saved(places.groupBy("name_a", "name_b").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("one"))
                  .where("n > 1").drop("n"), "equal-surroundings")
    branching = saved(places.groupBy("sample").agg(F.min("name_a").alias("a"), F.max("name_a").alias("b")).where("a != b")
                      .select("sample", F.lit(True).alias("branches")), "branching-samples")
    judged = saved(places.join(equal, ["name_a", "name_b"], "left").join(branching, "sample", "left").select(
        "doc_id", "start", "size", F.col("one").isNotNull().alias("repeated"),
        (F.col("branches").isNotNull() & (F.struct("doc_id", "start") == F.coalesce("one", F.struct("doc_id", "start")))).alias("open")), "judged")
    discard(places, equal, branching)

    opened = judged.where("open").groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("spans"))
    suffixes = suffix_places(marked.drop("places").join(opened, "doc_id"), length, judged.where("open").count() * PERIOD // 4)
    suffixes = saved(suffixes, "suffix-places")
    discard(marked)
    spans = (judged.where("repeated").groupBy("doc_id", "size").agg(F.collect_set("start").alias("starts"))
             .unionByName(suffixes.select("doc_id", F.lit(length).cast("long").alias("size"), F.col("places").alias("starts")))
             .unionByName(copies.select("doc_id", F.col("size").cast("long"), F.array(F.lit(0).cast("long")).alias("starts"))))
    spans = saved(spans.groupBy("doc_id").agg(F.collect_list(F.struct("size", "starts")).alias("spans")), "repeated-bytes")
    discard(judged, suffixes, copies)
    return spans


def drop_repeated_bytes(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text binary, n_bytes, n_removed, n_spans): documents without any string that occurs twice.

    Every byte goes that lies in a string of ``length`` bytes (150 at least) which also starts
    anywhere else, in the same document or another one. Strings never cross documents, may overlap
    their copies, and are judged on the input. n_spans counts the runs removed. What is left can
    end within a character, so it is binary. Null, empty and short texts lose nothing. Rows with
    a null id are left out, ids should be unique, and an empty table gives an empty result.
    """
    if length < PERIOD + 17:
        raise ValueError(f"length must be at least {PERIOD + 17}")
    texts = keyed_texts(docs, id_col, text_col)

    @arrow_udf("text binary, n_bytes long, n_removed long, n_spans long")
    def clean(text: pa.Array, spans: pa.Array) -> pa.Array:
        out, counts = [], []
        for body, own in zip(text, spans):
            data = np.frombuffer(body.as_buffer(), np.uint8)
            if not own.is_valid:
                out.append(data.tobytes())
                counts.append((len(data), 0, 0))
                continue
            row, start = _listed(own.values.field("starts"))
            start = np.minimum(start.to_numpy(), len(data))
            change = np.bincount(start, minlength=len(data) + 1) - np.bincount(
                np.minimum(start + own.values.field("size").to_numpy()[row], len(data)), minlength=len(data) + 1)
            gone = np.cumsum(change[:-1]) > 0
            out.append(data[~gone].tobytes())
            counts.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
        numbers = np.array(counts, np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()), *(pa.array(numbers[:, i]) for i in range(3))],
                                          ["text", "n_bytes", "n_removed", "n_spans"])

    both = texts.join(repeated_bytes(texts, length), "doc_id", "left")
    return both.select("doc_id", clean("text", "spans").alias("clean")).select("doc_id", "clean.*")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its bytes, those removed and in how many runs, and the SHA-256 of the rest."""
    kept = drop_repeated_bytes(read_documents(spark, sf_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
