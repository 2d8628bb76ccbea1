"""Remove long word spans that an earlier document has already, through a compacted de Bruijn graph.

The edges of the graph are the corpus' word windows; an edge leads from its words but the last to
its words but the first. Each edge carries an anchor, the least hash among the k-mers inside it,
and neighbouring edges with one anchor compact into a path, stored as a single row that names all
its words. Equal windows have equal anchors. So where all paths of an anchor are equal, nothing
branches there, and one Spark join tells which document has the path first. Where an anchor has
several paths, only the first document of each is opened and checked edge by edge, at its
coordinates in the source text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedwright.llm.corpus import WindowHash, buffers, byte_codes, discard, keyed_texts, read_documents, saved, slices, words_of

SLICE = 1 << 21  # bytes of text that are hashed at once
NAME = "name_a long, name_b long"


def word_hashes(texts: pa.Array) -> tuple[list[WindowHash], np.ndarray]:
    """Two independent hashes of any span of words of a batch, and the index of each text's first word."""
    data, offsets = buffers(texts)
    starts, ends = words_of(data, offsets)
    spans = [WindowHash(WindowHash(byte_codes(seed)[data])(starts, ends - starts)) for seed in (1, 2)]
    return spans, np.searchsorted(starts, offsets)


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, by doubling."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - width + size], values[width - size:]) if width > size else values


def paths_of(texts: pa.Array, window: int) -> dict[str, np.ndarray]:
    """All paths of a batch: row of the text, first word, number of edges, anchor and two names."""
    spans, first = word_hashes(texts)
    kmer = max(1, window * 3 // 8)
    at = np.arange(max(0, int(first[-1]) - window + 1))
    if not len(at):
        return {c: np.zeros(0, np.int64) for c in ("row", "start", "edges", "anchor", "name_a", "name_b")}
    anchors = least_in_window(spans[0](np.arange(first[-1] - kmer + 1), kmer), window - kmer + 1)
    row = np.searchsorted(first, at, "right") - 1
    inside = at + window <= first[row + 1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(begins)
    edges = np.add.reduceat(inside.astype(np.int64), begin) if len(begin) else begin
    names = [s(begin, edges + window - 1).view(np.int64) for s in spans]
    return {"row": row[begin], "start": begin - first[row[begin]], "edges": edges, "anchor": anchors[begin].view(np.int64),
            "name_a": names[0], "name_b": names[1]}


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, spans): per document, the (start, edges) of all windows that a smaller doc_id has too."""
    def compact(batches):
        for batch in slices(batches, "text", SLICE):
            found = paths_of(batch.column("text"), window)
            found["doc_id"] = batch.column("doc_id").to_numpy()[found.pop("row")]
            yield pa.RecordBatch.from_pydict({c: found[c] for c in ("doc_id", "start", "edges", "anchor", "name_a", "name_b")})

    paths = saved(texts.mapInArrow(compact, f"doc_id long, start long, edges long, anchor long, {NAME}"), "paths")
    # Aggregates are combined before their shuffles, so an anchor in a third of all documents sends
    # one row a task. They are saved before the joins back: adaptive execution can split a hot key
    # only where both sides are shuffled for the join itself.
    anchors = saved(paths.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                                (F.min("name_a") != F.max("name_a")).alias("branches"))
                    .where("first < last").select("anchor", "first", "branches"), "anchors")
    shared = saved(paths.join(anchors, "anchor").drop("anchor"), "shared-paths")
    discard(paths, anchors)
    simple = shared.where("NOT branches AND doc_id > first").select("doc_id", "start", "edges")
    branching = shared.where("branches").drop("first", "branches")

    def in_several(names: DataFrame) -> DataFrame:
        """The names that more than one document has, and the first of these."""
        ends = names.groupBy("name_a", "name_b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        return saved(ends.where("first < last").drop("last"), "names")

    judged = saved(branching.join(in_several(branching), ["name_a", "name_b"], "left").select(
        "doc_id", "start", "edges", (F.col("doc_id") <= F.coalesce("first", "doc_id")).alias("open")), "judged-paths")

    def edges(batches):
        for batch in slices(batches, "text", SLICE):
            spans, first = word_hashes(batch.column("text"))
            opened = batch.column("opened")
            counts = np.diff(opened.offsets.to_numpy())
            start, size = (opened.flatten().field(c).to_numpy() for c in ("start", "edges"))
            row = np.repeat(np.repeat(np.arange(len(counts)), counts), size)
            place = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            names = [s(first[row] + place, window).view(np.int64) for s in spans]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").to_numpy()[row], "start": place, "name_a": names[0], "name_b": names[1]})

    opened = judged.where("open").groupBy("doc_id").agg(F.collect_set(F.struct("start", "edges")).alias("opened"))
    single = saved(texts.join(opened, "doc_id").mapInArrow(edges, f"doc_id long, start long, {NAME}"), "edges")
    later = single.join(in_several(single), ["name_a", "name_b"]).where("doc_id > first").select("doc_id", "start", F.lit(1).cast("long").alias("edges"))
    return (simple.union(judged.where("NOT open").drop("open")).union(later)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "edges")).alias("spans")))


def drop_repeated_spans(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, n_words, n_removed): each document without the word spans that an earlier one has.

    A word goes if it lies in ``window`` consecutive words that also occur, in the same order, in a
    document with a smaller id; all windows are judged on the input. Words are what stands between
    ASCII white space, and those that stay are joined by single spaces. Null, empty and short texts
    lose nothing. Rows with a null id are left out, rows that share an id count as one document
    (they should have one text), and an empty table gives an empty result.
    """
    texts = keyed_texts(docs, id_col, text_col)

    @arrow_udf("text string, n_words long, n_removed long")
    def clean(text: pa.Array, spans: pa.Array) -> pa.Array:
        out, total, removed = [], [], []
        for body, own in zip(text, spans):
            words = body.as_py().split()
            total.append(len(words))
            if own.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                start, edges = (own.values.field(c).to_numpy() for c in ("start", "edges"))
                np.add.at(change, np.minimum(start, len(words)), 1)
                np.add.at(change, np.minimum(start + edges + window - 1, len(words)), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            out.append(b" ".join(words))
            removed.append(total[-1] - len(words))
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()).view(pa.string()), pa.array(total, pa.int64()),
                                           pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])

    both = texts.join(repeated_spans(texts, window), "doc_id", "left")
    return both.select("doc_id", clean("text", "spans").alias("clean")).select("doc_id", "clean.*")


def word_span_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many words it has and loses, and the SHA-256 of the words that stay."""
    kept = drop_repeated_spans(read_documents(spark, sf_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
