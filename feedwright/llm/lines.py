"""Drop lines that many documents share, keeping each in one document.

Two Bloom filters keep the shuffle small. The first holds the lines seen once; a line that it knows
already goes into the second, which so holds the lines seen twice. Each range of hashes has a pair
of its own, filled by one task from short hashes. Only the second filters are sent to all tasks, and
only lines that they suspect are shuffled, under their full text, to count their documents and choose
the keeper.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedwright.llm.corpus import SPACES, discard, keyed_texts, read_documents, saved

LINES_IN_RANGE = 1 << 20  # lines whose hashes share a pair of filters, on average
ONCE_BITS = 16 * LINES_IN_RANGE  # so that about one line in 70 is taken for seen when it is new
LINES_SENT = 1 << 20  # lines that a task gathers before it sends their hashes


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """Each line stripped and with A-Z in lower case; None where that has under ``min_chars`` code points."""
    keys = [line.strip(SPACES).lower() for line in text.split(b"\n")]
    return [k if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode("utf-8", "replace")) >= min_chars)
            else None for k in keys]


def _hashes(keys) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64).view(np.int64)


def _bits(short: np.ndarray, n_bits: int) -> np.ndarray:
    """Two positions in a filter of ``n_bits`` bits for each short hash, one row a hash."""
    h = short.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.stack([h >> np.uint64(40), h >> np.uint64(16) & np.uint64(0xFFFFFF)], 1).astype(np.int64) % n_bits


def _set(bits: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(bits, at.ravel() >> 3, np.left_shift(1, at.ravel() & 7).astype(np.uint8))


def _known(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(1)


def _placed(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The range of each hash, and the 32 bits that stand for it there."""
    h = hashes.view(np.uint64)
    return ((h & np.uint64(0xFFFFFFFF)) % np.uint64(ranges)).astype(np.int64), (h >> np.uint64(32)).astype(np.uint32)


def short_hashes(texts: DataFrame, min_chars: int, ranges: int) -> DataFrame:
    """(range, short): packed short hashes of lines, none twice in a row of the table.

    A task sends a line once for all documents it gathered, or twice if several of them have it, so
    a line that is everywhere costs no more than a few bytes a task.
    """
    def packed(hashes: np.ndarray):
        place, short = _placed(hashes, ranges)
        order = np.argsort(place, kind="stable")
        found, first = np.unique(place[order], return_index=True)
        parts = [part.tobytes() for part in np.split(short[order], first[1:])] if len(found) else []
        return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(parts, pa.binary())], ["range", "short"])

    def send(gathered: list[np.ndarray]):
        lines, documents = np.unique(np.concatenate(gathered), return_counts=True)
        yield packed(lines)
        yield packed(lines[documents > 1])

    def hashes(batches):
        gathered, n = [np.zeros(0, np.int64)], 0
        for batch in batches:
            for text in batch.column("text"):
                gathered.append(_hashes(set(line_keys(text.as_py(), min_chars)) - {None}))
                n += len(gathered[-1])
                if n >= LINES_SENT:
                    yield from send(gathered)
                    gathered, n = [np.zeros(0, np.int64)], 0
        yield from send(gathered)

    return texts.select("text").mapInArrow(hashes, "range long, short binary")


def twice_seen(short: DataFrame, size: int) -> DataFrame:
    """(range, bits): for each range of hashes, a Bloom filter of ``size`` bytes with the lines seen twice."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice, place = np.zeros(ONCE_BITS // 8, np.uint8), np.zeros(size, np.uint8), None
        for batch in batches:
            for place, part in zip(batch.column("range"), batch.column("short")):
                part = np.frombuffer(part.as_py(), np.uint32)
                at = _bits(part, ONCE_BITS)
                _set(twice, _bits(part[_known(once, at)], 8 * size))
                _set(once, at)
        yield pa.RecordBatch.from_arrays([pa.array([place.as_py()], pa.int64()), pa.array([twice.tobytes()], pa.binary())],
                                         ["range", "bits"])

    return short.groupBy("range").applyInArrow(fill, "range long, bits binary")


def suspected_lines(texts: DataFrame, min_chars: int, filter_bytes: int) -> DataFrame:
    """(doc_id, key): every line that two documents have, and few others."""
    body = F.col("text").cast("string")
    breaks = F.length(body) - F.length(F.replace(body, F.lit("\n"), F.lit("")))
    n_lines = texts.agg(F.sum(breaks + 1)).first()[0] or 0
    ranges = max(1, math.ceil(n_lines / LINES_IN_RANGE))
    size = max(1, min(ONCE_BITS // 32, filter_bytes // ranges))
    filters = saved(twice_seen(short_hashes(texts, min_chars, ranges), size), "line-filters")
    bitmap = np.zeros(ranges * size, np.uint8)
    for row in filters.toLocalIterator():
        bitmap[row.range * size:][:size] = np.frombuffer(row.bits, np.uint8)
    discard(filters)
    seen = texts.sparkSession.sparkContext.broadcast(bitmap)

    def suspects(batches):
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = list(set(line_keys(text.as_py(), min_chars)) - {None})
                if own:
                    place, short = _placed(_hashes(own), ranges)
                    hit = _known(seen.value, place[:, None] * (8 * size) + _bits(short, 8 * size))
                    keys += [k for k, h in zip(own, hit) if h]
                    ids += [doc_id] * (len(keys) - len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    return saved(texts.mapInArrow(suspects, "doc_id long, key binary").distinct(), "suspected-lines")


def shared_lines(texts: DataFrame, min_chars: int, min_docs: int, filter_bytes: int) -> DataFrame:
    """(doc_id, keys): for each document, the keys of the lines that it loses."""
    found = suspected_lines(texts, min_chars, filter_bytes)
    # A key can be in a third of all documents: counts are summed before the shuffle, and the
    # join back spreads each key over several tasks.
    salts = 16
    repeated = (found.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
                .where(F.col("docs") >= min_docs).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    lost = (found.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int"))
            .join(repeated, ["key", "salt"]).where("doc_id != keeper"))
    return lost.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, filter_bytes: int = 1 << 27,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with shared lines taken out of ``text_col``, and the columns n_lines and n_dropped.

    A line's key is the line without white space at its ends and with A-Z in lower case. Keys of at
    least ``min_chars`` code points that are in at least ``min_docs`` documents lose all their lines
    except in the document with the largest id among them, which keeps every copy. Other lines stay
    as they are, joined by line feeds. n_lines counts the lines before dropping.

    A null or empty text is one empty line. Rows with a null id stay unchanged and count for no
    key; rows that share an id count as one document and lose the same lines. An empty table gives
    an empty result. Input columns named n_lines or n_dropped are replaced. ``filter_bytes`` bounds the
    filters that each task holds. They take half a byte a line; where that is more, they suspect more lines,
    which costs shuffling and changes no result.
    """
    lost = shared_lines(keyed_texts(docs, id_col, text_col), min_chars, min_docs, filter_bytes)

    @arrow_udf("text string, n_lines long, n_dropped long")
    def clean(text: pa.Array, keys: pa.Array) -> pa.Array:
        out, before, dropped = [], [], []
        for body, own in zip(text, keys):
            body, gone = body.as_py(), set(own.as_py() or ())
            lines = body.split(b"\n")
            kept = [x for x, k in zip(lines, line_keys(body, min_chars)) if k not in gone] if gone else lines
            out.append(b"\n".join(kept))
            before.append(len(lines))
            dropped.append(len(lines) - len(kept))
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()).view(pa.string()), pa.array(before, pa.int64()),
                                           pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).cast("long").alias("doc_id"))
    both = rows.join(lost, "doc_id", "left")
    text = F.coalesce(F.col("row")[text_col], F.lit("")).cast("binary")
    done = both.select("row", clean(text, "keys").alias("clean"))
    return done.select(*(F.col("clean.text").alias(c) if c == text_col else F.col("row")[c].alias(c)
                         for c in docs.columns if c not in ("n_lines", "n_dropped")),
                       "clean.n_lines", "clean.n_dropped")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many lines it has and loses, and the SHA-256 of what stays."""
    kept = drop_shared_lines(read_documents(spark, sf_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
