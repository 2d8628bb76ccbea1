"""Helpers shared by the corpus operators: input columns, tables between steps, byte hashing."""

from __future__ import annotations

from functools import lru_cache
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.session import run_dir
from feedwright.tables.fs import delete_own

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The six ASCII white-space characters that separate words.
SPACES = b" \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id long, text binary): null texts are empty, rows without an id are left out."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
                       ).where("doc_id IS NOT NULL")


#: Folders that ``saved`` made in this process, by the table that reads them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete the folders of tables that ``saved`` returned, once nothing reads them any more."""
    for table in tables:
        delete_own(table.sparkSession, _folders.pop(table))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared folder and read it back.

    Cuts the lineage: a lost executor costs only the step in progress. The shuffle files of the
    step are released as soon as the table is written.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and the offsets of its rows (one more than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches, column: str, most: int):
    """Cut record batches into runs of rows whose ``column`` holds about ``most`` bytes (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = buffers(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            begin = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, begin + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2**64))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; lengths are rounded up so that calls share tables."""
    return _powers(int(base), 1 << max(10, int(n - 1).bit_length()))[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (h >> np.uint64(29))


@lru_cache(maxsize=8)
def byte_codes(seed: int) -> np.ndarray:
    """An odd random 64-bit number for each byte value."""
    return np.random.default_rng(seed).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WindowHash:
    """Hashes of any window of a sequence of 64-bit symbols in constant time each (polynomial prefix sums)."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers(MULTIPLIER, max(1, len(symbols)))[:len(symbols)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        lifted = powers(INVERSE, max(1, len(self.sums)))[start]
        return mixed((self.sums[start + length] - self.sums[start]) * lifted)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words: runs of bytes that aren't ASCII white space, cut at row ``offsets``."""
    word = (data != 32) & ((data < 9) | (data > 13))
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = word[cuts]
    last[cuts - 1] = word[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1
