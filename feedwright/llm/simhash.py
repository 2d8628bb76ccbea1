"""SimHash near-duplicates, found through the codewords of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in one of
their 32-bit halves. The anchors of a half are the 2**26 codewords of the (31, 26) Hamming code,
whose covering radius is one: every word has an anchor at distance zero or one, its home. A word
within one bit of another one then has that home within two bits (radius plus threshold), so each
fingerprint visits all 16 anchors in that reach and is compared with those at home there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedwright.llm.components import components
from feedwright.llm.corpus import keyed_texts, read_documents, saved


def simhash(text: bytes, shingle_words: int) -> int:
    """Majority bits of the XXH64 (seed 42) of all word shingles, as a signed 64-bit number."""
    words = text.lower().split()  # of bytes: only A-Z, and only ASCII white space
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64) + 1)
    starts = (ends[:n] - np.int64(len(words[0]) + 1) if n == 1 else np.concatenate([[0], ends[:n - 1]])).tolist()
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, stops)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(n, 8)
    # Bytes hold the 64 counts; up to 255 rows add up without a carry into the next byte.
    counts = np.add.reduceat(bits, np.arange(0, n, 255), axis=0).view(np.uint8).reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    @arrow_udf("long")
    def of(text: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words) for t in text], pa.int64())

    return keyed_texts(docs, id_col, text_col).select("doc_id", of("text").alias("fingerprint"))


def _home_and_visits(word: Column) -> tuple[Column, Column]:
    """The codeword nearest to a 31-bit word, and all codewords within two bits of it."""
    bit = lambda i: F.call_function("shiftleft", F.lit(1), i - 1)
    # The syndrome is the exclusive or of the positions (1 to 31) of all set bits.
    masks = [sum(1 << (i - 1) for i in range(1, 32) if i >> j & 1) for j in range(5)]
    syndrome = sum(((F.bit_count(word.bitwiseAND(F.lit(m))) % 2) * (1 << j) for j, m in enumerate(masks)), F.lit(0)).cast("int")
    home = F.when(syndrome == 0, word).otherwise(word.bitwiseXOR(bit(syndrome)))
    pairs = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda i: i < i.bitwiseXOR(syndrome))
    near = F.transform(pairs, lambda i: word.bitwiseXOR(bit(i)).bitwiseXOR(bit(i.bitwiseXOR(syndrome))))
    return home, F.when(syndrome == 0, F.array(word)).otherwise(F.array_union(F.array(home), near))


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): representatives of all pairs of different fingerprints within ``max_bits``, from (fingerprint, id)."""
    halves = prints.select("fingerprint", "id", F.posexplode(F.array(
        F.col("fingerprint").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"),
        F.shiftrightunsigned("fingerprint", 32).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))).alias("half", "word"))
    home, visits = _home_and_visits(F.col("word"))
    at_home = halves.select("half", home.alias("anchor"), F.col("fingerprint").alias("f"), F.col("id").alias("a"))
    visitors = halves.select("half", F.explode(visits).alias("anchor"), F.col("fingerprint").alias("g"), F.col("id").alias("b"))
    # Spark takes visitors for no larger than prints, though they have up to 32 rows for each, and would broadcast them.
    return at_home.join(visitors.hint("merge"), (at_home.half == visitors.half) & (at_home.anchor == visitors.anchor) & (F.col("f") < F.col("g"))
                        & (F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint long, component_id): documents grouped by chains of close fingerprints.

    component_id is the smallest id that a document reaches over links of at most ``max_bits``
    differing bits (3 at most), itself included. Texts are taken in lower case (A-Z); one of fewer
    words than a shingle is one shingle, and null, empty or blank texts have the fingerprint zero,
    which links like any other. Rows with a null id are left out; rows that share an id each get a
    row. Copies are compared once, as one fingerprint. An empty table gives an empty result.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: farther pairs can lack a common anchor")
    found = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    prints = saved(found.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = components(linked_fingerprints(prints, max_bits))
    named = prints.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near-duplicates."""
    groups = near_duplicates(read_documents(spark, sf_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
