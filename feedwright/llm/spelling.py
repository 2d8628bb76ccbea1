"""Group spelling variants: rare words that are one letter away from a far more frequent one.

A word's letters, with their counts, make a binary vector; one inserted, deleted or replaced letter
changes at most two of its places. The alphabet is cut into five parts, so two such words agree on
some three parts entirely: each word gets one signature for each choice of three. A word of enough
letters also keeps its first or its last few through one edit, so signatures come with either end.
Words with a signature in common are compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedwright.llm.corpus import byte_codes, discard, mixed, saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The letters of words, common ones first, so that the parts of the alphabet are about as full.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz" + "".join(map(chr, range(0xC0, 0x100)))
PARTS = 5
LEFT_OUT = list(combinations(range(PARTS), 2))  # the parts that a signature leaves out


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z in lower case."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def word_counts(docs: DataFrame, min_chars: int, min_count: int, text_col: str = "text") -> DataFrame:
    """(word, n): runs of Latin letters with A-Z in lower case, of ``min_chars`` letters and ``min_count`` occurrences at least."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"[A-Za-zÀ-ÿ]{{{min_chars},}}"), F.lit(0))).alias("run"))
    counted = runs.groupBy("run").agg(F.count("*").alias("n"))
    return counted.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _signatures(end: int):
    """word -> (parts, head, keys): a checksum of each part of its letters, its first ``end`` letters, and its signatures.

    A checksum has six bits. The letters of a part have different numbers, so it changes with any
    one letter that is added, removed or replaced.
    """
    part, number, code = np.zeros(0x100, np.int64), np.zeros(0x100, np.int64), byte_codes(3)
    for i, letter in enumerate(LETTERS):
        part[ord(letter)], number[ord(letter)] = i % PARTS, i // PARTS + 1

    @arrow_udf("parts long, head long, keys array<long>")
    def of(words: pa.Array) -> pa.Array:
        text = [w.as_py() for w in words]
        letters = np.frombuffer("".join(text).encode("latin-1"), np.uint8)
        ends = np.cumsum([0, *map(len, text)])

        def total(values):
            sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
            return sums[ends[1:]] - sums[ends[:-1]]

        def packed(places):
            return sum((letters[p].astype(np.uint64) << np.uint64(8 * i) for i, p in enumerate(places)), np.uint64(0))

        held = [total(np.where(part[letters] == k, code[letters], np.uint64(0))) for k in range(PARTS)]
        parts = sum((total(np.where(part[letters] == k, number[letters], 0)) & 63) << (6 * k) for k in range(PARTS))
        head, tail = packed([ends[:-1] + i for i in range(end)]), packed([ends[1:] - 1 - i for i in range(end)])
        whole = sum(held)
        rest = [whole - held[a] - held[b] + np.uint64(k) for k, (a, b) in enumerate(LEFT_OUT)]
        keys = np.stack([mixed(mixed(r) + e) for e in (mixed(head), mixed(~tail)) for r in rest], 1)
        return pa.StructArray.from_arrays([pa.array(parts, pa.int64()), pa.array(head.view(np.int64)), pa.ListArray.from_arrays(
            pa.array(np.arange(0, keys.size + 1, keys.shape[1]).astype(np.int32)), pa.array(keys.view(np.int64).ravel()))], ["parts", "head", "keys"])

    return of


def near_words(words: DataFrame, min_chars: int) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``words`` (word, n) that one inserted, deleted or replaced letter tells apart, both ways."""
    signed = words.select("word", "n", _signatures(min(8, (min_chars - 1) // 2))("word").alias("s"))
    rows = saved(signed.select("word", "n", "s.parts", "s.head", F.posexplode("s.keys").alias("k", "key")), "word-signatures")
    a, b = rows.alias("a"), rows.alias("b")
    changed = F.col("a.parts").bitwiseXOR(F.col("b.parts"))

    def must_change(bits: list[int]) -> Column:
        """Of the signatures that two words share, only the first counts: there, these parts of the letters differ."""
        mask = F.array(*map(F.lit, bits * 2))[F.col("a.k")]
        return (mask == 0) | (changed.bitwiseAND(mask) != 0)

    first = must_change([63 << (6 * i) if i else 0 for i, _ in LEFT_OUT]) & must_change([63 << (6 * j) if i or j > 1 else 0 for i, j in LEFT_OUT])
    head = (F.col("a.k") < len(LEFT_OUT)) | (F.col("a.head") != F.col("b.head"))
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.k") == F.col("b.k")) & (F.col("a.word") < F.col("b.word")) & first & head
                   & (F.levenshtein("a.word", "b.word", 1) == 1)).select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))
    found = saved(pairs, "near-words")
    discard(rows)
    return found.union(found.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): follow the forms until a word has none; each round halves the steps that are left."""
    roots = saved(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("changed")), "word-roots")
    while not roots.where("changed").isEmpty():
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        new = saved(roots.join(step, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("changed")), "word-roots")
        discard(roots)
        roots = new
    return roots.select("word", "root")


def spelling_variants(docs: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10, text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``docs``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of at least
    ``min_chars`` letters (3 at least) and ``min_count`` occurrences n. n_near counts the words that
    differ by one inserted, deleted or replaced letter. form is the most frequent of them (of equal
    ones, the first in code-point order) if it is at least ``ratio`` (over 1) times as frequent, else
    null; root follows forms to the last, and is the word itself if it has none. Null and empty texts
    have no words; repeated rows count each; an empty table gives an empty result.
    """
    if min_chars < 3 or ratio <= 1:
        raise ValueError("min_chars must be 3 at least, and ratio over 1")
    words = saved(word_counts(docs, min_chars, min_count, text_col), "word-counts")
    best = near_words(words, min_chars).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    often = -F.col("best.n") >= ratio * F.col("n")
    known = saved(words.join(best, "word", "left").select(
        "word", F.when(often, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = last_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
