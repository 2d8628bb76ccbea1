"""Byte-level BPE encoding by backtracking over longest matches, and decoding by an offset table.

An Aho-Corasick automaton gives the longest token at every position of a word. The encoder takes
it if BPE would keep it apart from the token before, else the next shorter one, and steps back
where none fits. Each position is given up at most once, so the work is linear in the word, and
the tokens are exactly those that applying the merges in their order gives.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedwright.llm.corpus import read_documents

#: How byte-level vocabularies of this kind split text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts of Latin-1 characters alone, where explicit ranges are twice as fast.
LETTERS, DIGITS, BLANKS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r" \t-\r\x85\xa0"
LATIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{BLANKS}{LETTERS}{DIGITS}]+"
                         rf"|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")
MOST_WORDS = 800_000  # encoded words that a worker remembers, of which half are those used last


def byte_characters() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself, or one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs(dict):
    """Encoder and decoder of one vocabulary; as a dictionary, the ids (int32 bytes) of words met so far.

    Tokens are numbered within by birth: bytes first, then the merges in their order.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        chars, ids = byte_characters(), spec["model"]["vocab"]
        raw = lambda token: bytes(chars[c] for c in token)
        letters = {b: c for c, b in chars.items()}
        tokens = [bytes([b]) for b in range(256)]
        self.ids = [ids[letters[b]] for b in range(256)]
        self.pairs, self.parts, number = {}, [(b, b) for b in range(256)], {t: i for i, t in enumerate(tokens)}
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = number[raw(left)], number[raw(right)]
            self.pairs[pair] = number[raw(left + right)] = len(tokens)
            self.parts.append(pair)
            self.ids.append(ids[left + right])
            tokens.append(raw(left + right))
        self.sizes = [len(t) for t in tokens]
        self.shorter = [next((number[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in number), -1) for t in tokens]
        self.automaton = ahocorasick.Automaton()
        for i, t in enumerate(tokens):
            self.automaton.add_word(t.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.words = regex.compile(WORDS)
        self.earlier: dict[str, bytes] = {}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        # The offset table: where each id's bytes lie in one string of all tokens.
        by_id = {self.ids[i]: t for i, t in enumerate(tokens)} | {i: t.encode() for t, i in self.special.items()}
        texts = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves two neighbours apart: undo their merges, latest first, and look for an earlier one across."""
        latest = len(self.parts)
        while True:
            if self.pairs.get((left, right), latest) < latest:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                latest, left = left, self.parts[left][1]
            else:  # of equal merges, the one further left comes first
                latest, right = right + 1, self.parts[right][0]

    def split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.words.findall(text)
        return LATIN_WORDS.findall(text)

    def __missing__(self, word: str) -> bytes:
        known = self.earlier.pop(word, None)
        if known is not None:
            self[word] = known
            return known
        raw = word.encode()
        longest, sizes, shorter, apart = [0] * len(raw), self.sizes, self.shorter, self.apart
        for end, token in self.automaton.iter(raw.decode("latin-1")):
            longest[end - sizes[token] + 1] = token  # ends come in order, so the longest comes last
        out: list[int] = []
        at, token, given_up = 0, longest[0], bytearray(len(raw) + 1)
        while True:
            if token < 0:
                given_up[at] = 1
                last = out.pop()
                at, token = at - sizes[last], shorter[last]
                continue
            fits = not given_up[at + sizes[token]]
            if fits and out:
                pair = out[-1], token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.compatible(*pair)
            if not fits:
                token = shorter[token]
                continue
            out.append(token)
            at += sizes[token]
            if at == len(raw):
                break
            token = longest[at]
        found = np.array([self.ids[t] for t in out], np.int32).tobytes()
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as int32 bytes."""
        if len(self) > MOST_WORDS // 2:
            self.earlier = dict(self)
            self.clear()
        if len(self.apart) > 2 * MOST_WORDS:
            self.apart.clear()
        if self.cut is None or not self.cut.search(text):
            return b"".join([self[w] for w in self.split(text)])
        return b"".join(np.int32(self.special[part]).tobytes() if part in self.special
                        else b"".join([self[w] for w in self.split(part)]) for part in self.cut.split(text))

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.bytes[np.repeat(self.offsets[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


@lru_cache(maxsize=1)
def byte_pairs(vocabulary: str) -> BytePairs:
    return BytePairs(vocabulary)


def encoder(spark: SparkSession, path: str):
    """A column function text -> array<int> for the vocabulary file at ``path`` (a JSON file of a few MB).

    Null and empty texts have no tokens. Special tokens that occur in a text get their own ids.
    """
    with open(path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        pairs = byte_pairs(shared.value)
        found = [pairs.encode(t.as_py() or "") for t in text]
        ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return encode


def decoder(spark: SparkSession, path: str):
    """A column function array<int> -> text, the inverse of ``encoder``; null gives an empty text."""
    with open(path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        pairs = byte_pairs(shared.value)
        return pa.array([pairs.decode(t.values.to_numpy() if t.is_valid else np.zeros(0, np.int32)).decode("utf-8", "replace")
                         for t in tokens], pa.string())

    return decode


def tokenize(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns tokens (array<int>) and decoded (the text that the tokens give back).

    Rows are independent: null ids and repeated rows are kept as they are, and an empty table gives
    an empty result. Input columns named tokens or decoded are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("tokens", "decoded")]
    coded = docs.select(*kept, encoder(spark, vocabulary)(F.col(text_col)).alias("tokens"))
    return coded.select("*", decoder(spark, vocabulary)(F.col("tokens")).alias("decoded"))


def ids_digest(tokens: Column) -> Column:
    return F.sha2(F.concat_ws(",", tokens.cast("array<string>")), 256)


def byte_bpe_roundtrip(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and the SHA-256 of its ids and of its decoded text."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = tokenize(read_documents(spark, sf_dir).select("doc_id", "text"), path)
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), ids_digest(F.col("tokens")).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
