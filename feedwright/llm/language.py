"""Language identification with blended-spectrum string kernels.

The kernel of two texts is the number of byte n-grams (of one to three bytes, of words in lower
case) that both have, over the geometric mean of their own numbers. Kernel ridge regression, one
language against the rest, is fitted through Nystroem landmarks: training texts that span the space
of the regression. Because the kernel counts shared n-grams, the landmarks' weights fold into one
weight for each n-gram and language, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedwright.llm.corpus import buffers, read_documents
from feedwright.llm.labels import held_out

LETTER = regex.compile(r"\p{L}")
CODES = 1 << 25  # codes of one, two or three bytes, each behind a leading one bit
ROWS = 64  # texts in a matrix


def gram_codes(data: np.ndarray) -> list[np.ndarray]:
    """For n = 1, 2, 3, the code of the n-gram that starts at each byte; digits and punctuation count as spaces."""
    one = LETTERS[data].astype(np.int32)
    two = (one[:-1] << 8 | one[1:]) if len(one) > 1 else one[:0]
    three = (two[:-1] << 8 | one[2:]) if len(two) > 1 else one[:0]
    return [one | 1 << 8, two | 1 << 16, three | 1 << 24]


def _letters() -> np.ndarray:
    table = np.full(256, 32, np.uint8)
    for b in [*range(97, 123), *range(128, 256)]:
        table[b] = b
    table[65:91] = table[97:123]
    return table


LETTERS = _letters()


def presence(texts: pa.Array, column_of: np.ndarray, width: int) -> np.ndarray:
    """One row a text, one column a known n-gram: whether the text has it. Column 0 takes the unknown ones."""
    data, offsets = buffers(texts)
    out = np.zeros((len(texts), width), np.float32)
    for row, (a, b) in enumerate(zip(offsets, offsets[1:])):
        for codes in gram_codes(data[a:b]):
            out[row, column_of[codes]] = 1
    out[:, 0] = 0
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray    # codes of the known n-grams
    weights: np.ndarray  # one row an n-gram (after a first row of zeros), one column a language

    def scores(self, texts: pa.Array, column_of: np.ndarray) -> np.ndarray:
        """Regression values, near 1 for a text's own language and 0 for others."""
        seen = presence(texts, column_of, len(self.weights))
        return seen @ self.weights / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))

    def columns(self) -> np.ndarray:
        column_of = np.zeros(CODES, np.uint16)
        column_of[self.grams] = np.arange(1, len(self.grams) + 1)
        return column_of


def fit(texts: list[bytes], languages: list[str], landmarks: int, grams: int, ridge: float) -> LanguageModel:
    """Fit on texts held in memory; ``grams`` n-grams, of most texts, are kept."""
    if not texts:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((1, 0), np.float32))
    counts = np.zeros(CODES, np.int32)
    for text in texts:
        for codes in gram_codes(np.frombuffer(text, np.uint8)):
            counts[np.unique(codes)] += 1
    known = np.argsort(-counts, kind="stable")[:grams]
    known = np.sort(known[counts[known] > 1])
    names = sorted(set(languages))
    model = LanguageModel(names, known, np.zeros((len(known) + 1, len(names)), np.float32))
    seen = presence(pa.array(texts, pa.binary()), model.columns(), len(known) + 1)
    unit = (seen / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))).astype(np.float64)
    chosen = unit[np.linspace(0, len(unit) - 1, min(landmarks, len(unit))).astype(int)]
    # Nystroem: the features of a text are its kernels with the landmarks, whitened among themselves.
    values, vectors = np.linalg.eigh(chosen @ chosen.T)
    good = values > 1e-6 * values.max() if len(values) and values.max() > 0 else np.zeros(len(values), bool)
    basis = chosen.T @ (vectors[:, good] / np.sqrt(values[good]))
    features = unit @ basis
    own = np.array([[name == x for name in names] for x in languages], float)
    weight = (1 / np.maximum(own.sum(0), 1) / len(names)) @ own.T * len(own)  # languages count alike, however common
    left = (features * weight[:, None]).T
    solved = np.linalg.solve(left @ features + ridge * np.eye(features.shape[1]), left @ own)
    model.weights = (basis @ solved).astype(np.float32)
    return model


def training_rows(docs: DataFrame, per_language: int, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """(text, lang) of at most ``per_language`` documents of each language, picked by the hash of their ids."""
    named = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (named.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language))
    texts = named.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    # The picked ids are few by construction, so the texts needn't be shuffled.
    return texts.join(F.broadcast(picked), "doc_id").orderBy("n", "lang").select("text", "lang")


def train(labelled: DataFrame, per_language: int = 250, landmarks: int = 300, grams: int = 12_000, ridge: float = 0.1,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from a sample of ``labelled``: at most ``per_language`` whole texts of each language."""
    rows = training_rows(labelled, per_language, id_col, text_col, lang_col).collect()
    return fit([bytes(r.text) for r in rows], [r.lang for r in rows], landmarks, grams, ridge)


def identify(spark: SparkSession, model: LanguageModel):
    """A column function text -> struct<lang_pred string, score double>.

    score is the best regression value held to 0..1. A null text, one without a letter, and any
    text under a model that learned no language, is ``und`` with the score 0.
    """
    shared, tables = spark.sparkContext.broadcast(model), []

    @arrow_udf("lang_pred string, score double")
    def of(text: pa.Array) -> pa.Array:
        model = shared.value
        if not tables:
            tables.append(model.columns())
        names, scores = [], []
        for i in range(0, len(text), ROWS):
            part = text.slice(i, ROWS)
            found = [bool(t.is_valid and LETTER.search(t.as_py())) and bool(model.languages) for t in part]
            values = model.scores(part.fill_null("").cast(pa.binary()), tables[0]) if any(found) else None
            for row, ok in enumerate(found):
                best = int(values[row].argmax()) if ok else -1
                names.append(model.languages[best] if ok else "und")
                scores.append(min(1.0, max(0.0, float(values[row, best]))) if ok else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return of


def with_language(docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns lang_pred and score, judged by their texts alone.

    The model learns from ``labelled`` (columns doc_id, text, lang). Rows are judged one by one, so
    null ids and repeated rows do no harm; an empty table gives an empty result. Input columns
    named lang_pred or score are replaced.
    """
    found = identify(docs.sparkSession, train(labelled))
    kept = [F.col(c) for c in docs.columns if c not in ("lang_pred", "score")]
    judged = docs.select(F.struct(*kept).alias("row"), found(F.col(text_col)).alias("found"))
    return judged.select("row.*", "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of those with a known one."""
    docs = read_documents(spark, sf_dir)
    found = with_language(docs.select("doc_id", "text"), docs.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
