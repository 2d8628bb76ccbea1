"""A quality score from attention over passages.

Only whole documents are labelled, not their passages. The model therefore encodes every passage of
a text, learns gated attention weights that say how much each counts, and scores their weighted mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedwright.llm.corpus import WindowHash, buffers, byte_codes, mixed, read_documents, slices, words_of
from feedwright.llm.labels import held_out, sample

PASSAGE = 1000  # bytes
SLICE = 1 << 21


def _kinds() -> np.ndarray:
    """Kinds of bytes: one for each ASCII punctuation mark and line feed, one for all others of a group."""
    kinds = np.zeros(256, np.int64)  # 0: control characters
    for kind, group in enumerate((range(97, 123), range(65, 91), range(48, 58), [32], range(128, 256), [10]), 1):
        kinds[list(group)] = kind
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    kinds[marks] = np.arange(7, 7 + len(marks))
    return kinds


KINDS = _kinds()
WIDTH = int(KINDS.max()) + 5


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that describe each passage (one row each), and the first passage of every text, with an end.

    Square roots of the shares of each kind of byte, of words seen before in the passage and of words
    that repeat the one before, and word length. An empty text is one passage of zeros.
    """
    data, offsets = buffers(texts)
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE))
    first = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(sizes)), sizes)
    passage = first[row] + (np.arange(len(data)) - offsets[row]) // PASSAGE
    width = int(KINDS.max()) + 1
    shares = np.bincount(passage * width + KINDS[data], minlength=first[-1] * width).reshape(-1, width)
    shares = shares / np.maximum(shares.sum(1, keepdims=True), 1)

    starts, ends = words_of(data, offsets)
    where = passage[starts]
    words = WindowHash(byte_codes(1)[data])(starts, ends - starts)
    keys = np.sort(mixed(words + mixed(where.astype(np.uint64))) >> np.uint64(24) | where.astype(np.uint64) << np.uint64(40))
    number = np.maximum(np.bincount(where, minlength=first[-1]), 1)
    again = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64), minlength=first[-1]) / number
    stutter = np.bincount(where[1:][(words[1:] == words[:-1]) & (where[1:] == where[:-1])], minlength=first[-1]) / number
    length = np.bincount(where, ends - starts, minlength=first[-1]) / number
    some = (np.bincount(where, minlength=first[-1]) > 0).astype(float)
    return np.column_stack([np.sqrt(shares), np.sqrt(again), np.sqrt(stutter), np.minimum(length, 40) / 10, some]).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AttentionModel:
    """Encoder (w, b), gated attention (v, u, a) and output (c, d)."""

    parts: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.parts, first[:-1]
        h = np.tanh(x @ p["w"] + p["b"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        e = (t * g) @ p["a"]
        doc = np.repeat(np.arange(len(starts)), np.diff(first))
        e = np.exp(e - np.maximum.reduceat(e, starts)[doc])
        weight = e / np.add.reduceat(e, starts)[doc]
        z = np.add.reduceat(weight[:, None] * h, starts, axis=0)
        return {"h": h, "t": t, "g": g, "doc": doc, "weight": weight, "z": z, "score": _sigmoid(z @ p["c"] + p["d"])}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        p, f, starts = self.parts, self.forward(x, first), first[:-1]
        h, t, g, doc, weight = (f[k] for k in ("h", "t", "g", "doc", "weight"))
        error = (f["score"] - label) / len(label)
        dz = np.outer(error, p["c"])[doc]
        dh, by_weight = weight[:, None] * dz, (dz * h).sum(1)
        de = weight * (by_weight - np.add.reduceat(weight * by_weight, starts)[doc])
        gated = np.outer(de, p["a"])
        dt, dg = gated * g * (1 - t * t), gated * t * g * (1 - g)
        dh = (dh + dt @ p["v"].T + dg @ p["u"].T) * (1 - h * h)
        return {"w": x.T @ dh, "b": dh.sum(0), "v": h.T @ dt, "u": h.T @ dg, "a": (t * g).T @ de, "c": f["z"].T @ error, "d": error.sum(keepdims=True)}


def fit(x: np.ndarray, first: np.ndarray, label: np.ndarray, hidden: int = 16, steps: int = 400, rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
    """Adam on all passages at once; the same input gives the same model."""
    rng = np.random.default_rng(0)
    shapes = {"w": (x.shape[1], hidden), "b": (hidden,), "v": (hidden, hidden), "u": (hidden, hidden), "a": (hidden,), "c": (hidden,), "d": (1,)}
    model = AttentionModel({k: rng.normal(0, 0.3, s) if k not in "bd" else np.zeros(s) for k, s in shapes.items()})
    mean, square = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(label) else 1):
        for k, grad in model.gradients(x, first, label).items():
            grad = grad + decay * model.parts[k]
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * grad, 0.999 * square[k] + 0.001 * grad * grad
            model.parts[k] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 5000) -> AttentionModel:
    """Learn from at most ``most`` whole labelled documents."""
    def encode(batches):
        for batch in slices(batches, "text", SLICE):
            x, first = encode_passages(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "label": batch.column("label"),
                                              "x": [x[a:b].tobytes() for a, b in zip(first, first[1:])]})

    rows = (sample(docs, labels, label, most).select("doc_id", "label", F.col("text").cast("binary"))
            .mapInArrow(encode, "doc_id long, label int, x binary").collect())
    rows.sort(key=lambda r: r.doc_id)
    x = [np.frombuffer(r.x, np.float32).reshape(-1, WIDTH) for r in rows]
    first = np.cumsum([0, *map(len, x)])
    return fit(np.concatenate([np.zeros((0, WIDTH), np.float32), *x]), first, np.array([r.label for r in rows], float))


def scorer(spark: SparkSession, model: AttentionModel):
    """A column function: binary text without nulls -> score from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = [shared.value.forward(*encode_passages(b.column("text")))["score"] for b in slices([pa.record_batch([text], ["text"])], "text", SLICE)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score


def with_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with the columns score (0 to 1, higher is better) and predicted (1 from ``threshold`` on).

    Null texts score as empty ones do, rows are scored one by one whatever their ids, and an empty
    table gives an empty result. Input columns named score or predicted are replaced.
    """
    kept = [F.col(c) for c in docs.columns if c not in ("score", "predicted")]
    value = scorer(docs.sparkSession, model)(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    return docs.select(F.struct(*kept).alias("row"), value.alias("score")).select("row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def passage_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
