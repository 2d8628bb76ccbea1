"""Quality rules: a decision list over text statistics, learned from labelled documents.

Sequential covering finds one rule at a time. A rule grows by adding the threshold that tells poor
documents best from good ones until it covers no good one; it is then pruned on documents kept
aside. What it covers is taken out before the next rule. The finished list is readable, and runs
as one ordered conditional expression in Spark.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedwright.llm.corpus import SPACES, WindowHash, buffers, byte_codes, mixed, read_documents, words_of
from feedwright.llm.labels import sample

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines")
SYMBOLS, MARKS = b"#*$%&|<>", b"!?\"'()+,-./:;=@[\\]^_`{}~"
PHRASE = 8  # words of a window that can repeat
SLICE = 1 << 21

def _share(part: str, whole: str) -> Callable[[], Column]:
    """A ratio, null for texts that have nothing to divide by: Spark may compute it before it looks at other conditions."""
    return lambda: F.try_divide(F.col(part), F.col(whole))


#: What the rules' thresholds apply to.
FEATURES = {
    "symbols_per_word": _share("n_symbols", "n_words"),
    "marks_per_word": _share("n_marks", "n_words"),
    "upper_share": _share("n_upper", "word_chars"),
    "repeat_share": _share("n_repeat_words", "n_words"),
    "dup_line_share": _share("n_dup_lines", "n_lines"),
    "word_length": _share("word_chars", "n_words"),
    "n_words": lambda: F.col("n_words").cast("double"),
}

Rule = list[tuple[str, str, float]]  # conditions that must all hold: (feature, "<=" or ">", threshold)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The numbers in ``STATS`` for each text of a binary column without nulls."""
    data, offsets = buffers(texts)
    starts, ends = words_of(data, offsets)
    first = np.searchsorted(starts, offsets)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    def among(chars: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[np.frombuffer(chars, np.uint8)] = True
        return table[data]

    repeated = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= PHRASE:
        at = np.arange(len(starts) - PHRASE + 1)
        row = np.searchsorted(first, at, "right") - 1
        at, row = at[at + PHRASE <= first[row + 1]], row[at + PHRASE <= first[row + 1]]
        phrases = WindowHash(WindowHash(byte_codes(1)[data])(starts, ends - starts))(at, PHRASE)
        keys = mixed(phrases + mixed(row.astype(np.uint64)))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        np.add.at(repeated, at[twice], 1)
        np.add.at(repeated, at[twice] + PHRASE, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(repeated[:-1]) > 0)])
    return {
        "n_words": np.diff(first),
        "word_chars": per_text((data > 32) & (data & 0xC0 != 0x80) | (data < 9) | (data > 13) & (data < 32)),
        "n_symbols": per_text(among(SYMBOLS)),
        "n_dup_lines": np.array([repeated_lines(t.as_py()) for t in texts], np.int64),
        "n_repeat_words": np.diff(covered[first]),
        "n_upper": per_text((data >= 65) & (data <= 90)),
        "n_marks": per_text(among(MARKS)),
        "n_lines": per_text(data == 10) + 1,
    }


def text_statistics(text: pa.Array) -> pa.Array:
    """``statistics`` of a batch of any size, a slice at a time."""
    parts, start, sizes = [], 0, np.cumsum(np.diff(buffers(text)[1]))
    while start < len(text):
        stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE, "right")))
        parts.append(statistics(text.slice(start, stop - start)))
        start = stop
    return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *(p[c] for p in parts)]), pa.int64()) for c in STATS], list(STATS))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(row, and the columns in ``STATS``): ``row`` holds the input columns."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    found = arrow_udf(text_statistics, ", ".join(f"{c} long" for c in STATS))
    return docs.select(F.struct(*docs.columns).alias("row"), found(text).alias("s")).select("row", "s.*")


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    hits = [values[f] <= x if way == "<=" else values[f] > x for f, way, x in rule]
    return reduce(np.logical_and, hits, np.ones(len(next(iter(values.values()))), bool))


def _best_condition(values: dict[str, np.ndarray], poor: np.ndarray) -> tuple[float, tuple[str, str, float] | None]:
    """The threshold with the most gain: poor documents kept, times the rise of their log share."""
    total, base = len(poor), np.log2(max(poor.mean(), 1e-9))
    best: tuple[float, tuple[str, str, float] | None] = (1e-9, None)
    for name, column in values.items():
        order = np.argsort(column, kind="stable")
        ranked, hits = column[order], np.cumsum(poor[order])
        cuts = np.flatnonzero(ranked[1:] > ranked[:-1])
        for way, good in (("<=", hits[cuts]), (">", hits[-1] - hits[cuts])):
            size = cuts + 1 if way == "<=" else total - cuts - 1
            gain = good * (np.log2(np.maximum(good, 1e-9) / size) - base)
            if len(gain) and gain.max() > best[0]:
                k = cuts[gain.argmax()]
                best = float(gain.max()), (name, way, float((ranked[k] + ranked[k + 1]) / 2))
    return best


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, most_rules: int = 12, precision: float = 0.9) -> list[Rule]:
    """Rules that each cover mostly poor documents (a share of ``precision`` of those kept aside)."""
    rules: list[Rule] = []
    aside, left = np.arange(len(poor)) % 3 == 2, np.ones(len(poor), bool)
    while len(rules) < most_rules and (poor & left & ~aside).any():
        rule: Rule = []
        while len(rule) < 4:
            now = left & ~aside & _covers(rule, values)
            if poor[now].all():
                break
            condition = _best_condition({f: v[now] for f, v in values.items()}, poor[now])[1]
            if condition is None:
                break
            rule.append(condition)

        def worth(length: int) -> float:
            hit = poor[left & aside & _covers(rule[:length], values)]
            return (hit.sum() - (~hit).sum()) / (len(hit) + 1)

        rule = rule[:max(range(1, len(rule) + 1), key=worth, default=0)]
        hit = poor[left & aside & _covers(rule, values)]
        if not rule or not len(hit) or hit.mean() < precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, values)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects: an ordered conditional expression over ``STATS``."""
    out = None
    for rule in rules:
        hit = reduce(Column.__and__, (FEATURES[f]() <= x if way == "<=" else FEATURES[f]() > x for f, way, x in rule))
        out = F.when(hit, False) if out is None else out.when(hit, False)
    return F.lit(True) if out is None else F.coalesce(out.otherwise(True), F.lit(True))


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> list[Rule]:
    """Learn from at most ``most`` documents whose label quality is 0 or 1."""
    rows = with_statistics(sample(docs, labels, "quality", most)).where("n_words > 0")
    found = rows.select("row.doc_id", "row.label", *(f().alias("f_" + name) for name, f in FEATURES.items())).toPandas()
    found = found.sort_values("doc_id")
    return learn_rules({name: found["f_" + name].to_numpy(float) for name in FEATURES}, (found["label"] == 0).to_numpy())


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """(row, the columns in ``STATS``, base_failed, kept) for each row of ``docs``; ``row`` holds its columns.

    base_failed: under 20 words, or over 30 % of them in phrases of eight words that occur twice.
    Such documents are not kept; the others are unless a rule rejects them. Null, empty and blank
    texts have no words, so they fail. Rows are judged one by one, whatever their ids.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return with_statistics(docs, text_col).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the learned rules keep it."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    judged = judge(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return judged.select("row.doc_id", *STATS[:5], "base_failed", "kept", *STATS[5:])
