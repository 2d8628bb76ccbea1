import os
import re

import numpy as np
from pyspark.sql import functions as F

from feedwright.llm.labels import held_out
from feedwright.llm.rules import judge, learn_rules, quality_rules, train
from tests.llm.conftest import ODD_TEXTS


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = (text or "").split("\n")
    repeats = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(twice)


def test_statistics_equal_a_plain_count(documents, word_salad):
    texts = [*ODD_TEXTS, "a b c d e f g h\n" * 3 + "x", "### $$ é\x00é \x1f\x7f 日本 <b>", "\n\n a\n a\n\n"]
    texts += [word_salad(i, 60) + "\n" + word_salad(i, 20 + i) for i in range(30)]
    rows = list(enumerate(texts))
    got = judge(documents(rows), []).collect()
    assert {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {
        i: plain_statistics(t) for i, t in rows}
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) == (not r.kept) for r in got)
    assert judge(documents([]), []).count() == 0


def test_learns_a_conjunction():
    rng = np.random.default_rng(0)
    values = {"a": rng.random(3000), "b": rng.random(3000), "c": rng.random(3000)}
    poor = (values["a"] > 0.7) & (values["b"] <= 0.4)
    rules = learn_rules(values, poor)
    hit = np.any([np.all([values[f] <= x if way == "<=" else values[f] > x for f, way, x in rule], 0) for rule in rules], 0)
    assert (hit == poor).mean() > 0.99
    assert learn_rules(values, np.zeros(3000, bool)) == []


def test_held_out_documents(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{sf}/labels.parquet").where(held_out(F.col("doc_id")))
    kept = quality_rules(spark, sf).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    share = dict(map(tuple, kept))
    assert share[1] > 0.9 and share[0] < 0.2


def test_no_labels(documents, spark):
    empty = spark.createDataFrame([], "doc_id long, quality int")
    assert train(documents([(1, "a b c")]), empty) == []


def test_two_rules_on_one_feature_judge_texts_without_words(documents):
    rules = [[("symbols_per_word", ">", 0.5), ("upper_share", "<=", 0.9)], [("symbols_per_word", "<=", 0.01), ("upper_share", ">", 0.2)]]
    got = judge(documents([(i, " ".join(f"{t}{k}" for k in range(30)) if t and t.strip() else t)
                            for i, t in enumerate([None, "", " \n", "word", "$$$", "LOUD"])]), rules).collect()
    assert {r.row.doc_id: r.kept for r in got} == {0: False, 1: False, 2: False, 3: True, 4: False, 5: False}
