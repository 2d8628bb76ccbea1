import os

import corpus_pipeline
from corpus_pipeline import STAGES, run
from tests.llm.conftest import ODD_TEXTS


def test_each_stage_decides(spark, word_salad, scratch):
    line = word_salad(99, 8, 99)
    item = word_salad(77, 40)
    rows = [(i, word_salad(i, 200) + "\n" + line, "en", "a", 1) for i in range(8)]
    rows += [(10, word_salad(10, 200), "en", "b", 1), (11, word_salad(10, 200), "de", "b", 1)]  # copies of each other
    rows += [(20, word_salad(20, 200) + "\n" + line, "en", "b", 1), (21, word_salad(21, 90) + " " + item.upper(), "en", "b", 1)]
    rows += [(30 + i, t, None, None, None) for i, t in enumerate(ODD_TEXTS)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in STAGES:
        docs = stage(spark, docs, scratch)
        seen.append({r.doc_id: r for r in docs.collect()})
        if name != "tokens":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    known, lines, single, clean, tokens = seen
    assert {i for i, t, *_ in rows if any(c.isalpha() for c in t or "")} == set(known)
    assert lines.keys() == known.keys() and [i for i, r in lines.items() if line in r.text] == [20]
    assert {0, 1, 2, 3, 10, 20, 21} <= single.keys() and 11 not in single
    assert clean.keys() == single.keys() - {21}
    assert tokens.keys() == clean.keys() and all(r.lossless for r in tokens.values())


def test_run_over_a_table(spark, data_dir):
    done = run(spark, os.path.join(data_dir, "sf0.001"))
    assert 50 < done.count() < 200 and done.where("NOT lossless").isEmpty()
    assert len(corpus_pipeline.STAGES) == 5
