import os

from pyspark.sql import functions as F

from feedwright.llm.language import document_languages, with_language
from tests.llm.conftest import ODD_TEXTS


def test_held_out_accuracy(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    got = document_languages(spark, sf).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL")
    right, total = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.97


def test_odd_rows(documents, spark):
    labelled = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 9)]
                                     + [(None, "x", "en"), (50, None, "en"), (51, "y", None), (52, "", "de")], "doc_id long, text string, lang string")
    rows = list(enumerate([*ODD_TEXTS, "the dog", "die Katze"]))
    got = {r.doc_id: r for r in with_language(documents(rows), labelled).collect()}
    for i, text in rows:
        assert (got[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= got[i].score <= 1
    assert [got[i].lang_pred for i in (12, 13)] == ["en", "de"]
    assert with_language(documents([]), labelled).count() == 0
    assert {r.lang_pred for r in with_language(documents(rows), labelled.limit(0)).collect()} == {"und"}
