import os

import numpy as np
from pyspark.sql import functions as F

from feedwright.llm.passages import AttentionModel, fit, passage_quality, train, with_quality
from tests.llm.conftest import ODD_TEXTS


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    x, first, label = rng.normal(size=(9, 4)), np.array([0, 2, 3, 9]), np.array([1.0, 0, 1])
    model = fit(x, first, label, hidden=3, steps=3)

    def loss():
        s = model.forward(x, first)["score"]
        return -np.mean(label * np.log(s) + (1 - label) * np.log(1 - s))

    for k, grad in model.gradients(x, first, label).items():
        flat = model.parts[k].reshape(-1)
        for i in range(len(flat)):
            old = flat[i]
            flat[i] = old + 1e-5
            up = loss()
            flat[i] = old - 1e-5
            down = loss()
            flat[i] = old
            assert abs((up - down) / 2e-5 - np.ravel(grad)[i]) < 1e-6


def test_held_out_accuracy(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.1")
    got = passage_quality(spark, sf).where("held_out").join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id")
    share = dict(map(tuple, got.groupBy("quality").agg(F.avg("predicted")).collect()))
    assert share[1] > 0.95 and share[0] < 0.2


def test_odd_rows(documents, spark):
    labels = spark.createDataFrame([(0, 1), (3, 0), (5, None), (None, 1), (7, 1), (7, 0)], "doc_id long, quality int")
    rows = list(enumerate(ODD_TEXTS))
    for known in (labels, labels.limit(0)):
        model = train(documents(rows), known)
        assert isinstance(model, AttentionModel)
        got = with_quality(documents(rows), model).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert with_quality(documents([]), model).count() == 0
