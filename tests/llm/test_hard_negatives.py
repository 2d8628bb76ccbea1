import math
import random

import numpy as np
from pyspark.sql import functions as F

from feedwright.llm import hard_negatives as module
from feedwright.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, every):
    """Found by sorting all rows for each anchor."""
    fine = {}
    for i, v, label, _ in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            fine[i] = min(fine.get(i, (99, ())), (label, tuple(math.floor(256 * float(np.float32(x))) for x in v)))
    out = []
    for a, (label, v) in fine.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in fine.items() if i != a)
        for p, i in [(-s, i) for s, i in ranked if fine[i][0] == label][:5]:
            fits = [(-s, k) for s, k in ranked if fine[k][0] != label and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(a, i, r + 1, k, p, s) for r, (s, k) in enumerate(fits)]
    return sorted(out)


def mined(spark, rows, every):
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % every == 0).collect())


def test_equals_sorting_all_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAF", 8)
    monkeypatch.setattr(module, "FAN_OUT", 3)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in centres[i % 5]], rng.randrange(3) if i % 4 else i % 5, "x") for i in range(400)]
    rows += [(400 + i, rows[7][1], i % 3, None) for i in range(60)]  # many equal vectors, so many ties
    rows += [(600, None, 1, ""), (602, [math.nan] * 6, 1, ""), (604, [math.inf] + [0.0] * 5, 1, ""), (606, [None] + [1.0] * 5, 2, ""),
             (608, [0.5], 1, ""), (610, [0.0] * 6, 1, ""), (612, [1.0] * 6, None, ""), (None, [1.0] * 6, 1, ""), (0, rows[0][1], 9, ""), rows[20], rows[20],
             (614, [1.0] * 6, 77, "the only row of its label")]
    got = mined(spark, rows, 10)
    assert got == expected(rows, 10) and len(got) > 100


def test_tables_without_anchors(spark):
    assert mined(spark, [], 2) == []
    assert mined(spark, [(1, [1.0], 1, ""), (3, [1.0], 2, "")], 2) == []
