import re
from collections import Counter

import numpy as np
import xxhash

from feedwright.llm.components import components
from feedwright.llm.simhash import linked_fingerprints, near_duplicates
from tests.llm.conftest import ODD_TEXTS


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
    return sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))


def groups_of(values, linked):
    label = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if label[b] < label[a] and linked(values[a], values[b]):
                    label[a], changed = label[b], True
    return label


def test_equals_comparing_all_pairs(documents, word_salad):
    base = word_salad(1, 400)
    rows = [(10 + i, base.replace("ka", "ko", i)) for i in range(15)] + [(40 + i, word_salad(i, 50 + i)) for i in range(8)]
    rows += [(60 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(5, base)]
    prints = {i: plain_simhash(t) for i, t in rows}
    label = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert len(set(label.values())) < len(rows) - 5
    got = near_duplicates(documents(rows)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], label[i]) for i in prints}
    assert near_duplicates(documents([])).count() == 0


def test_every_close_pair_is_found(spark):
    rng = np.random.default_rng(3)
    values = {int(x) for x in rng.integers(0, 2**64, 60, dtype=np.uint64)} | {0, 2**64 - 1}
    for x in list(values):
        for _ in range(3):
            values.add(x ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False)))
    rows = list(enumerate(sorted(values)))
    table = spark.createDataFrame([(x - 2**64 if x >= 2**63 else x, i) for i, x in rows], "fingerprint long, id long")
    for bits in (2, 3):
        want = {(i, j) for i, x in rows for j, y in rows[i + 1:] if (x ^ y).bit_count() <= bits}
        assert {(min(r), max(r)) for r in linked_fingerprints(table, bits).collect()} == want


def test_visits_are_shuffled_and_never_broadcast(spark, scratch, capsys):
    spark.range(100).selectExpr("xxhash64(id) AS fingerprint", "id").write.parquet(scratch)
    linked_fingerprints(spark.read.parquet(scratch), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 100), (7, 7), (None, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 100: 90}
