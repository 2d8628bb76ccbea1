import random
from collections import Counter

import numpy as np
import pytest

from feedwright.llm import substrings
from feedwright.llm.corpus import keyed_texts
from feedwright.llm.substrings import COVER, PERIOD, drop_repeated_bytes
from tests.llm.conftest import ODD_TEXTS


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def expected(rows, length):
    data = {i: (t or "").encode() for i, t in rows}
    count = Counter(d[a:a + length] for d in data.values() for a in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for a in range(len(d) - length + 1):
            if count[d[a:a + length]] > 1:
                gone[a:a + length] = b"\1" * length
        out[i] = (bytes(c for c, g in zip(d, gone) if not g), len(d), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]))
    return out


@pytest.mark.parametrize("block, bucket", [(1 << 20, 1 << 18), (500, 100)])
def test_equals_all_strings(documents, word_salad, monkeypatch, block, bucket):
    monkeypatch.setattr(substrings, "BLOCK", block)
    monkeypatch.setattr(substrings, "BUCKET", bucket)
    rng = random.Random(8)
    pool = [word_salad(700 + i, 300) for i in range(5)]
    rows = []
    for i in range(60):
        text = word_salad(i, rng.randint(0, 50))
        for _ in range(rng.randint(0, 3)):  # parts of shared passages, cut anywhere, many near the limit
            passage = rng.choice(pool)
            a = rng.randrange(1200)
            text += passage[a:a + rng.choice([150, 197, 198, 199, 200, 201, 202, 260, 350, 700])]
        rows.append((rng.choice([3, 2**40]) + i, text + word_salad(i + 300, rng.randint(0, 9))))
    rows += [(500 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(600, rows[4][1]), (601, rows[4][1]), (602, pool[0] + "!" + pool[0]), (603, "ab" * 400), (604, "z" * 200), (605, "y" * 201), (606, "é" * 120)]
    want = expected(rows, 200)
    assert sum(n > 0 for _, _, n, _ in want.values()) > 20
    got = {r.doc_id: (bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in drop_repeated_bytes(documents(rows)).collect()}
    assert got == want


def test_equal_names_in_other_buckets_are_no_repeats(documents):
    def name(batch):
        """Every text has the name 5; its first letter decides the bucket."""
        ids = batch.column("doc_id").to_numpy()
        route = np.array([0 if t.as_py()[:1] == b"a" else 2**63 for t in batch.column("text")], np.uint64)
        return np.full(len(ids), 5, np.uint64), route, ids, np.zeros(len(ids), np.int64)

    one, other = (keyed_texts(documents(rows), "doc_id", "text").coalesce(1) for rows in ([(1, "a"), (2, "b")], [(3, "b")]))
    found = substrings.repeated_places(one.union(other), name, 2 * substrings.BUCKET)
    assert sorted(r.doc_id for r in found.collect()) == [2, 3]


def test_empty_table(documents):
    assert drop_repeated_bytes(documents([])).count() == 0
