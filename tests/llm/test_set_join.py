import random

import pytest

from feedwright.llm import set_join
from feedwright.llm.set_join import similar_documents
from tests.llm.conftest import ODD_TEXTS

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows):
    """Groups found by comparing every pair of sets."""
    sets = []
    for _, text in rows:
        words = (text or "").translate(ASCII_LOWER).translate({c: 32 for c in range(9, 14)}).split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    return sorted((rows[i][0], len(s), min(rows[k][0] for k in range(len(rows)) if group[k] == group[i])) for i, s in enumerate(sets))


def edited(text, edits, rng):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture()
def near_copies(word_salad):
    """Made-up documents: groups of copies with few and with many edits, shared passages, and odd texts."""
    rng = random.Random(5)
    texts = []
    for g in range(6):
        base = word_salad(g, 40 + 60 * g).replace("\n", " ")
        texts += [edited(base, rng.randrange(0, 3 + 2 * g), rng) for _ in range(25)]
    passage = word_salad(99, 60)
    texts += [passage + " " + word_salad(1000 + i, rng.randrange(4, 90)) for i in range(30)]
    texts += ["A b  C", "a\tB c", "a b", "a b c d e f g h i j k l", "a b c d e f g h i j k l m", *ODD_TEXTS, texts[0].upper()]
    rng.shuffle(texts)
    return [(i, t) for i, t in enumerate(texts)] + [(3, "a row with an id that another has"), (3, texts[7])]


def test_equals_comparing_all_pairs(documents, near_copies, monkeypatch):
    monkeypatch.setattr(set_join, "SLICE", 3000)
    for limits in ({}, {"most_sets": 7}):  # the second cuts candidate groups into blocks
        got = similar_documents(documents(near_copies), **limits)
        assert got.columns == ["doc_id", "n_shingles", "component_id"]
        assert sorted(map(tuple, got.collect())) == expected(near_copies)


def test_chains_reach_the_smallest_id(documents, word_salad):
    words = word_salad(1, 120).split()
    rows = [(9 - i, " ".join(words[5 * i:5 * i + 100])) for i in range(4)]  # neighbours share 93 of 103 shingles
    got = {r.doc_id: r.component_id for r in similar_documents(documents(rows)).collect()}
    assert set(got.values()) == {6} and {c for _, _, c in expected(rows)} == {6}


def test_tables_without_sets(documents):
    assert similar_documents(documents([])).count() == 0
    rows = [(1, None), (2, ""), (None, "a b c")]
    assert sorted(map(tuple, similar_documents(documents(rows)).collect())) == [(1, 0, 1), (2, 0, 2)]
