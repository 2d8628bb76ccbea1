import random

from feedwright.llm.word_spans import drop_repeated_spans
from tests.llm.conftest import ODD_TEXTS


def expected(rows, window):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for a in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][a:a + window]), i)
    out = {}
    for i, own in words.items():
        gone = {a + k for a in range(len(own) - window + 1) if first[tuple(own[a:a + window])] < i for k in range(window)}
        out[i] = (b" ".join(w for k, w in enumerate(own) if k not in gone).decode(), len(own), len(gone))
    return out


def test_equals_all_windows(documents, word_salad):
    rng = random.Random(4)
    pool = [word_salad(500 + i, 200) for i in range(6)]
    rows = []
    for i in range(70):
        text = word_salad(i, rng.randint(0, 60))
        for _ in range(rng.randint(0, 4)):  # parts of shared passages, cut anywhere and joined in any order
            words = rng.choice(pool).split()
            a = rng.randrange(150)
            text += " " + " ".join(words[a:a + rng.randint(5, 150)])
        rows.append((rng.choice([1, 1000]) * 100 + i, text))
    rows += [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(50 + i, "one two\n" * (40 + i)) for i in range(3)] + [(60, rows[3][1]), (61, "a b c " * 90), (62, "b c a " * 70)]
    want = expected(rows, 50)
    assert sum(n > 0 for _, _, n in want.values()) > 20
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_spans(documents(rows)).collect()}
    assert got == want


def test_empty_table(documents):
    assert drop_repeated_spans(documents([])).count() == 0
