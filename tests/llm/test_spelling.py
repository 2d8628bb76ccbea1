import random
import re
from collections import Counter

import pytest

from feedwright.llm.spelling import spelling_variants
from tests.llm.conftest import ODD_TEXTS

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] or len(a) == len(b) and a[same + 1:] == b[same + 1:])


def expected(texts, min_chars=7, min_count=2, ratio=10):
    """Found by comparing every pair of words."""
    n = Counter(w.translate(ASCII_LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= min_chars and k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= ratio * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


@pytest.fixture()
def misspelled():
    """Made-up words in many copies, some with one wrong letter, in several languages' letters."""
    rng = random.Random(3)
    letters = "abcdeimnorstÉéßüø"
    base = ["".join(rng.choice(letters) for _ in range(rng.randrange(7, 13))) for _ in range(25)] + ["aaaaaaaa", "abababab", "ÉCOLESXX"]
    words = [w for i, w in enumerate(base) for _ in range(3 ** (i % 6))]
    for w in base * 40:
        k, c = rng.randrange(len(w)), rng.choice(letters)
        typo = rng.choice([w[:k] + w[k + 1:], w[:k] + c + w[k:], w[:k] + c + w[k + 1:], w[::-1], w.upper()])
        words += [typo] * rng.randrange(1, 4)
    rng.shuffle(words)
    return [" -7,\n"[i % 5].join(words[i:i + 40]) for i in range(0, len(words), 40)]


def test_equals_comparing_all_pairs(documents, misspelled):
    texts = misspelled + ODD_TEXTS + ["chained" * 2] * 3 + ["chainedchaine"] * 30 + ["chainedchain"] * 300
    rows = documents(list(enumerate(texts)))
    got = spelling_variants(rows)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = sorted((tuple(r) for r in got.collect()), key=lambda r: r[0])
    assert found == expected(texts)
    assert ("chainedchained", "chainedchaine", "chainedchain", 3, 1, 30) in found
    short = spelling_variants(rows, min_chars=3, min_count=1, ratio=2)
    assert sorted((tuple(r) for r in short.collect()), key=lambda r: r[0]) == expected(texts, 3, 1, 2)


def test_tables_without_words(documents):
    assert spelling_variants(documents([])).count() == 0
    assert spelling_variants(documents([(1, None), (None, "short words 1234567")])).count() == 0
