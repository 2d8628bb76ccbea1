import random

from feedwright.llm import leaks
from feedwright.llm.leaks import ItemFinder, least_distance, plain, with_leaks
from tests.llm.conftest import ODD_TEXTS


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def edited(text, edits, rng):
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "q", text[i] + "z"]) + text[i + 1:]
    return text


def test_distance_equals_the_full_table():
    rng = random.Random(5)
    for _ in range(300):
        item, text = ("".join(rng.choices("ab c", k=rng.randint(1, n))) for n in (90, 140))
        assert least_distance(item, text) == plain_distance(item, text)


def test_finds_all_within_budget(documents, spark, word_salad, monkeypatch):
    rng = random.Random(2)
    items = [(i, word_salad(900 + i, 30 + i)) for i in range(12)] + [(50, None), (51, ""), (52, "short"), (None, word_salad(900, 30))]
    rows = []
    for i in range(60):
        item = items[i % 12][1]
        rows.append((i, word_salad(i, 40) + " " + edited(item, i // 5, rng).upper() + "\n" + word_salad(i + 100, 10)))
    rows += [(100 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(200, word_salad(200, 2000))]
    want = {(i, k, d) for i, text in rows for k, item in items if item and len(item) >= 20
            and (d := plain_distance(plain(item), plain(text or ""))) <= 0.05 * len(plain(item))}
    assert 12 < len(want) < 65  # of 65 planted pairs (one item is listed twice), some have too many edits
    table = spark.createDataFrame(items, "item_id long, text string")
    for chars in (10**6, 1000):
        monkeypatch.setattr(leaks, "BLOCK_CHARS", chars)
        got = with_leaks(documents(rows), table).collect()
        assert len(got) == len(rows)
        assert {(r.doc_id, x.item_id, x.distance) for r in got for x in r.leaks} == want
    assert with_leaks(documents([]), table).count() == 0
    assert all(r.leaks == [] for r in with_leaks(documents(rows), table.limit(0)).collect())
