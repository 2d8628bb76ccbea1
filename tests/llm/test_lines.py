from collections import defaultdict

from feedwright.llm import lines
from feedwright.llm.lines import drop_shared_lines
from tests.llm.conftest import ODD_TEXTS

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_equals_a_plain_count(documents, word_salad):
    shared = [word_salad(n, 6, 99) for n in range(5)]
    rows = [(i, "\n".join([word_salad(i, 30), *(s.upper() + " \r" if i % 2 else s for s in shared[:i % 6]), "short"]))
            for i in range(40)]
    rows += [(100 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(200 + i, "é" * 19 + "\n" + "é" * 20) for i in range(4)]
    # A tiny filter takes several passes and suspects more lines; the result must not change.
    for filter_bytes in (1 << 16, 8):
        got = drop_shared_lines(documents(rows), filter_bytes=filter_bytes)
        assert got.columns == ["doc_id", "text", "row", "key", "n_lines", "n_dropped"]
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == expected(rows)


def test_lines_seen_twice_are_suspected_wherever_they_are(documents, word_salad, monkeypatch):
    monkeypatch.setattr(lines, "LINES_SENT", 7)  # several messages a task
    monkeypatch.setattr(lines, "LINES_IN_RANGE", 100)  # several ranges of hashes
    shared = [word_salad(n, 9) for n in range(30)]
    rows = [(i, "\n".join([word_salad(1000 + i, 9), shared[i % 30]])) for i in range(60)]
    texts = lines.keyed_texts(documents(rows).repartition(5))
    found = {(r.doc_id, bytes(r.key).decode()) for r in lines.suspected_lines(texts, 20, 1 << 20).collect()}
    twice = {(i, shared[i % 30].lower()) for i in range(60)}
    assert twice <= found and len(found) < len(twice) + 5


def test_lines_of_one_document_do_not_fill_the_filter(documents, word_salad, monkeypatch):
    counts, saved = {}, lines.saved

    def counted(df, label):
        table = saved(df, label)
        counts[label] = table.count()
        return table

    monkeypatch.setattr(lines, "saved", counted)
    rows = [(i, "\n".join([word_salad(i * 100 + n, 9) for n in range(50)] + ["a line that all documents share"])) for i in range(40)]
    drop_shared_lines(documents(rows), filter_bytes=64).count()
    assert 40 <= counts["suspected-lines"] < 100  # of 2,040 lines


def test_empty_table(documents):
    assert drop_shared_lines(documents([])).count() == 0
