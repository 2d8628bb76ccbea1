import random

import pytest

#: Made up for the tests: odd texts that every operator must take.
ODD_TEXTS = [None, "", " ", "\n\n", "\t \x0b\r\n", "a", "...", "ÉCOLE été ß", "x" * 5000, "one two", "one two\n" * 300, "   z"]


@pytest.fixture()
def word_salad():
    """A maker of invented prose: word_salad(seed, words) gives the same text each time."""
    def make(seed: int, words: int, per_line: int = 12) -> str:
        rng = random.Random(seed)
        out = ["".join(rng.choice(["ka", "to", "mi", "re", "su", "lo", "né", "vi"]) for _ in range(rng.randint(1, 4)))
               for _ in range(words)]
        return "\n".join(" ".join(out[i:i + per_line]) for i in range(0, words, per_line))
    return make


@pytest.fixture()
def documents(spark):
    """documents([(id, text), ...]) makes a table that also has columns with clashing names."""
    def make(rows, **more):
        return spark.createDataFrame([(i, t, "row", 1, None) for i, t in rows],
                                     "doc_id long, text string, row string, n_dropped int, key string")
    return make
