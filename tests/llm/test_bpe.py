import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedwright.llm.bpe import BytePairs, tokenize
from tests.llm.conftest import ODD_TEXTS

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(VOCABULARY)
with open(VOCABULARY, encoding="utf-8") as file:
    PAIRS = BytePairs(file.read())


@settings(max_examples=400, deadline=None)
@given(st.text() | st.text("aehtinorsTH '!\n", max_size=80) | st.text("ab", max_size=200))
def test_same_ids_as_the_library(text):
    import numpy as np
    ids = np.frombuffer(PAIRS.encode(text), np.int32)
    assert ids.tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
    assert PAIRS.decode(ids).decode() == text


def test_table(documents, word_salad):
    rows = list(enumerate([*ODD_TEXTS, word_salad(1, 900), "a<|endoftext|> b<|endoftext|>", "=" * 3000 + "aaaa" * 2000, "日本語 🙂"]))
    for r in tokenize(documents(rows), VOCABULARY).collect():
        text = dict(rows)[r.doc_id] or ""
        assert r.tokens == LIBRARY.encode(text, add_special_tokens=False).ids
        assert r.decoded == text
    assert tokenize(documents([]), VOCABULARY).count() == 0
