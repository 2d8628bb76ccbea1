import os
import random
import zlib

import numpy as np
import zstandard
from pyarrow import fs
from tokenizers import Tokenizer

from feedwright.llm.token_files import TokenFile, WordIds, read_token_files, write_token_files
from tests.llm.conftest import ODD_TEXTS

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_roundtrip(documents, word_salad, scratch):
    texts = [*ODD_TEXTS, "don't STOP <|endoftext|>it's  é  x y ΑΣ 日本語 12345", "=" * 3000] + [word_salad(i, 9 * i) for i in range(60)]
    rows = [(7 * i - 50, t) for i, t in enumerate(texts)]
    library, start, want = Tokenizer.from_file(VOCABULARY), 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    files = write_token_files(documents(rows).repartition(5), VOCABULARY, 1, scratch)
    assert sorted(map(tuple, read_token_files(scratch, files).collect())) == want

    store, top = fs.FileSystem.from_uri(scratch)
    with store.open_input_file(f"{top}/{files.first().file}") as source:
        file = TokenFile(source)
        one = file.ids(2).tolist()
        source.seek(0)
        whole = zstandard.ZstdDecompressor().stream_reader(source.read(), read_across_frames=True).read()
    assert np.frombuffer(whole, "<u4")[file.sizes[:2].sum():][:len(one)].tolist() == one
    assert [f for f in store.get_file_info(fs.FileSelector(top)) if f.base_name.startswith("_")] == []


def test_words_of_odd_characters():
    """Ids are the library's own, whatever stands next to what."""
    rng, words = random.Random(5), WordIds(open(VOCABULARY, encoding="utf-8").read())
    odd = "aAbzZ'sSt'TlL19²¼.,!<|>İıſẞΣσςÀé\u0301\u0307J\u030c \u0085\u00a0\u00ad가ᄀ\u1161कि😀\x1c\x00 \n中ªǅ"
    texts = ["".join(rng.choices(odd, k=rng.randrange(9))) + "<|endoftext|>x" * (i % 40 == 0) for i in range(5000)]
    library = Tokenizer.from_file(VOCABULARY)
    want = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(words.encode(t.encode() for t in texts)) == want


def test_empty_table(documents, scratch):
    files = write_token_files(documents([]), VOCABULARY, 1, scratch)
    assert read_token_files(scratch, files).count() == 0
