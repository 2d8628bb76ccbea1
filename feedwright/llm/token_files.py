"""Token files that give back single documents without reading the rest.

A file is a run of independent zstandard frames, one for each document in ascending id order: its
ids as little-endian unsigned 32-bit integers, with a checksum in the frame. Two skippable frames
end it: the documents' ids, and the seek table of the zstandard seekable format (compressed size,
size and checksum of every frame). Plain zstandard tools can read such a file as well.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, filterfalse
from operator import not_

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwright.llm.corpus import keyed_texts, read_documents, slices
from feedwright.session import run_dir

IDS_FRAME, SEEK_FRAME, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
MOST_WORDS = 1_200_000  # encoded words that a worker remembers
SLICE = 1 << 21  # bytes of text that are encoded together
LATIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u024f]+").fullmatch
TOGETHER = 200  # pieces that are encoded as one text


class WordIds(dict):
    """Ids (uint32 bytes) of words between white space, as the tokenizers library encodes them.

    For vocabularies that ignore white space and case, split words by a pattern and end each piece
    with a token in ``</w>``: there a text's ids are those of its words, and a word's are those of
    its pieces. Most words share their pieces with others, so the library encodes each new piece
    once, many in one text, which takes it a third of the time.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(vocabulary)
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # None of them is all letters.
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        tokens = self.library.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(tokens.values()) + 1, bool)
        self.ends[[i for t, i in tokens.items() if t.endswith("</w>")]] = True
        self.pieces: dict[str, bytes] = {}

    def cut(self, word: str, low: str) -> list[str] | None:
        """The pieces of a word, given in lower case too; None if the library must see it whole.

        That is so for special tokens, invisible characters, and letters beyond the Latin ones,
        which can combine with their neighbours.
        """
        if not low.isprintable() or (not low.isascii() and max(low) >= "\u0250") or self.special.search(word):
            return None
        return self.split.findall(low)

    def learn(self, words: set[bytes]) -> None:
        raws, pieces = list(words), self.pieces
        low = b"\n".join(raws).decode("utf-8", "replace").lower().split("\n")
        latin = list(map(LATIN, low))
        several, whole = [], []
        for raw, own in compress(zip(raws, low), map(not_, latin)):
            word = raw.decode("utf-8", "replace")
            if (parts := self.cut(word, own)) is None:
                whole.append((raw, word))
            else:
                several.append((raw, parts))
        single = list(compress(low, latin))
        new = list(set(single).union(*(parts for _, parts in several)) - pieces.keys())
        if new:
            lines = [" ".join(new[i:i + TOGETHER]) for i in range(0, len(new), TOGETHER)]
            ids = np.concatenate([np.array(x.ids, "<u4") for x in self.library.encode_batch(lines, add_special_tokens=False)])
            stops, found = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist(), ids.tobytes()
            pieces.update(zip(new, map(found.__getitem__, map(slice, [0, *stops], stops))))
        self.update(zip(compress(raws, latin), map(pieces.__getitem__, single)))
        self.update([(raw, b"".join([pieces[p] for p in parts])) for raw, parts in several])
        found = self.library.encode_batch([word for _, word in whole], add_special_tokens=False)
        self.update((raw, np.array(x.ids, "<u4").tobytes()) for (raw, _), x in zip(whole, found))

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Ids of each text; new words of all of them are learned together."""
        split = [text.split() for text in texts]
        if len(self) > MOST_WORDS:
            self.clear()
            self.pieces.clear()
        new = set(filterfalse(self.__contains__, chain.from_iterable(split)))
        if new:
            self.learn(new)
        for own in split:
            yield b"".join(map(self.__getitem__, own))


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """One memory of words for all tasks of a worker."""
    return WordIds(vocabulary)


class TokenFileWriter:
    def __init__(self, out):
        self.out, self.ids, self.table = out, [], []
        self.zstd = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self.zstd.compress(ids)
        self.out.write(frame)
        self.ids.append(doc_id)
        self.table.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", IDS_FRAME, len(ids)) + ids)
        table = np.array([*self.table, (len(ids) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], "<u4")
        self.out.write(struct.pack("<II", SEEK_FRAME, table.nbytes + 9) + table.tobytes() + struct.pack("<IBI", len(table), 0x80, SEEK_END))


class TokenFile:
    """Reads single documents of a file: ``doc_ids``, their ``sizes`` in ids, and ``ids(k)`` of the k-th."""

    def __init__(self, source):
        self.source, end = source, source.size()
        frames, _, magic = struct.unpack("<IBI", self._read(end - 9, 9))
        if magic != SEEK_END:
            raise ValueError("not a token file: no seek table at its end")
        table = np.frombuffer(self._read(end - 9 - 12 * frames, 12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        starts = np.cumsum(table[:, 0]) - table[:, 0]
        self.doc_ids = np.frombuffer(self._read(int(starts[-1]) + 8, int(table[-1, 0]) - 8), "<i8")
        self.starts, self.table, self.sizes = starts[:-1], table[:-1], table[:-1, 1] // 4

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def ids(self, k: int) -> np.ndarray:
        raw = zstandard.ZstdDecompressor().decompress(self._read(int(self.starts[k]), int(self.table[k, 0])), max_output_size=int(self.table[k, 1]) or 1)
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.table[k, 2]:
            raise ValueError(f"document {self.doc_ids[k]} is damaged")
        return np.frombuffer(raw, "<u4")


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts into files in ``folder`` and return (file, first_token, documents, tokens), one row a file.

    Documents are in ascending id order over all files; each ends with ``end_id``. first_token counts
    the ids before a file. Null and empty texts hold the end id alone, rows with a null id are left
    out, rows that share an id are kept in no set order, and an empty table gives no file. A task that
    is run again writes its file anew and puts it in place at once.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    end = struct.pack("<I", end_id)

    def write(batches) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        name, out, tokens = f"part-{task.partitionId():06d}.zst", None, 0
        for batch in slices(batches, "text", SLICE):
            if out is None:
                store.create_dir(top, recursive=True)
                words, draft = word_ids(shared.value), f"{top}/_{task.taskAttemptId()}-{name}"
                out = store.open_output_stream(draft, compression=None)  # else the suffix decides
                file = TokenFileWriter(out)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text").to_pylist())):
                ids += end
                file.add(doc_id, ids)
                tokens += len(ids) // 4
        if out is not None:
            file.close()
            out.close()
            store.move(draft, f"{top}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "documents": [len(file.ids)], "tokens": [tokens]})

    ordered = keyed_texts(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = sorted(ordered.mapInArrow(write, "file string, documents long, tokens long").collect())  # one row a file
    starts = np.cumsum([0, *(f.tokens for f in files)]).tolist()
    return spark.createDataFrame([(f.file, s, f.documents, f.tokens) for f, s in zip(files, starts)],
                                 "file string, first_token long, documents long, tokens long")


def read_token_files(folder: str, files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the files that ``files`` lists."""
    def read(batches) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            with store.open_input_file(f"{top}/{row['file']}") as source:
                file = TokenFile(source)
                sums = [zlib.crc32(file.ids(k)) for k in range(len(file.doc_ids))]
            yield pa.RecordBatch.from_pydict({"doc_id": file.doc_ids, "start": row["first_token"] + np.cumsum(file.sizes) - file.sizes,
                                              "n_tokens": file.sizes, "ids_crc32": np.array(sums, np.int64)})

    count = max(1, files.count())
    return files.repartition(count, F.col("file")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the corpus as token files, then read back where each document starts, its length and checksum."""
    folder = run_dir(spark, "token-files")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(folder, write_token_files(read_documents(spark, sf_dir), path, 1, folder))
