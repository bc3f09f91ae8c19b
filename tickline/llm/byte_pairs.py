"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

The file (JSON with NFC and lower-case normalisers, a split pattern, a merge list and a word-end mark)
is read on the executors from the path given. A word is encoded by a priority queue of merge ranks over
a doubly linked list of symbols: the lowest rank is merged first, and entries whose neighbours have
changed since are skipped. Words recur, so each worker keeps what it has encoded, up to a fixed count;
forgetting it costs time, not results. Every document is handled where it is read; nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tickline.llm.corpus import kept, read_documents, texts

REMEMBERED_WORDS = 400_000
RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

#: Characters at which str.split breaks although the vocabulary's patterns do not count them as white space.
_NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
_WORD = re.compile(r"[^ \t-\r]+")


def split_words(text: str) -> list[str]:
    """The text's parts between white space; no token ever spans two of them."""
    return _WORD.findall(text) if any(c in text for c in _NOT_SPACE) else text.split()


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairCodec(dict):
    """Encodes and decodes texts; as a mapping, holds the ids of words met so far as bytes."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocabulary | self.special).items()}
        self._special_text = re.compile("|".join(f"({re.escape(t)})" for t in self.special)) if self.special else None
        self._pieces = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        letters = byte_letters()
        self._symbols = [vocabulary[c] for c in letters]
        self._last_symbols = [vocabulary[c + end] for c in letters]
        self._merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self._merges.setdefault(vocabulary[left] << 32 | vocabulary[right], (rank, vocabulary[left + right]))
        self._known_pieces: dict[str, list[int]] = {}

    def __missing__(self, word: str) -> bytes:
        """Ids of a part without white space, as little-endian unsigned 32-bit integers."""
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self._known_pieces.clear()
        ids: list[int] = []
        for part in self._special_text.split(word) if "<" in word and self._special_text else (word,):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                # Each capital becomes small by itself, so a final sigma stays the ordinary one.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for piece in self._pieces.findall(plain):
                    known = self._known_pieces.get(piece)
                    if known is None:
                        known = self._known_pieces[piece] = self.merge(piece.encode())
                    ids += known
        self[word] = result = np.array(ids, dtype="<u4").tobytes()
        return result

    def merge(self, piece: bytes) -> list[int]:
        """Merge a piece's bytes into tokens, lowest rank first and leftmost first among equals."""
        symbols = [self._symbols[b] for b in piece]
        symbols[-1] = self._last_symbols[piece[-1]]
        n, merges = len(symbols), self._merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [found[0] << 32 | i for i in range(n - 1) if (found := merges.get(symbols[i] << 32 | symbols[i + 1]))]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if j >= n or symbols[i] < 0:
                continue
            found = merges.get(symbols[i] << 32 | symbols[j])
            if found is None or found[0] != entry >> 32:
                continue
            symbols[i], symbols[j] = found[1], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get(symbols[i] << 32 | symbols[k]):
                    heappush(queue, found[0] << 32 | i)
            if (h := before[i]) >= 0 and (found := merges.get(symbols[h] << 32 | symbols[i])):
                heappush(queue, found[0] << 32 | h)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, split_words(text)))

    def decode(self, ids: bytes) -> str:
        """The vocabulary's strings of the ids in order, parted by spaces: the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, array("I", ids)))


def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, kept by the worker between tasks."""
    return kept(f"codec of {path}", lambda: BytePairCodec(path))


def round_trips(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text: doc_id, token count, and digests of the ids and the decoded text.

    Null text counts as empty and has no tokens; every input row gives one row.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary)
        for batch in batches:
            counts, ids_digests, decoded_digests = [], [], []
            for text in batch["text"]:
                ids = coder.encode(text.as_py())
                counts.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                decoded_digests.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(decoded_digests, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts(documents).mapInArrow(digests, RESULT)


def word_vocabulary(tokenizer_dir: str | None = None) -> str:
    """Path of the lower-case word vocabulary in a folder of public tokenizers (default: TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document of a corpus folder, encoded and decoded again."""
    return round_trips(read_documents(spark, folder), word_vocabulary())
