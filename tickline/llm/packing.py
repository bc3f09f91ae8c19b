"""Pack documents into as few fixed-length training sequences as possible.

Texts become token ids with an end mark; documents longer than a sequence are cut. The pieces are dealt
to partitions of a few thousand, and each partition packs its own best-fit decreasing. Dual-feasible
functions give a lower bound on any packing's sequence count. A partition that meets its bound is
certified: it gives up only its emptiest sequence. One with a gap gives up every sequence that isn't
full. What is given up is dealt to new, fewer partitions and packed again, until one partition holds
the rest or an exchange saves no sequence. No task sees more than its few thousand pieces.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.byte_pairs import split_words, word_vocabulary
from tickline.llm.corpus import kept, read_documents, staged, texts

SEQUENCE_TOKENS = 4096
END_ID = 1
PIECES_PER_PARTITION = 4096
#: Words whose ids a worker keeps between texts, about 260 MB; beyond it, it starts anew.
REMEMBERED_WORDS = 1_600_000

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECE + ", sequence_id long, offset long, certified boolean, given_up boolean"


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of at most capacity tokens; null text counts as empty: only the end mark."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_encoder(vocabulary)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    ids += end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[start : start + 4 * capacity]
                        rows.append((doc_id, k, start // 4, len(piece) // 4, zlib.crc32(piece)))
                columns = zip(*rows)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts(documents).mapInArrow(cut, PIECE)


def _load_tokenizer(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _word_encoder(vocabulary: str):
    """A function from texts to their ids as bytes that hands each new word to the tokenizers library once."""
    tokenizer, known = kept(f"token ids of {vocabulary}", lambda: _load_tokenizer(vocabulary))

    def encode(many: list[str]) -> list[bytes]:
        parts = [split_words(text) for text in many]
        if len(known) >= REMEMBERED_WORDS:
            known.clear()
        new = list(set(chain.from_iterable(parts)).difference(known))
        for i in range(0, len(new), 10_000):
            words = new[i : i + 10_000]
            for word, found in zip(words, tokenizer.encode_batch_fast(words, add_special_tokens=False)):
                known[word] = array("I", found.ids).tobytes()
        return [b"".join(map(known.__getitem__, words)) for words in parts]

    return encode


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest sequences that any packing needs, by two families of dual-feasible functions.

    Such a function maps lengths so that what fits one sequence still sums to at most one; the mapped
    total is then a bound. The first family counts pieces over capacity - e as whole and drops those
    under e; the second rounds (k + 1) * length / capacity down to steps of 1 / k.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    e = np.arange(1, capacity // 2 + 1)
    middle = tokens[capacity - e] - tokens[e - 1]
    best = int(np.max(number[-1] - number[capacity - e] + -(-middle // capacity)))
    sizes = np.arange(capacity + 1)
    for k in range(1, 32):
        scaled = (k + 1) * sizes
        whole = scaled % capacity == 0
        # In units of 1 / (k * capacity), so that all values stay whole numbers.
        value = np.where(whole, k * sizes, scaled // capacity * capacity)
        best = max(best, int(-(-np.sum(counts * value) // (k * capacity))))
    return max(best, -(-int(tokens[-1]) // capacity))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequence and offset of each piece, longest first into the fullest sequence that still takes it,
    and the space left in each sequence."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    by_room: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set if some sequence has r tokens left
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            b = by_room[left].pop()
            if not by_room[left]:
                open_rooms ^= 1 << left
        else:
            b, left = len(room), capacity
            room.append(capacity)
        bins[i], offsets[i] = b, capacity - left
        room[b] = left = left - size
        if left:
            by_room.setdefault(left, []).append(b)
            open_rooms |= 1 << left
    return bins, offsets, room


def _partition_packer(capacity: int, attempt: int):
    """A function that packs one partition's pieces and marks the sequences that it gives up."""

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, offsets, room = best_fit_decreasing(lengths, capacity)
        space = np.array(room)
        certified = len(room) == lower_bound(lengths, capacity)
        given_up = space > 0
        if certified:
            given_up &= np.arange(len(room)) == space.argmax()
        # Partition, attempt and sequence make the number unique: 11 and 20 bits for the latter two.
        number = (np.int64(key[0]) << 31) + (attempt << 20) + bins
        return rows.drop(columns="part").assign(sequence_id=number, offset=offsets, certified=certified, given_up=given_up[bins])

    return packed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Give every piece a sequence and an offset there, gapless from 0.

    certified tells whether the partition that packed the sequence met its lower bound. Pieces that are
    repeated rows are packed as often as they occur. An empty table gives an empty result.
    """
    waiting, done, given_up = staged(pieces, "pieces"), [], None
    while True:
        parts = max(1, -(-waiting.count() // per_partition))
        dealt = waiting.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(len(done))), F.lit(parts)))
        result = staged(dealt.groupBy("part").applyInPandas(_partition_packer(capacity, len(done)), PACKED), "packed")
        # Each sequence has one piece at offset 0.
        used, open_now = result.where("offset = 0").agg(F.count("*"), F.count_if("given_up")).first()
        if parts == 1 or given_up is not None and used >= given_up:
            return reduce(DataFrame.unionAll, [*done, result]).drop("given_up")
        done.append(result.where(~F.col("given_up")))
        waiting, given_up = result.where("given_up").select(*pieces.columns), open_now


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a corpus folder packed into sequences of 4096 tokens, one row for each piece."""
    return pack(token_pieces(read_documents(spark, folder), word_vocabulary()))
