"""Align the tokens of two tokenizers over whole texts, and count over the corpus which ids meet.

Both token sequences spell the same bytes. Places where a token of either ends cut them into groups, and
within a group each pair of overlapping tokens is linked. Most groups hold one token each side, and then
the second id follows from the first: a fixed array names, for each id of the first vocabulary, the id with
the same bytes in the second. Such groups are counted in vectors as long as the vocabulary. Only pairs from
other groups are counted by a shuffle.

Texts are read in blocks of a few megabytes. A block keeps its distinct units (see text_units), each aligned
once, and how often each document has them. It asks for the corpus-wide count of each of its pairs once, so
a pair that every document holds costs one row for each block, and no key grows with the corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.byte_pairs import byte_letters
from tickline.llm.corpus import kept, read_documents, staged, texts
from tickline.llm.text_units import balanced_blocks, spans, sums_by_row, text_units
from tickline.llm.token_counts import byte_vocabulary

#: Units whose alignment a worker keeps; beyond it, it starts anew.
REMEMBERED_UNITS = 700_000
UNITS_AT_ONCE = 10_000


class Aligner:
    """Aligns units and keeps them by number: their groups as text, token counts and linked pairs."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._first, self._second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self._first.no_truncation()
        self._first.no_padding()
        self._first.encode_special_tokens = True
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        by_id = {i: token for token, i in self._first.get_vocab(with_added_tokens=True).items()}
        self.first_bytes = [bytes(map(value.__getitem__, by_id.get(i, ""))) for i in range(max(by_id) + 1)]
        pieces = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        is_byte = list(map(self._second.is_byte, range(len(pieces))))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if b else p.replace("▁", " ").encode() for p, b in zip(pieces, is_byte)]
        ids = {p: i for i, p in enumerate(self.second_bytes) if is_byte[i]} | {p: i for i, p in enumerate(self.second_bytes) if not is_byte[i]}
        #: For each id of the first vocabulary, the id with the same bytes in the second, or -1.
        self.same = np.array([ids.get(p, -1) for p in self.first_bytes], np.int64)
        self._first_length, self._second_length = (np.array(list(map(len, x)), np.int64) for x in (self.first_bytes, self.second_bytes))
        self._names = [b"%d" % i for i in range(max(len(self.first_bytes), len(self.second_bytes)))]
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes | None] = []
        #: By unit: tokens of each side, groups, and where its pairs end in the list of all pairs.
        self.counts, self.pairs = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)

    def numbers(self, units: list[str]) -> np.ndarray:
        """Each unit's number, after aligning those not met before."""
        if len(self.known) >= REMEMBERED_UNITS:
            self.clear()
        new = [u for u in units if u not in self.known]
        for i in range(0, len(new), UNITS_AT_ONCE):
            self._align(new[i : i + UNITS_AT_ONCE])
        return np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))

    def pairs_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs (first id << 32 | second id) of units in order, and how many each has."""
        ends = self.counts[:, 3]
        starts = np.where(numbers > 0, ends[numbers - 1], 0)
        counts = ends[numbers] - starts
        return self.pairs[spans(starts, counts)], counts

    def _align(self, units: list[str]) -> None:
        first = [e.ids for e in self._first.encode_batch_fast(units, add_special_tokens=False)]
        # The library puts a space before every text but an empty one. Where a unit can't do with that, a letter goes
        # first and its token is dropped.
        plain = [len(u) > 1 and u[0] == " " for u in units]
        second = self._second.encode([u[1:] if p else "a" + u for u, p in zip(units, plain)], num_threads=1)
        second = [ids if p else ids[1:] for ids, p in zip(second, plain)]
        sides = (first, self.first_bytes), (second, self.second_bytes)
        text = "".join(units).encode()
        spelled = [True] * len(units)
        if any(b"".join(map(of.__getitem__, chain.from_iterable(side))) != text for side, of in sides):
            spelled = [all(b"".join(map(of.__getitem__, side[i])) == u.encode() for side, of in sides) for i, u in enumerate(units)]
            first, second = ([ids if ok else [] for ids, ok in zip(side, spelled)] for side in (first, second))
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(units)) for side in (first, second))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, int(n.sum())) for side, n in ((first, n_a), (second, n_b)))
        end_a, end_b = np.cumsum(self._first_length[a]), np.cumsum(self._second_length[b])
        both = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)

        start_a, start_b = end_a - self._first_length[a], end_b - self._second_length[b]
        reached = np.searchsorted(end_b, start_a, side="right")
        links = np.searchsorted(start_b, end_a) - reached
        pairs = np.repeat(a, links) << 32 | b[spans(reached, links)]

        unit_a = np.repeat(np.arange(len(units)), n_a)
        last_a = np.append(group_a[1:] != group_a[:-1], True) if len(a) else np.zeros(0, bool)
        n_groups, n_pairs = np.bincount(unit_a[last_a], minlength=len(units)), np.bincount(unit_a, links, len(units)).astype(np.int64)
        done, start = len(self.groups), len(self.pairs)
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, start + np.cumsum(n_pairs)], axis=1)])
        self.pairs = np.concatenate([self.pairs, pairs])
        self.groups += self._written(a, b, group_a, group_b, n_a + n_b, spelled)
        self.known.update(zip(units, range(done, done + len(units))))

    def _written(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, sizes: np.ndarray, spelled: list[bool]) -> list[bytes | None]:
        """Each unit's groups as text; None where the tokens don't spell the unit."""
        side = np.repeat([0, 1], [len(a), len(b)])
        group = np.concatenate([group_a, group_b])
        order = np.lexsort((side, group))
        side, group = side[order], group[order]
        same_group = np.append(group[1:] == group[:-1], False) if len(group) else np.zeros(0, bool)
        same_side = np.append(side[1:] == side[:-1], False) & same_group if len(group) else same_group
        marks = [b";", b"|", b","]
        parts = [self._names[i] + marks[m] for i, m in zip(np.concatenate([a, b])[order].tolist(), (same_group.astype(int) + same_side).tolist())]
        ends = np.cumsum(sizes).tolist()
        return [b"".join(parts[end - size : end])[:-1] if ok else None for end, size, ok in zip(ends, sizes.tolist(), spelled)]


def _narrow(values: np.ndarray) -> bytes:
    """Small whole numbers byte by byte, first all lowest bytes and so on, which compresses well."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _wide(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).reshape(-1).view("<u4").astype(np.int64)


_DOCUMENTS = "doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>"
#: pairs and holders: the block's distinct pairs, and how many of its documents hold each. n_held, held and
#: times: how many distinct pairs each document has, their places among the block's, and how often it has them.
_BLOCK = f"block long, {_DOCUMENTS}, pairs binary, holders binary, n_held binary, held binary, times binary"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _aligned_block(aligner: Aligner, block: int, doc_ids: pa.Array, text: pa.Array) -> list:
    """One block's row of the columns _BLOCK."""
    units, first = text_units(pc.binary_join_element_wise(pa.scalar(""), text, " "))
    distinct = aligner.numbers(units.dictionary.to_pylist())
    groups = [aligner.groups[i] for i in distinct.tolist()]
    of = np.asarray(units.indices)
    spelled = sums_by_row(np.array([g is None for g in groups], bool)[of], first) == 0
    spelled &= np.asarray(pc.binary_length(text)) > 0
    sizes = [sums_by_row(aligner.counts[distinct, i][of], first) * spelled for i in range(3)]
    digests = []
    for ok, start, end in zip(spelled.tolist(), first[:-1].tolist(), first[1:].tolist()):
        digests.append(hashlib.sha256(b";".join(map(groups.__getitem__, of[start:end].tolist()))).hexdigest() if ok else "")

    pairs, n_pairs = aligner.pairs_of(distinct)
    pairs, place = np.unique(pairs, return_inverse=True)
    # First each document's distinct units with how often it has them, then the same for their pairs.
    row = np.repeat(np.arange(len(text)), np.diff(first))
    chosen = spelled[row]
    unit, often = np.unique(row[chosen] * len(distinct) + of[chosen], return_counts=True)
    row, unit = np.divmod(unit, max(1, len(distinct)))
    key = np.repeat(row, n_pairs[unit]) * len(pairs) + place[spans((np.cumsum(n_pairs) - n_pairs)[unit], n_pairs[unit])]
    order = np.argsort(key, kind="stable")
    key, often = key[order], np.repeat(often, n_pairs[unit])[order]
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    row, held = np.divmod(key[new], max(1, len(pairs)))
    times = np.add.reduceat(often, new) if len(new) else often
    packed = np.bincount(held, minlength=len(pairs)), np.bincount(row, minlength=len(text)), held, times
    return [block, doc_ids.to_pylist(), *(s.tolist() for s in sizes), digests, pairs.tobytes(), *map(_narrow, packed)]


def _pair_counts(blocks: DataFrame, same: np.ndarray) -> tuple[np.ndarray, DataFrame]:
    """How many documents hold each pair: a vector by first id for pairs of equal bytes, and rows (pair, n) for all others."""

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(same), np.int64)
        for batch in batches:
            for pairs, holders in zip(batch["pairs"].to_pylist(), batch["holders"].to_pylist()):
                pairs, n = np.frombuffer(pairs, np.int64), _wide(holders)
                known = same[pairs >> 32] == pairs & 0xFFFFFFFF
                total[pairs[known] >> 32] += n[known]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    def irregular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, holders in zip(batch["pairs"].to_pylist(), batch["holders"].to_pylist()):
                pairs, n = np.frombuffer(pairs, np.int64), _wide(holders)
                other = (same[pairs >> 32] != pairs & 0xFFFFFFFF) & (n > 0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[other]), pa.array(n[other])], ["pair", "n"])

    of_block = blocks.select("pairs", "holders")
    vector = np.zeros(len(same), np.int64)
    # At most one row for each id of the vocabulary.
    for r in of_block.mapInArrow(regular, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        vector[r["id"]] = r["n"]
    return vector, of_block.mapInArrow(irregular, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align(documents: DataFrame, first: str, second: str) -> DataFrame:
    """One row per document with the columns RESULT, for the vocabulary files first (tokenizers) and second (sentencepiece).

    A pair's count is the number of documents that hold it linked. n_best counts the links whose pair has the
    highest count of all with its first id, ties included; count_sum adds up the counts of all links. A text
    that is null or empty, or that the tokens of either side don't spell, has no tokens: zeros and ''.
    Repeated rows count as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = kept(f"alignment of {first} and {second}", lambda: Aligner(first, second)), TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in balanced_blocks(batch["text"]):
                values = _aligned_block(aligner, block, batch["doc_id"][rows], batch["text"][rows])
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)
                block += 1

    longs, types = pa.list_(pa.int64()), [pa.int64()]
    types += [longs] * 4 + [pa.list_(pa.string())] + [pa.binary()] * 5
    names = [part.split()[0] for part in _BLOCK.split(", ")]
    blocks = staged(texts(documents).mapInArrow(run, _BLOCK), "aligned")

    same = Aligner(first, second).same
    regular, counts = _pair_counts(blocks, same)
    counts = staged(counts, "pair-counts")
    best = regular.copy()
    for r in counts.groupBy(F.shiftright("pair", 32).alias("id")).agg(F.max("n").alias("n")).collect():
        best[r["id"]] = max(best[r["id"]], r["n"])

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs in zip(batch["block"].to_pylist(), batch["pairs"].to_pylist()):
                pairs = np.frombuffer(pairs, np.int64)
                place = np.flatnonzero(same[pairs >> 32] != pairs & 0xFFFFFFFF)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), block)), pa.array(place), pa.array(pairs[place])], ["block", "place", "pair"])

    asked = blocks.select("block", "pairs").mapInArrow(wanted, "block long, place long, pair long").join(counts, "pair")
    answers = asked.groupBy("block").agg(F.collect_list("place").alias("places"), F.collect_list("n").alias("counts"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                pairs = np.frombuffer(row["pairs"].as_py(), np.int64)
                id_ = pairs >> 32
                count = np.where(same[id_] == pairs & 0xFFFFFFFF, regular[id_], 0)
                if row["places"].is_valid:
                    count[np.asarray(row["places"].values)] = np.asarray(row["counts"].values)
                n_held, held, times = (_wide(row[name].as_py()) for name in ("n_held", "held", "times"))
                bounds = np.append(0, np.cumsum(n_held))
                sums = (sums_by_row(v, bounds) for v in (times, times * (count == best[id_])[held], times * count[held]))
                lists = [row[name].values for name in ("doc_ids", "n_a", "n_b", "n_groups")]
                yield pa.RecordBatch.from_arrays([*lists, *map(pa.array, sums), row["groups_sha256"].values], [part.split()[0] for part in RESULT.split(", ")])

    return blocks.drop("holders").join(answers, "block", "left").mapInArrow(finish, RESULT)


def piece_model(tokenizer_dir: str | None = None) -> str:
    """Path of the sentencepiece model in a folder of public tokenizers (default: TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a corpus folder with its tokens of the byte-level and the piece vocabulary aligned."""
    return align(read_documents(spark, folder), byte_vocabulary(), piece_model())
