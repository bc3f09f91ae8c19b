"""Similarity fingerprints: a quartile digest of hashed byte triplets, robust to local edits.

Each text's distinct triplets of bytes some distance apart are hashed into buckets; the digest writes for
every bucket the quartile that its count falls in, and the text's length on a log scale. Triplets with
wide gaps depend less on a language's common syllables than adjacent bytes do. Two digests are compared
by the sum of their quartile steps.

To compare each document with its neighbour in order of doc_id, the texts are range-partitioned once and
read in order. A partition's last document meets the next partition's first in a small second step.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.corpus import read_documents, staged, texts

BUCKETS = 256
#: Distances from a triplet's first byte to the other two.
GAPS = ((5, 11), (7, 17))
#: Mean step between two random quartiles; a difference this large for each bucket counts as no likeness.
RANDOM_STEP = 1.25
LENGTH_STEP = 8

_COMPARED = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_KINDS = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def fingerprint(text: str) -> str:
    """Hex digest: one byte for the length, then two bits for each bucket. Empty text gives all zeros."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    size = len(data)
    if not size:
        return "00" * (1 + BUCKETS // 4)
    reach = max(map(max, GAPS))
    data = np.concatenate([data, np.zeros(max(0, reach + 1 - size), np.uint32)])
    n, counts = len(data) - reach, np.zeros(BUCKETS, np.int64)
    for k, (second, third) in enumerate(GAPS):
        triplets = data[:n] | data[second : second + n] << np.uint32(8) | data[third : third + n] << np.uint32(16)
        triplets.sort()
        distinct = triplets[np.concatenate([[True], triplets[1:] != triplets[:-1]])]
        hashed = (distinct + np.uint32(k << 24)) * np.uint32(0x9E3779B1)
        hashed = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x85EBCA77)
        counts += np.bincount(hashed >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    steps = (counts[:, None] > quartiles).sum(axis=1).reshape(-1, 4)
    packed = (steps << np.array([6, 4, 2, 0])).sum(axis=1).astype(np.uint8)
    return bytes([min(255, 1 + round(8 * math.log2(size)))]).hex() + packed.tobytes().hex()


def likeness(a: str, b: str) -> float:
    """1 for equal digests, down to 0 for those that differ as much as random ones or more."""
    x, y = (np.frombuffer(bytes.fromhex(d), np.uint8).astype(np.int64) for d in (a, b))
    step = sum(int(np.abs((x[1:] >> s & 3) - (y[1:] >> s & 3)).sum()) for s in (0, 2, 4, 6))
    # Lengths within a factor of two are taken as equal.
    length = max(0, abs(int(x[0] - y[0])) - LENGTH_STEP)
    return max(0.0, 1 - (step + length) / (RANDOM_STEP * BUCKETS))


def _compare(doc_id: int | None, text: str, digest: str, following: str, following_digest: str) -> tuple:
    cut = len(text) // 3
    edited = text[: len(text) - cut] + following[:cut]
    edited_digest = fingerprint(edited)
    return doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), digest, edited_digest, likeness(digest, edited_digest), likeness(digest, following_digest)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours within a partition; its first and last texts come out with its number."""
    names, kinds = [*_COMPARED, "part", "first_text", "last_text"], [*_KINDS, pa.int32(), pa.string(), pa.string()]
    part, first, last, rows = TaskContext.get().partitionId(), None, None, []
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            doc_id, text = doc_id.as_py(), text.as_py()
            digest = fingerprint(text)
            if last:
                rows.append((*_compare(*last, text, digest), None, None, None))
            else:
                first = text
            last = doc_id, text, digest
            if len(rows) >= 2000:
                yield _batch(rows, names, kinds)
                rows = []
    if last:
        rows.append((last[0], *[None] * 6, part, first, last[1]))
        yield _batch(rows, names, kinds)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(r["doc_id"], r["last_text"], fingerprint(r["last_text"]), r["following"], fingerprint(r["following"])) for r in batch.to_pylist()]
        yield _batch([_compare(*r) for r in rows], _COMPARED, _KINDS)


def compare_neighbours(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and its edited text, and compare them and the next document's.

    Next is the document with the next smaller doc_id, after the smallest the largest; a null doc_id
    counts as smallest. The edited text has its last third replaced by the start of the next document.
    Null text counts as empty. Repeated rows are neighbours of each other.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    ordered = texts(documents).repartitionByRange(order[0]).sortWithinPartitions(*order)
    compared = staged(ordered.mapInArrow(_ordered, f"{_RESULT}, part int, first_text string, last_text string"), "fingerprints")
    edges = compared.where(F.col("part").isNotNull()).select("doc_id", "part", "first_text", "last_text")
    parts = edges.select("part")
    after = F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    firsts = edges.select(F.col("part").alias("next_part"), F.col("first_text").alias("following"))
    joined = edges.select("doc_id", "part", "last_text").join(parts.withColumn("next_part", after), "part").join(firsts, "next_part")
    return compared.where(F.col("part").isNull()).select(*_COMPARED).unionAll(joined.select("doc_id", "last_text", "following").mapInArrow(_edges, _RESULT))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document of a corpus folder, compared with an edit and with the next one."""
    return compare_neighbours(read_documents(spark, folder))
