"""Find the hashes that several documents share, without a row for every hash.

Each task first settles what its own batch shows: of a hash in several of its documents only one entry
goes on, so a passage that a third of all documents contain costs one entry for each batch. Entries are
dealt by hash to shards as packed arrays, and a shard compares them in one sort. The number of shards and
their size both grow with the square root of the corpus, so neither the packed rows nor a task's memory
grow with all of it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARDS_PER_ROOT_MB = 96

_PACKED = "shard long, doc_ids binary, hashes binary, settled_ids binary, settled_hashes binary"
_FOUND = "doc_id long, hash long"


def shard_count(total_bytes: int) -> int:
    """Shards for a corpus of so many bytes of text."""
    return max(16, round(SHARDS_PER_ROOT_MB * math.sqrt(total_bytes / 1e6)))


def _planes(values: np.ndarray) -> bytes:
    """Values byte by byte: first all lowest bytes, and so on, which compresses well for small steps."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _values(planes: list[bytes], kind: type) -> np.ndarray:
    parts = [np.ascontiguousarray(np.frombuffer(p, np.uint8).reshape(8, -1).T).reshape(-1).view(kind) for p in planes if p]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _runs(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct entries by hash and id; whether each is the first of its hash, and whether its hash has others."""
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    new_hash = np.append(True, hashes[1:] != hashes[:-1]) if len(ids) else np.zeros(0, bool)
    distinct = new_hash.copy()
    distinct[1:] |= ids[1:] != ids[:-1]
    ids, hashes, first = ids[distinct], hashes[distinct], new_hash[distinct]
    alone = first & np.append(first[1:], True)
    return ids, hashes, first, ~alone


def shared_hashes(documents: DataFrame, entries: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], shards: int, later_only: bool) -> DataFrame:
    """Pairs (doc_id, hash) whose hash several documents have; later_only: without its smallest doc_id.

    entries gives a batch's doc_ids (int64) and hashes (uint64), repeats allowed. A pair may come out
    more than once.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, first, shared = _runs(*entries(batch))
            settled = ~first if later_only else shared
            columns: list[list] = [[], [], [], [], []]
            parts = []
            for chosen, shard in ((first, hashes % np.uint64(shards)), (settled, ids.view(np.uint64) % np.uint64(shards))):
                i, s = ids[chosen], shard[chosen]
                order = np.lexsort((i, s))
                parts.append((i[order], hashes[chosen][order], np.searchsorted(s[order], np.arange(shards + 1, dtype=np.uint64))))
            for shard in range(shards):
                spans = [(i[b[shard] : b[shard + 1]], h[b[shard] : b[shard + 1]]) for i, h, b in parts]
                if any(len(i) for i, _ in spans):
                    for column, value in zip(columns, (shard, *(_planes(x) for span in spans for x in span))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["shard", "doc_ids", "hashes", "settled_ids", "settled_hashes"])

    def meet(rows: pa.Table) -> pa.Table:
        read = lambda name, kind: _values(rows[name].to_pylist(), kind)
        ids, hashes, first, shared = _runs(read("doc_ids", np.int64), read("hashes", np.uint64))
        chosen = ~first if later_only else shared
        return pa.table(
            {
                "doc_id": np.concatenate([ids[chosen], read("settled_ids", np.int64)]),
                "hash": np.concatenate([hashes[chosen], read("settled_hashes", np.uint64)]).view(np.int64),
            }
        )

    return documents.mapInArrow(deal, _PACKED).groupBy("shard").applyInArrow(meet, _FOUND)


def hashes_by_document(found: DataFrame, name: str) -> DataFrame:
    """One row per document: found_id and the array of its hashes."""
    return found.groupBy(F.col("doc_id").alias("found_id")).agg(F.collect_list("hash").alias(name))
