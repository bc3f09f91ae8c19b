"""Remove passages that an earlier document already has, wherever they start in either.

A window is 13 consecutive words. A word goes if some window over it also starts in a document with a
smaller doc_id. Comparing every window with every other would move several times the corpus, so each
window is first represented by its anchor, the smallest hash of the five-word runs in it: equal windows
have equal anchors, and neighbours mostly share theirs. Only windows whose anchor occurs in another
document are then compared themselves. Both comparisons cover all documents and drop nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.corpus import read_documents, texts
from tickline.llm.shared_hashes import hashes_by_document, shard_count, shared_hashes
from tickline.llm.word_hashes import WordBlock, ngram_hashes, word_blocks

WINDOW = 13
ANCHOR = 5


def _windows(block: WordBlock, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Places in the block at which a whole window of one document starts, and their documents."""
    counts = np.maximum(np.diff(block.first) - size + 1, 0)
    of = np.repeat(np.arange(len(counts)), counts)
    places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + block.first[of]
    return places, of


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """For each start of a window, the smallest hash of the short runs inside it."""
    runs = ngram_hashes(hashes, ANCHOR)
    count = len(hashes) - WINDOW + 1
    smallest = runs[: max(count, 0)].copy()
    for k in range(1, WINDOW - ANCHOR + 1):
        np.minimum(smallest, runs[k : k + count], out=smallest)
    return smallest


def _pairs(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    ids, hashes = zip(*parts) if parts else ((np.zeros(0, np.int64),), (np.zeros(0, np.uint64),))
    return np.concatenate(ids), np.concatenate(hashes)


def _anchor_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids, parts = np.asarray(batch["doc_id"]), []
    for block in word_blocks(batch["text"]):
        places, of = _windows(block)
        if len(places):
            anchors = _anchors(block.hashes)[places]
            # Neighbouring windows mostly have the same anchor; one entry will do.
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (of[1:] != of[:-1]))
            parts.append((ids[block.rows][of[new]], anchors[new]))
    return _pairs(parts)


def _members(column: pa.Array, rows: slice) -> tuple[np.ndarray, np.ndarray]:
    """Values of an array column's rows, and the row within the slice that each belongs to."""
    part = column.slice(rows.start, rows.stop - rows.start)
    return np.asarray(part.flatten()).view(np.uint64), np.repeat(np.arange(len(part)), np.asarray(part.value_lengths().fill_null(0)))


def _marked(hashes: np.ndarray, of: np.ndarray, wanted: np.ndarray, wanted_of: np.ndarray) -> np.ndarray:
    """Which hashes are among the wanted ones of their own document."""
    if not len(wanted):
        return np.zeros(len(hashes), bool)
    tagged = lambda h, d: h ^ (d.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.isin(tagged(hashes, of), tagged(wanted, wanted_of))


def _window_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids, parts = np.asarray(batch["doc_id"]), []
    for block in word_blocks(batch["text"]):
        places, of = _windows(block)
        if len(places):
            chosen = _marked(_anchors(block.hashes)[places], of, *_members(batch["anchors"], block.rows))
            parts.append((ids[block.rows][of[chosen]], ngram_hashes(block.hashes, WINDOW)[places[chosen]]))
    return _pairs(parts)


def _removed_words(block: WordBlock, repeated: pa.Array) -> np.ndarray:
    """Which of the block's words lie in a repeated window."""
    wanted, wanted_of = _members(repeated, block.rows)
    change = np.zeros(len(block.hashes) + 1, np.int64)
    places, of = _windows(block)
    if len(places) and len(wanted):
        starts = places[_marked(ngram_hashes(block.hashes, WINDOW)[places], of, wanted, wanted_of)]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def _with_repeated_windows(documents: DataFrame) -> DataFrame:
    """doc_id, text and the array repeated: hashes of the document's windows that a smaller doc_id has too.

    Rows with one doc_id count as one document. A null doc_id has no order, so its windows are left out.
    """
    known = texts(documents)
    identified = known.where(F.col("doc_id").isNotNull())
    shards = shard_count(known.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    anchors = hashes_by_document(shared_hashes(identified, _anchor_entries, shards, later_only=False), "anchors")
    # Texts are always dealt by doc_id, once for both joins: a broadcast of hashes would grow with the corpus.
    dealt = identified.hint("merge")
    candidates = dealt.join(anchors, F.col("doc_id") == F.col("found_id")).select("doc_id", "text", "anchors")
    repeated = hashes_by_document(shared_hashes(candidates, _window_entries, shards, later_only=True), "repeated")
    columns = ["doc_id", "text", "repeated"]
    unordered = known.where(F.col("doc_id").isNull()).withColumn("repeated", F.lit(None).cast("array<long>"))
    return dealt.join(repeated, F.col("doc_id") == F.col("found_id"), "left").select(*columns).unionAll(unordered.select(*columns))


def kept_words(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and a digest of the words that stay, joined by spaces."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, removed, digests = [], [], []
            for block in word_blocks(batch["text"]):
                gone = _removed_words(block, batch["repeated"])
                # Keep each staying word and, but for a document's last word, the byte after it, made a space.
                after = np.ones(len(gone), np.int64)
                after[block.first[1:][np.diff(block.first) > 0] - 1] = 0
                edge = np.zeros(len(block.data) + 1, np.int8)
                edge[block.starts[~gone]] += 1
                edge[(block.ends + after)[~gone]] -= 1
                chosen, data = np.cumsum(edge[:-1], dtype=np.int8) > 0, block.data.copy()
                data[block.ends[after == 1]] = 32
                total, lost = np.diff(block.first), np.diff(np.append(0, np.cumsum(gone))[block.first])
                for i in range(len(total)):
                    digests.append(_digest_words(block, data, chosen, i) if total[i] > lost[i] else hashlib.sha256().hexdigest())
                words.append(total)
                removed.append(lost)
            columns = [batch["doc_id"], pa.array(np.concatenate(words or [np.zeros(0, int)])), pa.array(np.concatenate(removed or [np.zeros(0, int)])), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return _with_repeated_windows(documents).mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def _digest_words(block: WordBlock, data: np.ndarray, chosen: np.ndarray, i: int) -> str:
    first, last = block.starts[block.first[i]], block.ends[block.first[i + 1] - 1]
    kept = data[first:last][chosen[first:last]].tobytes()
    return hashlib.sha256(kept.removesuffix(b" ")).hexdigest()


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from text; the white space of what stays is unchanged.

    Rows that share a doc_id must share a text. A text that repeats as a whole becomes empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for block in word_blocks(batch["text"]):
                gone = _removed_words(block, batch["repeated"])
                for i in range(len(block.first) - 1):
                    a, b = block.first[i], block.first[i + 1]
                    lost = np.flatnonzero(gone[a:b]) + a
                    # From the start of each lost word to the start of the next word.
                    until = np.append(block.starts, block.ends[-1:])
                    stay = np.ones(block.ends[b - 1] - block.starts[a], bool)
                    for start, stop in _stretches(lost):
                        stay[block.starts[start] - block.starts[a] : (until[stop] if stop < b else block.ends[b - 1]) - block.starts[a]] = False
                    kept.append(block.data[block.starts[a] : block.ends[b - 1]][stay].tobytes().decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.string())], ["cut_id", "cut_text"])

    changed = _with_repeated_windows(documents).where(F.col("repeated").isNotNull()).dropDuplicates(["doc_id"]).mapInArrow(cut, "cut_id long, cut_text string")
    joined = documents.hint("merge").join(changed, documents["doc_id"] == changed["cut_id"], "left")
    text = F.when(F.col("cut_id").isNull(), documents["text"]).otherwise(F.col("cut_text"))
    return joined.select(*(text.alias("text") if c == "text" else documents[c] for c in documents.columns))


def _stretches(places: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and end (exclusive) of each stretch of consecutive places."""
    breaks = np.flatnonzero(np.diff(places) != 1) + 1
    for part in np.split(places, breaks) if len(places) else []:
        yield int(part[0]), int(part[-1]) + 1


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a corpus folder with the words that repeat an earlier one counted and removed."""
    return kept_words(read_documents(spark, folder))
