"""Near-duplicate groups: fast similarity sketches, banding, and exact verification on full shingle sets.

A sketch has one coordinate for each bin. In each round every shingle is hashed to a bin; a bin keeps the
smallest value of the first round that reached it, and late rounds aim at one bin each, so every
coordinate fills, after about one pass for ordinary texts. The share of equal coordinates estimates
similarity as sharply as separate hash functions would. Documents that agree on all coordinates of some
band become candidates.

Equal shingle sets are one class and compared once. Candidates that hang together form a family, whose
sets meet in blocks of bounded size and are compared there by a matrix product. All blocks of a large
family also hold the same few members, which ties them together. What is still apart from the family's
main group then visits other blocks, a bounded number of visitors at a time. It visits only those where a
member of another group has one of its rarest shingles: similar sets always share one, while pages that
only have a template in common share none. So all candidates that could change a group are checked on
full sets, no block grows with the family, and the visits grow with the links that are still possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.corpus import kept, read_documents, staged, texts
from tickline.llm.shared_hashes import shard_count, shared_hashes
from tickline.llm.word_hashes import mix, ngram_hashes, word_blocks

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: A pair at 0.8 similarity misses all 40 bands of 6 with a chance of 5 in a million.
BANDS, BAND_ROWS = 40, 6
BINS = BANDS * BAND_ROWS
BLOCK_MEMBERS = 256
SHARED_MEMBERS = 16

#: Links of a block's members; in large families every member has a row, with its rarest shingles.
LINKS = "a long, b long, rare array<long>, n_rarest int"


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of size consecutive words; a shorter text is one shingle, an empty one has none."""
    return np.unique(ngram_hashes(words, min(size, len(words)))) if len(words) else words


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Smallest round and hash that reached each bin. At least one shingle is needed."""
    filled = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    done, at_once = 0, max(1, 4 * bins // len(shingles))
    while filled.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, min(done + at_once, 2 * bins), dtype=np.uint64)
        values = mix(shingles[None] + (rounds[:, None] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        target = values % np.uint64(bins)
        late = rounds >= bins
        target[late] = (rounds[late] - np.uint64(bins))[:, None]
        # The round goes above the hash, so that earlier rounds win.
        np.minimum.at(filled, target.ravel(), (values >> np.uint64(10) | rounds[:, None] << np.uint64(54)).ravel())
        done += at_once
    return filled


def bands(coordinates: np.ndarray) -> np.ndarray:
    """One hash for each band of coordinates."""
    rows = coordinates.reshape(BANDS, BAND_ROWS)
    odd = np.arange(1, 2 * BAND_ROWS, 2, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mix((mix(rows) * odd).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))


def _sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, two words that identify the set, and the bands; null text has no shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept("sketches", dict)  # frees what other operators left in this worker
        for batch in batches:
            counts, one, two, banded = [], [], [], []
            for block in word_blocks(batch["text"], lower=True):
                for i in range(len(block.first) - 1):
                    shingles = shingle_set(block.hashes[block.first[i] : block.first[i + 1]], shingle_words)
                    counts.append(len(shingles))
                    one.append(int(shingles.sum().view(np.int64)) if len(shingles) else 0)
                    two.append(int(mix(shingles).sum().view(np.int64)) if len(shingles) else 0)
                    banded.append(bands(sketch(shingles)).tobytes() if len(shingles) else None)
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(banded, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_1", "set_2", "bands"])

    return texts(documents).mapInArrow(run, "doc_id long, n_shingles long, set_1 long, set_2 long, bands binary")


def _band_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.frombuffer(b"".join(batch["bands"].to_pylist()), np.uint64)
    return np.repeat(np.asarray(batch["doc_id"]), BANDS), hashes


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): one row (node, root) per node, root the smallest node.

    Every round hangs each node's neighbours on the smallest of them, alternately among the larger and
    the smaller ones, until nothing moves. Stars stay stars, so a node with very many neighbours is
    summed up before its edges are shuffled.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("at")).agg(F.least(F.min("b"), F.min("a")).alias("root"))
        large = both.where("b >= a").join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.unionAll(least.select(F.col("at").alias("a"), F.col("root").alias("b"))).where("a <> b").distinct()
        least = large.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("root"))
        small = large.join(least, F.col("a") == F.col("at")).select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        edges = staged(small.where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")), F.countDistinct("a")).first()
        if now == before and now[0] == now[2] or not now[0]:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _links(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places whose sets are similar enough, by the exact size of their intersection."""
    sizes = np.array([len(s) for s in sets])
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    # Shingles of one set alone can't be in an intersection.
    common = seen[column] > 1
    number = np.cumsum(seen > 1) - 1
    row, column, width = row[common], number[column[common]], int((seen > 1).sum())
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, width, 8192):
        a, b = np.searchsorted(column, (start, start + 8192))
        present = np.zeros((len(sets), min(8192, width - start)), np.float32)
        present[row[a:b], column[a:b] - start] = 1
        both += present @ present.T
    union = sizes[:, None] + sizes[None] - both
    return np.nonzero(np.triu(100 * both >= SIMILAR_PERCENT * union, 1))


def _rarest_first(sets: list[np.ndarray], shared: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For each set the shingles of which a similar set has one too, and how many of them are the rarest.

    In any common order, two similar sets share one of the first n / 9 + 1 shingles of the smaller and the
    first n / 5 + 1 of the larger (at 0.8). The order is by how many of the family's shared members have a
    shingle, which is the same in all its blocks and puts a template's shingles last.
    """
    common, holders = np.unique(np.concatenate([s for s, is_shared in zip(sets, shared) if is_shared]), return_counts=True)
    apart = 100 - SIMILAR_PERCENT
    for s in sets:
        at = np.minimum(np.searchsorted(common, s), len(common) - 1)
        order = np.argsort(np.where(common[at] == s, holders[at], 0), kind="stable")
        yield s[order[: len(s) * apart // 100 + 1]].view(np.int64), len(s) * apart // (100 + SIMILAR_PERCENT) + 1


def _block_linker(shingle_words: int):
    """A function from one block's texts to the links that join its members, a star for each group."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("member").sort_values("member")
        members, sets = rows["member"].to_numpy(), []
        for block in word_blocks(pa.array(rows["text"], pa.string()), lower=True):
            sets += [shingle_set(block.hashes[block.first[i] : block.first[i + 1]], shingle_words) for i in range(len(block.first) - 1)]
        root = np.arange(len(members))
        a, b = _links(sets)
        while True:
            low = np.minimum(root[a], root[b])
            moved = root.copy()
            np.minimum.at(moved, a, low)
            np.minimum.at(moved, b, low)
            moved = moved[moved]
            if (moved == root).all():
                break
            root = moved
        found = pd.DataFrame({"a": members, "b": members[root], "rare": None, "n_rarest": None})
        if not rows["shared"].any():
            return found[found["a"] != found["b"]]
        found["rare"], found["n_rarest"] = zip(*_rarest_first(sets, rows["shared"].to_numpy()))
        return found

    return link


def _family_links(members: DataFrame, shingle_words: int) -> DataFrame:
    """Verified links (a, b) within families, from rows (member, family, n_members, is_shared, text)."""
    link = _block_linker(shingle_words)
    blocks = F.ceil(F.col("n_members") / BLOCK_MEMBERS).cast("int")
    own = F.array(F.pmod(F.xxhash64("member"), blocks).cast("int"))
    shared = F.col("is_shared") & (blocks > 1)
    dealt = members.select("member", "text", "family", shared.alias("shared"), F.explode(F.when(shared, F.sequence(F.lit(0), blocks - 1)).otherwise(own)).alias("block"))
    compared = staged(dealt.groupBy("family", "block").applyInPandas(link, LINKS), "links")
    links = compared.where("a <> b").select("a", "b")

    large = members.where(blocks > 1)
    if large.limit(1).count() == 0:
        return links
    groups = connected(links)
    grouped = large.select("member", "family", own[0].alias("block")).join(groups, F.col("member") == F.col("node"), "left")
    grouped = staged(grouped.select("member", "family", "block", F.coalesce("root", "member").alias("root")), "grouped")
    visits = staged(_visits(grouped, compared.where("rare IS NOT NULL").select(F.col("a").alias("member"), "rare", "n_rarest")), "visits")
    parts = visits.groupBy("family", "block").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("parts"))
    # Salted, as the plain hash has already chosen the blocks.
    guests = visits.join(parts, ["family", "block"]).select("member", "family", "block", F.pmod(F.xxhash64("member", F.lit(1)), "parts").cast("int").alias("part"))
    hosts = grouped.join(parts, ["family", "block"]).select("member", "family", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    again = guests.unionAll(hosts).join(large.select("member", "text", F.lit(False).alias("shared")).hint("merge"), "member")
    return links.unionAll(again.groupBy("family", "block", "part").applyInPandas(link, LINKS).select("a", "b"))


def _visits(grouped: DataFrame, rare: DataFrame) -> DataFrame:
    """For each member apart from its family's main group, the other blocks that may hold a similar member
    of another group."""
    sizes = grouped.groupBy("family", "root").agg(F.count("*").alias("n"))
    main = sizes.groupBy("family").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    apart = grouped.join(main, "family").where("root <> main").drop("main")

    def shingles(of: DataFrame) -> DataFrame:
        placed = of.join(rare, "member").select(*of.columns, "n_rarest", F.posexplode("rare").alias("place", "hash"))
        return placed.withColumn("rarest", F.col("place") < F.col("n_rarest"))

    hosts = shingles(grouped).groupBy("family", "hash", "block").agg(F.max("rarest").alias("host_rarest"), F.min("root").alias("low"), F.max("root").alias("high"))
    guests = shingles(apart).select("family", "hash", "member", "root", "rarest", F.col("block").alias("home"))
    met = guests.join(hosts, ["family", "hash"]).where("block <> home AND (rarest OR host_rarest) AND (low <> root OR high <> root)")
    return met.select("member", "family", "block").distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents are linked if their sets of distinct shingles, A-Z read as a-z, are at least 0.8
    similar. Documents without words have no links. A null doc_id is left alone with a null component.
    """
    known = texts(documents)
    sketches = staged(_sketches(known, shingle_words), "sketches")
    same = ["set_1", "set_2", "n_shingles"]
    classes = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)).groupBy(*same).agg(F.min("doc_id").alias("member"), F.any_value("bands").alias("bands"))
    classes = staged(classes, "classes")

    shards = shard_count(classes.count() * BANDS * 40)
    found = staged(shared_hashes(classes.select(F.col("member").alias("doc_id"), "bands"), _band_entries, shards, later_only=False), "bands")
    stars = found.join(found.groupBy("hash").agg(F.min("doc_id").alias("first")), "hash").where("doc_id <> first")
    families = staged(connected(stars.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))), "families")
    sizes = families.groupBy("root").agg(F.count("*").alias("n_members"), F.sort_array(_smallest("node")).alias("firsts"))
    members = families.join(sizes, "root").select(F.col("node").alias("member"), F.col("root").alias("family"), "n_members", F.array_contains("firsts", F.col("node")).alias("is_shared"))
    # Texts are always dealt by doc_id: a broadcast of the members would grow with the corpus.
    with_text = members.join(known.hint("merge"), F.col("member") == F.col("doc_id")).select(*members.columns, "text")

    groups = connected(_family_links(staged(with_text, "members"), shingle_words))
    roots = classes.select(*same, "member").join(groups, F.col("member") == F.col("node"), "left").select(*same, F.coalesce("root", "member").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    return sketches.select("doc_id", *same).join(roots, same, "left").select("doc_id", "n_shingles", component)


def _smallest(column: str):
    """The family's members that all its blocks hold: one for each of a few hashed parts."""
    parts = [F.min(F.when(F.pmod(F.xxhash64(column), F.lit(SHARED_MEMBERS)) == i, F.col(column))) for i in range(SHARED_MEMBERS)]
    return F.array_compact(F.array(*parts))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents but for those with a smaller doc_id in their near-duplicate group; rows with a null
    doc_id stay, and rows that share one stay or go together."""
    groups = near_duplicate_groups(documents)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("dropped_id")).distinct()
    return documents.hint("merge").join(dropped, documents["doc_id"] == dropped["dropped_id"], "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a corpus folder, on shingles of four words; the document
    with the smallest doc_id of each group is kept."""
    groups = near_duplicate_groups(read_documents(spark, folder), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
