"""Byte-balanced sharding by Karmarkar-Karp differencing.

A differencing node holds the byte sums of as many partial shards as are wanted. The two nodes with the
largest spread are combined again and again, the one's largest sums with the other's smallest, until one
node is left. Documents with equal texts are one indivisible group; only a group larger than a fair
shard, of which there can't be more than there are shards, is first split evenly into a part for each.

The groups above a 64th of a fair shard, at most 64 for each shard, are differenced first. All others are
dealt to tasks of a few thousand, and each task differences its own together with a ballast node: its
share of the loads that the large groups left. So every task evens out its part of what they have upset,
and the shards come out level without a task that sees all groups.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.corpus import read_documents, staged, texts

SHARDS = 16
GROUPS_PER_TASK = 4096
LARGE_PER_SHARD = 64
DOCUMENTS_PER_SLOT_RANGE = 16_384


def difference(nodes: list[list[int]]) -> tuple[list[list[int]], list[int]]:
    """Combine nodes of equally many partial sums into one; returns for each node the shard that each of
    its sums went to, and the shards' sums."""
    width = len(nodes[0])
    follows = [-1] * (len(nodes) * width)
    heap = []
    for i, sums in enumerate(nodes):
        # Each partial shard: its sum, and the first and last of the chain of sums that make it up.
        parts = sorted(((s, i * width + j, i * width + j) if s else (0, -1, -1) for j, s in enumerate(sums)), reverse=True)
        heap.append((parts[-1][0] - parts[0][0], i, parts))
    heapify(heap)
    while len(heap) > 1:
        _, i, large = heappop(heap)
        _, _, small = heappop(heap)
        parts = []
        for (s, first, last), (t, head, tail) in zip(large, reversed(small)):
            if first < 0:
                first, last = head, tail
            elif head >= 0:
                follows[last], last = head, tail
            parts.append((s + t, first, last))
        parts.sort(reverse=True)
        heappush(heap, (parts[-1][0] - parts[0][0], i, parts))
    parts, chosen = heap[0][2], [[-1] * width for _ in nodes]
    for shard, (_, at, _) in enumerate(parts):
        while at >= 0:
            chosen[at // width][at % width] = shard
            at = follows[at]
    return chosen, [p[0] for p in parts]


def _task_differencer(loads: list[int], total: int):
    """A function that gives each of a task's groups a shard, evening out the task's share of the loads."""

    def assign(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = [int(x) for x in rows["bytes"]]
        # Equal sums keep their order, so each task starts the ballast at another shard.
        order = [(i + key[0]) % len(loads) for i in range(len(loads))]
        ballast = [loads[i] * sum(sizes) // total + 1 for i in order]
        chosen, _ = difference([ballast, *([x] + [0] * (len(loads) - 1) for x in sizes)])
        shard_of = dict(zip(chosen[0], order))
        return pd.DataFrame({"node": rows["node"], "shard": [shard_of[c[0]] for c in chosen[1:]]})

    return assign


def shard_by_bytes(documents: DataFrame, shards: int = SHARDS, per_task: int = GROUPS_PER_TASK) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and its slot there, gapless from 0.

    A document's size is its UTF-8 bytes plus one; null text counts as empty. Repeated rows are placed
    as often as they occur.
    """
    text = F.col("text")
    items = texts(documents).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same"))
    items = staged(items, "sizes")
    group = ["same", "text_crc32", "size"]
    fair = max(1, (items.agg(F.sum("size")).first()[0] or 0) // shards)
    crowd = F.lit(None).cast("int")
    for i, row in enumerate(items.groupBy(*group).agg(F.sum("size").alias("bytes")).where(F.col("bytes") > fair).collect()):
        of_group = (F.col("same") == row["same"]) & (F.col("text_crc32") == row["text_crc32"]) & (F.col("size") == row["size"])
        crowd = F.when(of_group, i).otherwise(crowd)
    items = items.withColumn("crowd", crowd)
    crowded = _numbered(items.where("crowd IS NOT NULL"), "crowd").withColumn("part", F.col("slot") % shards).drop("slot")
    items = items.where("crowd IS NULL").withColumn("part", F.lit(0).cast("long")).unionByName(crowded)
    items = staged(items.select("doc_id", "size", "text_crc32", F.xxhash64(*group, "part").alias("node")), "nodes")
    groups = staged(items.groupBy("node").agg(F.sum("size").alias("bytes")), "groups")

    is_large = F.col("bytes") > fair // LARGE_PER_SHARD
    large = [(r["node"], r["bytes"]) for r in groups.where(is_large).collect()]
    found, loads = difference([[1] * shards, *([size] + [0] * (shards - 1) for _, size in large)])
    spark = documents.sparkSession
    placed = spark.createDataFrame([(node, c[0]) for (node, _), c in zip(large, found[1:])], "node long, shard int")
    rest = groups.where(~is_large)
    count, total = rest.agg(F.count("*"), F.sum("bytes")).first()
    dealt = rest.withColumn("task", F.pmod(F.xxhash64("node", F.lit("task")), F.lit(max(1, -(-count // per_task)))))
    chosen = placed.unionAll(dealt.groupBy("task").applyInPandas(_task_differencer(loads, total or 1), "node long, shard int"))
    return _numbered(items.join(chosen, "node").select("doc_id", "size", "text_crc32", "shard"), "shard")


def _numbered(rows: DataFrame, key: str) -> DataFrame:
    """Add slot: each key's documents numbered from 0 without gathering them, within hashed ranges and then range by range."""
    columns, rows = rows.columns, staged(rows, "placed")
    ranges = max(1, rows.count() // DOCUMENTS_PER_SLOT_RANGE)
    rows = rows.withColumn("range", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(ranges)))
    before = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, "range").agg(F.count("*").alias("n")).select(key, "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(key, "range").orderBy("doc_id"))
    return rows.withColumn("place", place).join(starts, [key, "range"]).select(*columns, (F.col("start") + F.col("place") - 1).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a corpus folder in 16 shards of nearly equal bytes."""
    placed = shard_by_bytes(read_documents(spark, folder))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
