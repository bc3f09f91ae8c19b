"""Bounded samples of labelled documents to fit classifiers on, with a fixed third held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.corpus import texts


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept for evaluation only."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Text and label (0 or 1) of at most limit documents, chosen by a hash of doc_id and never held out.

    The chosen ids are few enough by construction to be broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "label").limit(limit)
    return texts(documents).join(F.broadcast(chosen), "doc_id").select("text", "label")
