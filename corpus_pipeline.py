"""Turn a folder of raw documents into packed training sequences.

Each stage is a function of (spark, docs, folder) over what the stage before kept. Documents that the
classifier takes for junk go first, then near-duplicates, then passages that earlier documents have;
personal data is masked in what is left, and the texts are packed as token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.byte_pairs import word_vocabulary
from tickline.llm.corpus import staged
from tickline.llm.near_duplicates import without_near_duplicates
from tickline.llm.packing import pack, token_pieces
from tickline.llm.personal_data import mask_personal_data
from tickline.llm.quality_classifier import fit_quality, quality_score
from tickline.llm.repeated_passages import without_repeats


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted to the folder's labels, scores 0.5 or more."""
    network = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), network) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return _counted(without_repeats(docs))


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _counted(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 4096 tokens."""
    return pack(token_pieces(docs, word_vocabulary()))


def _counted(docs: DataFrame) -> DataFrame:
    """Keep n_chars true to a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each one's result written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
