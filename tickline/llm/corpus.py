"""Reading a corpus folder, and the shared folder in which long jobs cut their lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: A word is a run of characters other than space and \t to \r.
WHITE_SPACE = r"[ \t-\r]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a corpus folder: doc_id and text, null text read as empty."""
    return texts(spark.read.parquet(f"{folder}/documents.parquet"))


def texts(documents: DataFrame) -> DataFrame:
    """Only the id and the text, null text as empty; other columns can't clash with results."""
    doc_id = F.col("doc_id")
    if documents.schema["doc_id"].dataType != LongType():
        # Only where needed: a renamed column would hide that two joins deal the same texts.
        doc_id = doc_id.cast("long").alias("doc_id")
    return documents.select(doc_id, F.coalesce("text", F.lit("")).alias("text"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df to a new folder under the cluster's shared spark.checkpoint.dir and read it back.

    What stands above then survives lost executors without being computed again.
    """
    spark = df.sparkSession
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_kept: dict = {}


def kept(owner: str, make):
    """What a worker keeps between the tasks of one operator, such as the ids of words it has met.

    Workers outlive their tasks and serve all operators, so asking for one owner's things drops any other's.
    """
    if owner not in _kept:
        _kept.clear()
        _kept[owner] = make()
    return _kept[owner]
