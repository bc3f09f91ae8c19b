"""Loads of a partitioned table, and replacing some of them by one in a single step.

Every load writes folders of its own, ``<keys>/batch=<load>``. To merge or
correct loads, the new content is written as one more load, which no reader
sees yet; then one small file names the folders that it replaces. From that
moment readers take the new load instead of the old ones, so they see every
row once at any time, and a run that breaks off before has changed nothing.
Loads that arrive meanwhile aren't among the replaced ones and count as before.

Replaced folders stay on disk for readers that have already planned to read
them; ``replaced_folders`` lists what may be cleared away later.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGED = "merged-"
_LOG = "_replaced"
_LOG_SCHEMA = "folder string, load string"


def write_folders(rows: DataFrame, path: str, keys: list[str], sort: list[str], max_records_per_file: int) -> None:
    """Write ``rows`` to the folders that ``keys`` and ``batch`` name, replacing what those folders held."""
    (
        rows.sortWithinPartitions(*keys, "batch", *sort)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*keys, "batch")
        .parquet(path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system the path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def _log(spark: SparkSession, path: str) -> tuple[set[str], set[str]]:
    """The folders that were replaced, and the loads that replaced them."""
    if not exists(spark, f"{path}/{_LOG}"):
        return set(), set()
    rows = spark.read.schema(_LOG_SCHEMA).parquet(f"{path}/{_LOG}").collect()
    return {r["folder"] for r in rows}, {r["load"] for r in rows}


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders, relative to the table, whose rows other loads hold by now."""
    return sorted(_log(spark, path)[0] - {""})


def load_folders(spark: SparkSession, path: str, schema: str) -> list[str]:
    """Folders that readers take, relative to the table: ``<keys>/batch=<load>``."""
    # The log is read first: what is replaced after that is still on disk.
    replaced, merged = _log(spark, path)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    root = path.split(":", 1)[-1].strip("/")
    found = {os.path.dirname(unquote(f)).split(root + "/", 1)[1] for f in files}
    load = lambda folder: folder.rsplit("batch=", 1)[1]
    return sorted(f for f in found - replaced if not load(f).startswith(MERGED) or load(f) in merged)


def read_folders(spark: SparkSession, path: str, schema: str, folders: list[str]) -> DataFrame:
    """The rows of some of the table's folders."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{f}" for f in folders))


def read_loads(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's rows, each load's unless another has replaced it; a table without any rows can be read too."""
    if not _log(spark, path)[0]:
        return spark.read.schema(schema).parquet(path)
    return read_folders(spark, path, schema, load_folders(spark, path, schema))


def replace_loads(rows: DataFrame, path: str, folders: list[str], keys: list[str], sort: list[str], max_records_per_file: int = 5_000_000) -> None:
    """Let ``rows``, which may be read from the table, take the place of what ``folders`` hold."""
    spark, load = rows.sparkSession, f"{MERGED}{uuid.uuid4().hex}"
    if not _log(spark, path)[0]:
        # From its first entry on, readers take merged loads only when the log names them.
        _note(spark, path, [""], "")
    write_folders(rows.withColumn("batch", F.lit(load)).repartitionByRange(*keys, *sort), path, keys, sort, max_records_per_file)
    _note(spark, path, folders or [""], load)


def _note(spark: SparkSession, path: str, folders: list[str], load: str) -> None:
    """Add to the log that a load replaces folders, in a single file, so that all of it shows at once."""
    spark.createDataFrame([(f, load) for f in folders], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/{_LOG}")
