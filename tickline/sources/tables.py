"""Parquet tables: landed topics, the archive, the feature table and the candle tables.

Writers lay data out for the readers that follow: the feature and candle
tables are partitioned by UTC date and sorted by symbol and time inside each
date, so a time-range read prunes whole partitions and the sorted files let
Parquet min/max statistics skip row groups on symbol.  Timestamps are written
as INT64 microseconds rather than INT96 so those statistics exist.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.timestamps import utc_date
from tickline.operators.candles import finish, merge_candles, partials_all_widths
from tickline.sources.loads import load_folders, read_folders, read_loads, replace_loads, write_folders
from tickline.schemas import ARCHIVE_PARTITIONS, CANDLE_COLUMNS, FEATURE_TABLE_COLUMNS, MEASURES

FEATURE_TABLE_SCHEMA = (
    "symbol string, exchange_ts timestamp, sequence_num long, "
    + ", ".join(f"{m} double" for m in MEASURES)
    + ", exchange_ts_ns long, date date, batch string"
)
CANDLE_TABLE_SCHEMA = (
    "symbol string, ts timestamp, open double, high double, low double, close double, volume double, "
    "open_key decimal(38,0), close_key decimal(38,0), width string, date date, batch string"
)
FEATURE_ORDER = ["symbol", "exchange_ts_ns", "sequence_num"]
CANDLE_FOLDERS, CANDLE_ORDER = ["width", "date"], ["symbol", "ts"]
ARCHIVE_SCHEMA = "ingest_time timestamp, payload string, exchange string, year int, month int, day int, hour int"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table ``<folder>/<name>.parquet``, in its own splits and order."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def use_utc(spark: SparkSession) -> None:
    """Session settings of the jobs: times shown in UTC and written with statistics, and JSON objects
    that repeat a key are read (the last value counts) instead of being taken for malformed."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job output (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_root(spark), "tickline", job, f"{stamp}-{uuid.uuid4().hex[:12]}")


def staged(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a run folder and read back, for a job that reads them several times."""
    path = run_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_load(rows: DataFrame, path: str, load: str, keys: list[str], sort: list[str], max_records_per_file: int = 5_000_000) -> None:
    """Add one load's rows to the table at ``path``, partitioned by ``keys`` and then by the load.

    Every load has folders of its own, so loads that share a date keep each
    other's rows; the same load run again replaces only what it wrote.  Each
    task sorts its own rows: there is no shuffle, and as rows arrive in time
    order a task touches few partitions.
    """
    write_folders(rows.withColumn("batch", F.lit(load)), path, keys, sort, max_records_per_file)


def write_feature_table(rows: DataFrame, path: str, load: str = "full") -> None:
    """Add a load's feature rows, partitioned by date, each file sorted by symbol and exchange time."""
    write_load(rows.select(*FEATURE_TABLE_COLUMNS), path, load, ["date"], FEATURE_ORDER)


def _utc(time: dt.datetime) -> dt.datetime:
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def read_feature_table(
    spark: SparkSession,
    path: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    symbols: list[str] | None = None,
) -> DataFrame:
    """Feature-table rows with ``start <= exchange_ts < end`` (UTC) and ``symbol`` in ``symbols``.

    The date bounds are added explicitly: a filter on the timestamp alone
    would not prune the date partitions.
    """
    df = read_loads(spark, path, FEATURE_TABLE_SCHEMA)
    if start is not None:
        start = _utc(start)
        df = df.where((F.col("date") >= F.lit(start.astimezone(dt.timezone.utc).date())) & (F.col("exchange_ts") >= F.lit(start)))
    if end is not None:
        end = _utc(end)
        last_day = (end - dt.timedelta(microseconds=1)).astimezone(dt.timezone.utc).date()
        df = df.where((F.col("date") <= F.lit(last_day)) & (F.col("exchange_ts") < F.lit(end)))
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    return df.select(*FEATURE_TABLE_COLUMNS)


def write_candle_tables(partials: DataFrame, root: str, load: str = "full") -> None:
    """Add a load's candles to the tables ``width=1s`` to ``width=15m`` under ``root``, in one pass.

    ``partials`` has one row per width, symbol and bucket with the order keys
    of open and close, so that candles of several loads can be merged when
    they are read.  Each table is partitioned by date and sorted by symbol and ts.
    """
    dated = partials.select("width", *CANDLE_COLUMNS, "open_key", "close_key", utc_date(F.col("ts")).alias("date"))
    order = CANDLE_FOLDERS + CANDLE_ORDER
    write_load(dated.repartitionByRange(*order), root, load, CANDLE_FOLDERS, CANDLE_ORDER)


def read_candle_tables(spark: SparkSession, root: str, widths: list[str] | None = None) -> DataFrame:
    """The candle tables under ``root``: one row per width, symbol and bucket over all loads, with ``date``."""
    df = read_loads(spark, root, CANDLE_TABLE_SCHEMA)
    if widths is not None:
        df = df.where(F.col("width").isin(widths))
    by = ["width", "date"]
    return finish(merge_candles(df, by=by), by=by).select("width", *CANDLE_COLUMNS, "date")


def compact_candles(spark: SparkSession, root: str, before: dt.date) -> None:
    """Merge all loads of each candle table's dates earlier than ``before`` into one load per date.

    Readers get the same candles from fewer files. Rows that arrive later for
    a merged date still count; the next compaction takes their loads in.
    """
    loads = defaultdict(list)
    for folder in load_folders(spark, root, CANDLE_TABLE_SCHEMA):
        date = folder.split("date=")[1][:10]
        if date < before.isoformat():
            loads[folder.rsplit("/", 1)[0]].append(folder)
    folders = [f for many in loads.values() if len(many) > 1 for f in many]
    if not folders:
        return
    merged = merge_candles(read_folders(spark, root, CANDLE_TABLE_SCHEMA, folders), by=CANDLE_FOLDERS)
    replace_loads(merged, root, folders, CANDLE_FOLDERS, CANDLE_ORDER)


def _replace_features(spark: SparkSession, features: str, candles: str, corrected: Callable[[DataFrame], DataFrame], first: dt.date = dt.date.min, last: dt.date = dt.date.max) -> None:
    """Give the feature table's dates from ``first`` to ``last`` the rows that ``corrected`` makes of
    them, and rebuild the candles of these dates."""

    def covered(path: str, schema: str) -> list[str]:
        return [f for f in load_folders(spark, path, schema) if first.isoformat() <= f.split("date=")[1][:10] <= last.isoformat()]

    folders = covered(features, FEATURE_TABLE_SCHEMA)
    rows = read_folders(spark, features, FEATURE_TABLE_SCHEMA, folders).select(*FEATURE_TABLE_COLUMNS)
    replace_loads(corrected(rows), features, folders, ["date"], FEATURE_ORDER)
    rows = read_folders(spark, features, FEATURE_TABLE_SCHEMA, covered(features, FEATURE_TABLE_SCHEMA))
    # No bucket spans two dates.
    partials = partials_all_widths(rows).withColumn("date", utc_date(F.col("ts")))
    replace_loads(partials, candles, covered(candles, CANDLE_TABLE_SCHEMA), CANDLE_FOLDERS, CANDLE_ORDER)


def remove_redelivered(spark: SparkSession, features: str, candles: str) -> None:
    """Keep one of the feature-table rows that are equal in every column, and rebuild the candle tables from the rest.

    Topics deliver at least once, so copies may lie in different loads. Stop
    loads of either table while this runs: the rebuilt candles are those of
    the rows that the feature table had.
    """
    _replace_features(spark, features, candles, lambda rows: rows.distinct())


def replace_period(rows: DataFrame, features: str, candles: str, start: dt.datetime, end: dt.datetime) -> None:
    """Let ``rows`` take the place of the feature-table rows with ``start <= exchange_ts < end`` (UTC),
    and correct the candle tables.

    Of ``rows``, those outside the period are left out. Doing it again changes
    nothing. Stop loads of either table while this runs.
    """
    start, end = _utc(start), _utc(end)
    inside = (F.col("exchange_ts") >= F.lit(start)) & (F.col("exchange_ts") < F.lit(end))
    new = rows.where(inside).select(*FEATURE_TABLE_COLUMNS)
    last = (end - dt.timedelta(microseconds=1)).astimezone(dt.timezone.utc).date()
    _replace_features(rows.sparkSession, features, candles, lambda old: old.where(~inside).unionByName(new), start.astimezone(dt.timezone.utc).date(), last)


def write_archive(records: DataFrame, path: str, load: str = "full", max_records_per_file: int = 500) -> None:
    """Add a load's archive records under exchange/year/month/day/hour directories.

    ``records`` already carries the directory keys.  No file holds more than
    ``max_records_per_file`` rows (the collector's flush size).
    """
    write_load(records, path, load, ARCHIVE_PARTITIONS, ["ingest_time"], max_records_per_file)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive with its directory keys as INT columns."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select("ingest_time", "exchange", "payload", *ARCHIVE_PARTITIONS[1:])


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Write a reject report (overwrite of the run's own folder)."""
    rejects.write.mode("overwrite").parquet(path)
