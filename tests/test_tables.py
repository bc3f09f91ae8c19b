"""Table layout, idempotent rewrites, partition pruning and plan shape."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickline.operators import candles as C
from tickline.operators import frames as FR
from tickline.plans import jobs as J
from tickline.sources import loads
from tickline.sources import tables as TB


def _fresh(spark, name):
    return TB.run_folder(spark, f"test-{name}")


def test_feature_table_rewrite_is_idempotent_and_sorted(spark, sf001):
    rows = J.load_features(spark, sf001)
    path = _fresh(spark, "features")
    TB.write_feature_table(rows, path)
    TB.write_feature_table(rows, path)
    back = TB.read_feature_table(spark, path)
    assert back.count() == rows.count()
    assert sorted(os.listdir(path))[0].startswith("_") or all(p.startswith("date=") or p.startswith("_") for p in os.listdir(path))
    files = glob.glob(os.path.join(path, "date=*", "batch=*", "*.parquet"))
    assert files
    for f in files:
        t = pq.read_table(f, columns=["symbol", "exchange_ts_ns"]).to_pylist()
        keys = [(r["symbol"], r["exchange_ts_ns"]) for r in t]
        assert keys == sorted(keys)


def test_feature_table_read_prunes_dates(spark, sf001):
    path = _fresh(spark, "features")
    TB.write_feature_table(J.load_features(spark, sf001), path)
    df = TB.read_feature_table(spark, path, dt.datetime(2025, 11, 4), dt.datetime(2025, 11, 5), ["AVRO-USD", "BLIX-USD"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2025-11-04" in plan
    rows = df.collect()
    assert rows and all(r.symbol in ("AVRO-USD", "BLIX-USD") and r.date == dt.date(2025, 11, 4) for r in rows)
    full = J.load_features(spark, sf001).where(
        (F.col("exchange_ts") >= F.lit(dt.datetime(2025, 11, 4))) & (F.col("exchange_ts") < F.lit(dt.datetime(2025, 11, 5))) & F.col("symbol").isin("AVRO-USD", "BLIX-USD")
    )
    assert len(rows) == full.count()


def test_archive_layout(spark, sf001):
    path = _fresh(spark, "archive")
    raw = TB.read_table(spark, sf001, "raw_frames")
    records = FR.with_archive_keys(FR.archive_records(raw, "nimbus", ingest_time=F.col("broker_ts")))
    TB.write_archive(records, path)
    TB.write_archive(records, path)
    back = TB.read_archive(spark, path)
    assert back.count() == raw.where(F.col("value") != "").count()
    files = glob.glob(os.path.join(path, "exchange=nimbus", "year=*", "month=*", "day=*", "hour=*", "batch=*", "*.parquet"))
    assert files and max(pq.ParquetFile(f).metadata.num_rows for f in files) <= 500
    wrong = back.where(F.hour("ingest_time") != F.col("hour")).count() + back.where(F.dayofmonth("ingest_time") != F.col("day")).count()
    assert wrong == 0


def test_relayout_moves_collector_time_to_utc(spark, sf001):
    want = Counter()
    for r in pq.read_table(os.path.join(sf001, "legacy_archive.parquet")).to_pylist():
        utc = r["ingest_time"] + dt.timedelta(hours=5)
        want[utc, r["exchange"], r["payload"], utc.year, utc.month, utc.day, utc.hour] += 1
    assert Counter(map(tuple, J.archive_relayout(spark, sf001).collect())) == want


def test_candle_tables_one_row_per_bucket(spark, sf001):
    root = _fresh(spark, "candles")
    candles = C.partials_all_widths(J._loaded(spark, sf001))
    TB.write_candle_tables(candles, root)
    TB.write_candle_tables(candles, root)
    back = TB.read_candle_tables(spark, root)
    assert back.count() == candles.count()
    assert back.groupBy("width", "symbol", "ts").count().where("count > 1").count() == 0


def test_feature_path_is_one_narrow_stage(spark, sf001):
    df = J.quote_features(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One typed decode per frame; the VARIANT parse only appears in the fallback branch.
    assert plan.count("from_json") == 1


def test_candles_use_hash_aggregate(spark, sf001):
    plan = J.candles_1m(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_loads_that_share_a_date_keep_each_other(spark, sf001):
    rows = J.load_features(spark, sf001)
    first, second = rows.where("sequence_num % 2 = 0"), rows.where("sequence_num % 2 = 1")
    path, root = _fresh(spark, "loads"), _fresh(spark, "load-candles")
    for load, part in (("a", first), ("b", second), ("a", first)):
        TB.write_feature_table(part, path, load)
        TB.write_candle_tables(C.partials_all_widths(part), root, load)
    back = TB.read_feature_table(spark, path)
    assert back.count() == rows.count() and back.exceptAll(rows).count() == 0
    want = {(r.width, r.symbol, r.ts): (r.open, r.high, r.low, r.close, round(r.volume, 6)) for r in C.candles_all_widths(rows).collect()}
    got = {(r.width, r.symbol, r.ts): (r.open, r.high, r.low, r.close, round(r.volume, 6)) for r in TB.read_candle_tables(spark, root).collect()}
    ties = sum(want[k] != got[k] for k in want)
    # Rows that tie on time and sequence number may give either price.
    assert want.keys() == got.keys() and ties <= len(want) // 100


def test_redelivered_rows_are_removed_from_features_and_candles(spark, sf001):
    rows = J.load_features(spark, sf001)
    path, root = _fresh(spark, "redelivered"), _fresh(spark, "redelivered-candles")
    # Load b delivers only what load a has already; load c adds rows and repeats some.
    for load, part in (("a", rows.where("sequence_num % 3 > 0")), ("b", rows.where("sequence_num % 3 = 1")), ("c", rows.where("sequence_num % 3 < 2"))):
        TB.write_feature_table(part, path, load)
        TB.write_candle_tables(C.partials_all_widths(part), root, f"candles-{load}")
    want = rows.where("sequence_num is not null").distinct()
    volumes = lambda candles: {(r.width, r.symbol, r.ts): r.volume for r in candles.collect()}
    for _ in range(2):
        TB.remove_redelivered(spark, path, root)
        back = TB.read_feature_table(spark, path)
        assert back.count() == want.count() < rows.count()
        assert back.exceptAll(want).count() == 0
        assert volumes(TB.read_candle_tables(spark, root)) == pytest.approx(volumes(C.candles_all_widths(want)))


def test_empty_tables_can_be_read(spark, sf001):
    none = J.load_features(spark, sf001).where("false")
    path, root = _fresh(spark, "empty"), _fresh(spark, "empty-candles")
    TB.write_feature_table(none, path)
    TB.write_candle_tables(C.partials_all_widths(none), root)
    assert TB.read_feature_table(spark, path).count() == 0 == TB.read_candle_tables(spark, root).count()
    TB.remove_redelivered(spark, path, root)
    assert TB.read_feature_table(spark, path).count() == 0 == TB.read_candle_tables(spark, root).count()


def test_times_do_not_depend_on_the_session_zone(spark, sf001):
    def read():
        rows = J._archive_features(spark, sf001).select("exchange_ts_ns", F.unix_micros("exchange_ts"), F.col("date").cast("string"))
        keys = FR.with_archive_keys(spark.read.parquet(os.path.join(sf001, "raw_frames.parquet")).select(F.col("broker_ts").alias("ingest_time"))).select("year", "month", "day", "hour")
        return sorted(map(tuple, rows.collect())), sorted(map(tuple, keys.collect()))

    want, keep = read(), J.TB.use_utc
    try:
        J.TB.use_utc = lambda session: None
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert read() == want
    finally:
        J.TB.use_utc = keep
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _candles(spark, root):
    return {(r.width, r.symbol, r.ts): (r.high, r.low, round(r.volume, 6)) for r in TB.read_candle_tables(spark, root).collect()}


@pytest.fixture
def loaded(spark, tiny):
    """A feature table and its candle tables, filled in four loads of messages in turn."""
    features, candles = _fresh(spark, "features"), _fresh(spark, "candles")
    rows = J.load_features(spark, tiny).withColumn("part", F.pmod(F.xxhash64("symbol", "exchange_ts_ns"), F.lit(4)))
    for part in range(4):
        TB.write_feature_table(rows.where(F.col("part") == part), features, load=str(part))
        TB.write_candle_tables(C.partials_all_widths(rows.where(F.col("part") == part)), candles, load=str(part))
    return features, candles


def test_compaction_keeps_every_candle_in_one_load(spark, tiny, loaded, monkeypatch):
    _, root = loaded
    want, before = _candles(spark, root), dt.date(2025, 11, 5)
    written = loads.write_folders

    def broken_off(*args):
        written(*args)
        raise RuntimeError("broken off before the merged load takes over")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(loads, "write_folders", broken_off)
        TB.compact_candles(spark, root, before)
    assert _candles(spark, root) == want
    for _ in range(2):
        TB.compact_candles(spark, root, before)
        assert _candles(spark, root) == want
    folders = Counter(f.rsplit("/", 1)[0] for f in TB.load_folders(spark, root, TB.CANDLE_TABLE_SCHEMA))
    assert all((n == 1) == (f[-10:] < "2025-11-05") for f, n in folders.items()) and max(folders.values()) == 4
    # A late load for a merged date counts, and the next compaction takes it in.
    late = J.load_features(spark, tiny).where(F.col("date") == F.lit(dt.date(2025, 11, 3)))
    TB.write_candle_tables(C.partials_all_widths(late), root, load="late")
    doubled = _candles(spark, root)
    assert doubled.keys() == want.keys() and sum(v[2] for v in doubled.values()) > sum(v[2] for v in want.values())
    TB.compact_candles(spark, root, before)
    assert _candles(spark, root) == doubled


def test_replaced_period(spark, tiny, loaded):
    features, candles = loaded
    start, end = dt.datetime(2025, 11, 4, 6, 7, 30), dt.datetime(2025, 11, 4, 18)
    inside = (F.col("exchange_ts") >= F.lit(start)) & (F.col("exchange_ts") < F.lit(end))
    columns = J.load_features(spark, tiny).columns
    bag = lambda df: Counter(map(tuple, df.select(columns).collect()))
    new = J.archive_backfill_features(spark, tiny)
    want = J.load_features(spark, tiny).where(~inside).unionByName(new.where(inside))
    for _ in range(2):
        TB.replace_period(new, features, candles, start, end)
        assert bag(TB.read_feature_table(spark, features)) == bag(want)
        assert _candles(spark, candles) == {(r.width, r.symbol, r.ts): (r.high, r.low, round(r.volume, 6)) for r in C.candles_all_widths(want).collect()}
