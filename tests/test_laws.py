"""Laws and round trips for the jobs without a row-level model, over whole tables."""

from __future__ import annotations

import json
import math
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import model as M
from tickline.operators import candles as C
from tickline.operators import features as FT
from tickline.plans import jobs as J

FEATURES = ["symbol", "exchange_ts", "sequence_num", "price", "bid", "ask", "bid_qty", "ask_qty", "mid", "spread", "spread_bps", "imbalance"]


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_frames AS SELECT * FROM read_parquet('{folder}/raw_frames.parquet')")
    return con.execute(sql).fetchall()


def test_archive_records_matches_sql(spark, folder):
    want = Counter((r[0].timestamp(), r[1], r[2]) for r in _duck(folder, J.ARCHIVE_RECORDS_SQL))
    got = Counter((r.ingest_time.timestamp(), r.exchange, r.payload) for r in J.archive_records(spark, folder).collect())
    assert got == want


def test_raw_archive_matches_sql(spark, folder):
    want = Counter((r[0].timestamp(), *r[1:]) for r in _duck(folder, J.RAW_ARCHIVE_SQL))
    got = Counter((r.ingest_time.timestamp(), r.exchange, r.payload, r.year, r.month, r.day, r.hour) for r in J.raw_archive(spark, folder).collect())
    assert got == want


def test_encode_decode_round_trip(spark, folder):
    encoded = J.encode_features_json(spark, folder)
    for r in encoded.limit(200).collect():
        assert list(json.loads(r.value)) == FEATURES
    back = FT.decode_feature_messages(encoded)
    want = J.quote_features(spark, folder).withColumn("sequence_num", F.when(F.col("sequence_num") >= 0, F.col("sequence_num")))
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in want.select(*FEATURES).collect())


def test_status_hourly_sums_to_frames(spark, folder):
    hourly = J.frame_status_hourly(spark, folder)
    total = spark.read.parquet(f"{folder}/raw_frames.parquet").count()
    assert hourly.agg(F.sum("frames")).first()[0] == total
    by_status = Counter()
    for r in hourly.collect():
        by_status[r.status] += r.frames
    assert by_status == Counter(r.status for r in J.frame_status(spark, folder).collect())


def test_frame_rejects(spark, folder):
    status = {r.msg_id: r.status for r in J.frame_status(spark, folder).collect()}
    rejects = {r.msg_id: r.reason for r in J.frame_rejects(spark, folder).collect()}
    assert rejects == {k: v for k, v in status.items() if v in ("invalid_json", "invalid_ticker")}


def test_select_products_against_model(spark, folder):
    products = {r.product_id for r in J.subscribed_products(spark, folder).collect()}
    want = set()
    for r in pq.read_table(f"{folder}/raw_frames.parquet").to_pylist():
        o = M.loads(r["value"])
        if isinstance(o, dict) and isinstance(o.get("events"), list):
            for e in o["events"]:
                if isinstance(e, dict) and isinstance(e.get("tickers"), list):
                    if any(isinstance(t, dict) and isinstance(t.get("product_id"), str) and t["product_id"] in products for t in e["tickers"]):
                        want.add(r["msg_id"])
    assert {r.msg_id for r in J.select_products(spark, folder).collect()} == want


def _candle_map(df):
    return {(r.width, r.symbol, r.ts): (r.open, r.high, r.low, r.close, r.volume) for r in df.collect()}


def _close(a, b):
    return all((x is None and y is None) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-9) for x, y in zip(a, b))


def test_merge_and_roll_up_equal_one_shot(spark, folder):
    one_shot = C.candles_all_widths(J._loaded(spark, folder))
    want = {k: v for k, v in _candle_map(one_shot).items()}
    merged = _candle_map(J.merge_candles(spark, folder))
    assert merged.keys() == want.keys()
    for k in want:
        assert merged[k][1:3] == want[k][1:3] and math.isclose(merged[k][4], want[k][4], rel_tol=1e-12, abs_tol=1e-9)
    rolled = _candle_map(J.candles_from_1s(spark, folder))
    for k, v in rolled.items():
        assert _close(v, want[k]), k
    assert {k for k in want if k[0] != "1s"} == set(rolled)


def test_volume_is_equal_at_every_width(spark, folder):
    c = J.candles_keep_nulls(spark, folder).groupBy("width", "symbol").agg(F.sum("volume").alias("v")).collect()
    per = {}
    for r in c:
        per.setdefault(r.symbol, []).append(r.v)
    assert all(len(v) == 4 and max(v) - min(v) <= 1e-9 * max(1.0, abs(max(v))) for v in per.values())


def test_subscribed_candles_are_a_subset(spark, folder):
    products = {r.product_id for r in J.subscribed_products(spark, folder).collect()}
    sub = {(r.symbol, r.ts): tuple(r)[2:] for r in J.subscribed_candles_1m(spark, folder).collect()}
    full = {(r.symbol, r.ts): tuple(r)[2:] for r in J.raw_to_candles_1m(spark, folder).collect()}
    assert sub == {k: v for k, v in full.items() if k[0] in products}


def test_live_ticks_against_model(spark, folder):
    rows = pq.read_table(f"{folder}/enriched_ticks.parquet").to_pylist()
    want = {}
    for r in rows:
        try:
            text = bytes(r["value"]).decode("utf-8")
        except UnicodeDecodeError:
            continue
        o = M.loads(text)
        ok = (
            isinstance(o, dict)
            and isinstance(o.get("product_id"), str)
            and all(M.dec(o.get(d, M.MISSING)) is not None for d in M.DECIMALS)
            and all(isinstance(o.get(k), str) for k in ("spread", "mid", "imbalance"))
        )
        if ok:
            want[r["msg_id"]] = (o["product_id"], o["spread"], o["mid"], o["imbalance"])
    valid = {r.msg_id for r in J.validate_enriched(spark, folder).collect() if r.valid}
    assert valid == set(want)
    got = {r.msg_id: (r.symbol, r.spread, r.mid, r.imbalance) for r in J.live_ticks(spark, folder).collect()}
    assert got == want


def test_enrich_tickers_against_model(spark, folder):
    want = Counter()
    for r in pq.read_table(f"{folder}/raw_frames.parquet").to_pylist():
        o = M.loads(r["value"])
        if not isinstance(o, dict) or not isinstance(o.get("events"), list):
            continue
        for e in o["events"]:
            if not isinstance(e, dict) or not isinstance(e.get("tickers"), list):
                continue
            for t in e["tickers"]:
                if isinstance(t, dict) and M.valid_ticker(t):
                    bid, ask = M.dec(t["best_bid"]), M.dec(t["best_ask"])
                    want[(r["msg_id"], t["product_id"], float(ask - bid), float((bid + ask) / 2))] += 1
    got = Counter((r.msg_id, r.product_id, float(r.spread), float(r.mid)) for r in J.enrich_tickers(spark, folder).collect())
    assert got == want
