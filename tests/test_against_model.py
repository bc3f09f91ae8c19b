"""The Spark jobs against the row-at-a-time model in ``model.py``, over whole tables."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import model as M
from tickline.plans import jobs as J

FOLDERS = ["sf001", "odd"]


def _rows(path):
    return pq.read_table(path).to_pylist()


def _num(x):
    if x is None:
        return None
    if isinstance(x, float):
        return float(f"{x:.12g}")
    return x


def _norm(row, cols):
    return tuple(_num(float(row[c])) if row[c] is not None and hasattr(row[c], "as_tuple") else _num(row[c]) for c in cols)


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_flatten_tickers(spark, folder):
    cols = ["msg_id", "exchange_ts", "sequence_num", "product_id", *M.DECIMALS]
    got = Counter(tuple(r[c] for c in cols) for r in J.flatten_tickers(spark, folder).collect())
    want = Counter()
    for r in _rows(f"{folder}/raw_frames.parquet"):
        for t in M.flatten(r["msg_id"], r["value"]):
            want[tuple(t[c] for c in cols)] += 1
    assert got == want


def test_first_ticker(spark, folder):
    cols = ["product_id", *M.DECIMALS]
    got = {r["msg_id"]: tuple(r[c] for c in cols) for r in J.first_ticker(spark, folder).collect()}
    want = {}
    for r in _rows(f"{folder}/raw_frames.parquet"):
        t = M.first_ticker_obj(r["value"])
        if t is not None:
            want[r["msg_id"]] = (M.json_text(t.get("product_id")), *[M.dec(t.get(d, M.MISSING)) for d in M.DECIMALS])
    assert got == want


def test_validate_tickers(spark, folder):
    got = {r["msg_id"]: (r["valid"], dict(r["extras"] or {})) for r in J.validate_tickers(spark, folder).collect()}
    want = {}
    for r in _rows(f"{folder}/raw_frames.parquet"):
        t = M.first_ticker_obj(r["value"])
        if t is not None:
            extras = {k: M.json_text(v) for k, v in t.items() if k not in ["product_id", *M.DECIMALS]}
            want[r["msg_id"]] = (M.valid_ticker(t), extras)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}


def test_frame_status(spark, folder):
    got = {r["msg_id"]: r["status"] for r in J.frame_status(spark, folder).collect()}
    want = {r["msg_id"]: M.status(r["value"]) for r in _rows(f"{folder}/raw_frames.parquet")}
    assert got == want


def test_route_frames(spark, folder):
    got = {r["msg_id"]: (r["key"], r["value"]) for r in J.route_frames(spark, folder).collect()}
    want = {}
    for r in _rows(f"{folder}/raw_frames.parquet"):
        if M.status(r["value"]) == "ok":
            want[r["msg_id"]] = (M.first_ticker_obj(r["value"])["product_id"], r["value"])
    assert got == want


@pytest.mark.parametrize("keep_nulls", [False, True])
def test_quote_features(spark, folder, keep_nulls):
    cols = ["symbol", "exchange_ts", "sequence_num", "price", "bid", "ask", "bid_qty", "ask_qty", "mid", "spread", "spread_bps", "imbalance"]
    job = J.quote_features_keep_nulls if keep_nulls else J.quote_features
    got = Counter(_norm(r, cols) for r in job(spark, folder).collect())
    want = Counter()
    for r in _rows(f"{folder}/raw_frames.parquet"):
        for t in M.flatten(r["msg_id"], r["value"]):
            f = M.features(t, keep_nulls)
            if f is not None:
                want[_norm(f, cols)] += 1
    assert got == want


def _loaded_model(folder, keep_nulls=False):
    out = []
    for r in _rows(f"{folder}/feature_messages.parquet"):
        d = M.decode(r["value"])
        if d is not None:
            loaded = M.load(d, keep_nulls)
            if loaded is not None:
                out.append(loaded)
    return out


@pytest.mark.parametrize("keep_nulls", [False, True])
def test_load_features(spark, folder, keep_nulls):
    cols = ["symbol", "sequence_num", "price", "bid", "ask", "bid_qty", "ask_qty", "mid", "spread", "spread_bps", "imbalance", "exchange_ts_ns"]
    job = J.load_features_keep_nulls if keep_nulls else J.load_features
    got = Counter(_norm(r, cols) for r in job(spark, folder).collect())
    want = Counter(_norm(r, cols) for r in _loaded_model(folder, keep_nulls))
    assert got == want


def test_feature_load_rejects_partition_the_topic(spark, folder):
    rejects = J.feature_load_rejects(spark, folder)
    loaded = J.load_features(spark, folder).count()
    total = spark.read.parquet(f"{folder}/feature_messages.parquet").count()
    assert rejects.count() + loaded == total
    want = Counter()
    for r in _rows(f"{folder}/feature_messages.parquet"):
        d = M.decode(r["value"])
        if d is None:
            want["invalid_json"] += 1
        elif M.time_rule(d["exchange_ts"]) is None:
            want["bad_timestamp"] += 1
    assert Counter(r["reason"] for r in rejects.collect()) == want


def _micros(ts):
    return int(ts.timestamp()) * 10**6 + ts.microsecond


def _check_candles(got, rows, seconds):
    """Candles of one width against those of the model over the same rows."""
    got, want = {(r["symbol"], _micros(r["ts"])): r for r in got}, M.candles(rows, seconds)
    assert got.keys() == want.keys()
    for bucket, r in got.items():
        _, hi, lo, _, vol, opens, closes = want[bucket]
        assert r["high"] == hi and r["low"] == lo
        assert r["open"] in opens and r["close"] in closes
        assert math.isclose(r["volume"], vol, rel_tol=1e-12, abs_tol=1e-12)


WIDTHS = {"1s": 1, "1m": 60, "5m": 300, "15m": 900}


@pytest.mark.parametrize("width", WIDTHS)
def test_candles(spark, folder, width):
    job = {"1s": J.candles_1s, "1m": J.candles_1m, "5m": J.candles_5m, "15m": J.candles_15m}[width]
    _check_candles(job(spark, folder).collect(), _loaded_model(folder), WIDTHS[width])


def _loaded_frames(path, column):
    """Feature-table rows of every usable ticker in a file of raw frames."""
    features = (M.features(t) for r in _rows(path) for t in M.flatten(None, r[column]))
    loaded = (M.load(f) for f in features if f is not None)
    return [r for r in loaded if r is not None]


TABLE_VALUES = ["symbol", "sequence_num", "price", "bid", "ask", "bid_qty", "ask_qty", "mid", "spread", "spread_bps", "imbalance", "exchange_ts_ns"]


def test_raw_frames_to_feature_table_and_candles(spark, folder):
    want = _loaded_frames(f"{folder}/raw_frames.parquet", "value")
    table = J.raw_to_feature_table(spark, folder).collect()
    assert Counter(_norm(r, TABLE_VALUES) for r in table) == Counter(_norm(r, TABLE_VALUES) for r in want)
    _check_candles(J.raw_to_candles_1m(spark, folder).collect(), want, 60)


def test_archive_backfill(spark, folder):
    want = _loaded_frames(f"{folder}/legacy_archive.parquet", "payload")
    rows = J.archive_backfill_features(spark, folder).collect()
    assert Counter(_norm(r, TABLE_VALUES) for r in rows) == Counter(_norm(r, TABLE_VALUES) for r in want)
    candles = J.archive_backfill_candles(spark, folder).collect()
    for width, seconds in WIDTHS.items():
        _check_candles([r for r in candles if r["width"] == width], want, seconds)


def test_partial_candles_carry_the_keys_of_their_first_and_last_rows(spark, folder):
    keys = {}
    for r in _rows(f"{folder}/feature_messages.parquet"):
        decoded = M.decode(r["value"])
        row = decoded and M.load(decoded)
        if row:
            hour = r["broker_ts"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
            for width, seconds in WIDTHS.items():
                start = row["exchange_ts_ns"] // (seconds * 10**9) * seconds * 10**6
                keys.setdefault((hour, width, row["symbol"], start), []).append(row["exchange_ts_ns"] * 10**19 + row["sequence_num"])
    got = J.partial_candles(spark, folder).collect()
    assert {(r.batch, r.width, r.symbol, _micros(r.ts)): (int(r.open_key), int(r.close_key)) for r in got} == {k: (min(v), max(v)) for k, v in keys.items()}


def test_candles_keep_nulls(spark, folder):
    got = {(r["width"], r["symbol"], r["ts"]): r for r in J.candles_keep_nulls(spark, folder).collect()}
    rows = _loaded_model(folder, keep_nulls=True)
    for width, seconds in [("1s", 1), ("1m", 60), ("5m", 300), ("15m", 900)]:
        want = M.candles(rows, seconds, keep_nulls=True)
        mine = {k[1:]: v for k, v in got.items() if k[0] == width}
        assert len(mine) == len(want)
        for (sym, ts), r in mine.items():
            micros = int(ts.timestamp()) * 10**6 + ts.microsecond
            _, hi, lo, _, vol, opens, closes = want[(sym, micros)]
            assert (r["high"], r["low"]) == (hi, lo)
            if opens:
                assert r["open"] in opens and r["close"] in closes
            else:
                assert r["open"] is None and r["close"] is None
            assert math.isclose(r["volume"], vol, rel_tol=1e-12, abs_tol=1e-12)
