"""Hand-worked cases for every branch of the gate, the feature math, candles and live ticks.

All frames and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickline.operators import candles as C
from tickline.operators import features as FT
from tickline.operators import frames as FR
from tickline.operators import live as LV
from tickline.sources import tables as TB

ORDER = ["price", "bid", "ask", "bid_qty", "ask_qty", "mid", "spread", "spread_bps", "imbalance"]


def frames_df(spark, values):
    rows = [(i, dt.datetime(2025, 11, 3, 0, 0, i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id bigint, broker_ts timestamp, value string")


def ticker(pid, price, bid, ask, bq, aq, **extra):
    t = {"product_id": pid, "price": price, "best_bid": bid, "best_ask": ask, "best_bid_quantity": bq, "best_ask_quantity": aq}
    t.update(extra)
    return {k: v for k, v in t.items() if v is not Ellipsis}


def frame(*tickers, ts="2024-01-01T00:00:00.123456789Z", seq=1):
    return json.dumps({"timestamp": ts, "sequence_num": seq, "events": [{"tickers": list(tickers)}]})


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)


FEATURE_CASES = [
    ("ordinary", ticker("A", "100", "99", "101", "3", "1"), [100, 99, 101, 3, 1, 100, 2, 200, 0.5]),
    ("unquoted numbers", ticker("A", 100, 99, 101, 3, 1), [100, 99, 101, 3, 1, 100, 2, 200, 0.5]),
    ("one-cent spread", ticker("A", "67000.01", "67000.01", "67000.02", "0.5", "1.5"),
     [67000.01, 67000.01, 67000.02, 0.5, 1.5, 67000.015, 0.01, 0.0014925369792827658, -0.5]),
    ("locked and balanced", ticker("A", "100", "100", "100", "2", "2"), [100, 100, 100, 2, 2, 100, 0, None, None]),
    ("crossed", ticker("A", "100", "101", "99", "1", "3"), [100, 101, 99, 1, 3, 100, -2, -200, -0.5]),
    ("one side empty", ticker("A", "100", "99", "101", "0", "4"), [100, 99, 101, None, 4, 100, 2, 200, -1]),
    ("all zero", ticker("A", "0", "0", "0", "0", "0"), [None, 0, 0, None, None, 0, 0, None, None]),
    ("junk price, no ask size", ticker("A", "abc", "99", "101", "3", None), [None, 99, 101, 3, None, 100, 2, 200, None]),
    ("no bid", ticker("A", "100", None, "101", "3", "1"), None),
    ("empty symbol", ticker("", "100", "99", "101", "3", "1"), None),
]


@pytest.mark.parametrize("name,t,want", FEATURE_CASES, ids=[c[0] for c in FEATURE_CASES])
def test_feature_cases(spark, name, t, want):
    rows = FT.frames_to_features(frames_df(spark, [frame(t)])).collect()
    if want is None:
        assert rows == []
        return
    assert len(rows) == 1
    got = [rows[0][c] for c in ORDER]
    assert all(close(g, None if w is None else float(w)) for g, w in zip(got, want)), got


def test_keep_nulls_keeps_real_zeros(spark):
    t = ticker("A", "100", "100", "100", "2", "2")
    r = FT.frames_to_features(frames_df(spark, [frame(t)]), keep_nulls=True).collect()[0]
    assert (r.mid, r.spread, r.spread_bps, r.imbalance) == (100.0, 0.0, 0.0, 0.0)


GOOD = ticker("A", "100", "99", "101", "3", "1")
BAD = ticker("A", "100", None, "101", "3", "1")
FRAME_CASES = [
    ({"events": [{"tickers": [GOOD, GOOD]}, {"tickers": [GOOD]}]}, "ok", 3),
    ({"events": [{"tickers": [GOOD, BAD]}]}, "ok", 1),
    ({"events": [{"tickers": [BAD, GOOD]}]}, "invalid_ticker", 1),
    ({"events": [{"tickers": []}, {"tickers": [GOOD]}]}, "no_ticker", 1),
    ({"events": [{}]}, "no_ticker", 0),
    ({}, "no_ticker", 0),
    ({"events": []}, "invalid_ticker", 0),
    ({"events": None}, "invalid_ticker", 0),
    ({"events": [{"tickers": [GOOD, None]}]}, "ok", 1),
    ({"events": [{"tickers": [GOOD, 5, "x", {}]}]}, "ok", 1),
    ([], "invalid_ticker", 0),
    ("{bad", "invalid_json", 0),
    ("", "invalid_json", 0),
    ("   ", "invalid_json", 0),
    ("{'events': []}", "invalid_json", 0),
    ('{"events":[{"tickers":[' + json.dumps(GOOD) + ']}]} {"trailing":1}', "ok", 1),
    ({"events": [{"tickers": [ticker(5, "1", "1", "1", "1", "1")]}]}, "invalid_ticker", 1),
    ({"events": [{"tickers": [ticker("A", "NaN", "1", "1", "1", "1")]}]}, "invalid_ticker", 1),
    ({"events": [{"tickers": [ticker("A", "1_000", "1", "1", "1", "1")]}]}, "invalid_ticker", 1),
    ({"events": [{"tickers": [ticker("A", "1e18", "1", "1", "1", "1")]}]}, "invalid_ticker", 1),
    ({"events": "x"}, "invalid_ticker", 0),
    ({"events": [7]}, "invalid_ticker", 0),
    ({"events": [{"tickers": "abc"}]}, "invalid_ticker", 0),
]


def _text(v):
    return v if isinstance(v, str) else json.dumps(v)


def test_frame_cases(spark):
    values = [_text(v) for v, _, _ in FRAME_CASES]
    df = frames_df(spark, values)
    status = {r.msg_id: r.status for r in FR.frame_status(df).collect()}
    counts = {}
    for r in FT.frames_to_features(df, keep=["msg_id"]).collect():
        counts[r.msg_id] = counts.get(r.msg_id, 0) + 1
    for i, (_, want_status, want_rows) in enumerate(FRAME_CASES):
        assert status[i] == want_status, (i, values[i])
        assert counts.get(i, 0) == want_rows, (i, values[i])
    routed = {r.msg_id: r.key for r in FR.route_frames(df).collect()}
    assert set(routed) == {i for i, c in enumerate(FRAME_CASES) if c[1] == "ok"}
    rejects = {r.msg_id: r.reason for r in FR.frame_rejects(df).collect()}
    assert rejects == {i: c[1] for i, c in enumerate(FRAME_CASES) if c[1] in ("invalid_json", "invalid_ticker")}


def test_decimal_rule(spark):
    cases = {
        " 12.5 ": Decimal("12.5"), "1.5e-7": Decimal("0.00000015"), "+5": Decimal(5), ".5": Decimal("0.5"),
        "0.0000000000000000005": Decimal("1E-18"), "999999999999999999.99": Decimal("999999999999999999.99"),
        "1e18": None, "NaN": None, "Infinity": None, "1,234.5": None, "1_000": None, "": None, "abc": None,
    }
    t = [ticker("A", v, "1", "1", "1", "1") for v in cases]
    df = frames_df(spark, [frame(x) for x in t])
    got = {r.msg_id: r.price for r in FR.first_ticker(df).collect()}
    for i, want in enumerate(cases.values()):
        assert got[i] == want, (list(cases)[i], got[i])


def test_validate_tickers_extras(spark):
    t = ticker("A", "1", "1", "1", "1", "1", type="ticker", note=None, meta={"x": [1, 2]}, n=1.5, flag=True)
    r = FR.validate_tickers(frames_df(spark, [frame(t)])).collect()[0]
    assert r.valid is True
    assert dict(r.extras) == {"type": "ticker", "note": None, "meta": '{"x":[1,2]}', "n": "1.5", "flag": "true"}


def test_select_products(spark):
    df = frames_df(spark, [frame(GOOD), frame(ticker("B", "1", "1", "1", "1", "1")), frame(ticker("a", "1", "1", "1", "1", "1")), "{bad"])
    one = df.sparkSession.createDataFrame([("A",)], "product_id string")
    assert sorted(r.msg_id for r in FR.select_products(df, one).collect()) == [0]
    subs = df.sparkSession.createDataFrame([("A",), ("B",)], "product_id string")
    assert sorted(r.msg_id for r in FR.select_products(df, subs).collect()) == [0, 1]


# (sequence_num, time, price, bid_qty, ask_qty)
CANDLE_TICKS = [
    (1, "2024-01-01T00:00:00.000000002Z", 11, 1, 1),
    (2, "2024-01-01T00:00:00.000000001Z", 10, 1, 2),
    (3, "2024-01-01T00:00:00.999999999Z", 12, 1, 3),
    (4, "2024-01-01T00:00:01Z", 9, 2, 3),
    (5, "2024-01-01T00:01:00Z", 13, 3, 3),
    (6, "2024-01-01T00:05:00Z", 8, 3, 4),
    (7, "2024-01-01T00:05:00Z", 14, 4, 4),
    (8, "2024-01-01T00:15:00Z", None, 1, None),
    (9, "2024-01-01T00:15:00.5Z", 7, 1, 1),
]
WANT_CANDLES = {
    ("1s", "00:00:00"): (10, 12, 10, 12, 9), ("1s", "00:00:01"): (9, 9, 9, 9, 5),
    ("1m", "00:00:00"): (10, 12, 9, 9, 14), ("5m", "00:00:00"): (10, 13, 9, 13, 20),
    ("15m", "00:00:00"): (10, 14, 8, 14, 35), ("1s", "00:01:00"): (13, 13, 13, 13, 6),
    ("1m", "00:01:00"): (13, 13, 13, 13, 6), ("1s", "00:05:00"): (8, 14, 8, 14, 15),
    ("1m", "00:05:00"): (8, 14, 8, 14, 15), ("5m", "00:05:00"): (8, 14, 8, 14, 15),
    ("1s", "00:15:00"): (0, 7, 0, 7, 3), ("1m", "00:15:00"): (0, 7, 0, 7, 3),
    ("5m", "00:15:00"): (0, 7, 0, 7, 3), ("15m", "00:15:00"): (0, 7, 0, 7, 3),
}


def _messages(spark, ticks):
    msgs = []
    for seq, ts, price, bq, aq in ticks:
        msgs.append((json.dumps({"symbol": "A", "exchange_ts": ts, "sequence_num": seq, "price": price, "bid": 1, "ask": 1,
                                 "bid_qty": bq, "ask_qty": aq, "mid": 1, "spread": 0, "spread_bps": None, "imbalance": None}),
                     dt.datetime(2024, 1, 1, 1, 0, seq)))
    return spark.createDataFrame(msgs, "value string, broker_ts timestamp")


def _by_key(rows):
    return {(r.width, r.ts.strftime("%H:%M:%S")): (r.open, r.high, r.low, r.close, r.volume) for r in rows}


def test_candle_cases(spark):
    rows = FT.load_features(FT.decode_feature_messages(_messages(spark, CANDLE_TICKS)))
    got = _by_key(C.candles_all_widths(rows).collect())
    assert got == {k: tuple(float(x) for x in v) for k, v in WANT_CANDLES.items()}


def test_candles_keep_nulls_skip_missing_price(spark):
    rows = FT.load_features(FT.decode_feature_messages(_messages(spark, CANDLE_TICKS)), keep_nulls=True)
    got = _by_key(C.candles_all_widths(rows, keep_nulls=True).collect())
    assert got[("15m", "00:15:00")] == (7.0, 7.0, 7.0, 7.0, 3.0)


@pytest.mark.parametrize("split", [1, 3, 8])
def test_partials_merge_to_one_shot(spark, split):
    """Any split into batches, merged, equals one aggregation (late row 2 arrives last)."""
    ticks = CANDLE_TICKS[:1] + CANDLE_TICKS[2:] + CANDLE_TICKS[1:2]
    msgs = _messages(spark, ticks).withColumn("batch", (F.monotonically_increasing_id() % split))
    rows = FT.load_features(FT.decode_feature_messages(msgs, keep=["batch"]), keep=["batch"])
    partials = C.partials_all_widths(rows, by=["batch"])
    merged = C.finish(C.merge_candles(partials, by=["width"]), by=["width"])
    assert _by_key(merged.collect()) == {k: tuple(float(x) for x in v) for k, v in WANT_CANDLES.items()}


def test_time_rule(spark):
    rows = [("2024-01-01T00:00:00.123456789Z",), ("2024-01-01 00:00:00",), ("2024-01-01",), ("12:00:00",), ("2025-02-30T00:00:00Z",),
            ("2024-01-01T00:00:00.1234567891Z",), ("2025-11-04 10:18:35.696011697+00:00",), ("garbage",), (None,)]
    from tickline.functions.timestamps import parse_exchange_time

    df = spark.createDataFrame(rows, "s string")
    ts, ns = parse_exchange_time(F.col("s"))
    got = [r.ns for r in df.select(ns.alias("ns")).collect()]
    assert got == [1704067200123456789, 1704067200000000000, None, None, None, None, None, None, None]


ENRICHED = {"product_id": "A", "price": "100.50", "best_bid": "99", "best_ask": "101", "best_bid_quantity": "3",
            "best_ask_quantity": "1", "spread": "2", "mid": "100", "imbalance": "0.5", "note": "x"}


def test_live_tick_cases(spark):
    variants = [
        ENRICHED,
        {**ENRICHED, "mid": "abc"},
        {**ENRICHED, "mid": 100},
        {k: v for k, v in ENRICHED.items() if k != "spread"},
        {**ENRICHED, "product_id": 5},
    ]
    raw = [json.dumps(v).encode() for v in variants]
    # A bare number literal with a trailing zero, which must be relayed as written.
    raw.insert(4, json.dumps(ENRICHED).replace('"100.50"', "1.50").encode())
    raw += [frame(GOOD).encode(), b"\xff\xfe{bad"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "msg_id bigint, value binary")
    valid = {r.msg_id: r.valid for r in LV.validate_enriched(df).collect()}
    assert valid == {0: True, 1: True, 2: False, 3: False, 4: True, 5: False, 6: False, 7: False}
    ticks = {r.msg_id: r for r in LV.live_ticks(df).collect()}
    assert ticks[0].symbol == "A" and ticks[0].price == "100.50" and ticks[0].mid == "100"
    assert ticks[4].price == "1.50"
    assert "note" not in ticks[0].asDict()


def test_enrich_then_relay(spark):
    df = frames_df(spark, [frame(ticker("A", "100.50", "99", "101", "3", "1")), frame(ticker("A", "1", "1", "1", "2", "2"))])
    enriched = {r.msg_id: r for r in LV.enrich_tickers(df).collect()}
    assert float(enriched[0].spread) == 2 and float(enriched[0].mid) == 100 and float(enriched[0].imbalance) == 0.5
    assert enriched[0].price == "100.50"
    live = {r.msg_id: r for r in LV.frames_to_live_ticks(df).collect()}
    assert set(live) == {0, 1}
    assert float(live[1].imbalance) == 0


def test_decimal_texts_are_told_by_shape_or_by_value(spark):
    """The short check of a decimal agrees with typing it, at the limits of the type too."""
    from tickline.functions.json_values import decimal_from_text, is_decimal_text

    texts = ["1", "-0.5", "1.", ".5", "+1", "1e3", "1e18", "9" * 18, "9" * 19, "0" * 19 + "1", "0." + "9" * 18, "0." + "9" * 19, f"{'9' * 18}.{'9' * 19}"]
    texts += ["", " ", " 2 ", "2\n", "1_000", "1,5", "NaN", "Infinity", "-", "--1", "\u0661", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_decimal_text(F.col("t")).alias("short"), decimal_from_text(F.col("t")).isNotNull().alias("typed")).collect()
    assert [r.short for r in rows] == [r.typed for r in rows]
    assert {r.t for r in rows if r.short} >= {"1", "-0.5", "9" * 18}


def test_live_ticks_parse_decimals_in_strings_once(spark):
    """Made-up messages: whether a decimal stands in a string or bare, repeated or padded, it stays as it was written."""
    TB.use_utc(spark)
    message = '{"product_id": "A", %s, "best_bid": "1", "best_ask": "2", "best_bid_quantity": "0", "best_ask_quantity": "-0.10", "spread": "1", "mid": "1.5", "imbalance": "0"}'
    prices = {
        '"price": " 100.50 "': "100.50",
        '"price": 100.50': "100.50",
        '"price": 1, "price": "2.0"': "2.0",
        '"price": "2.0", "price": 1.10': "1.10",
        '"price": "1e3"': "1e3",
        '"price": "+.5"': "+.5",
        '"price": "1,000"': None,
        '"price": "1234567890123456789"': None,
        '"price": ""': None,
        '"price": null': None,
        '"price": true': None,
        '"size": "1"': None,
    }
    values = [message % p for p in prices] * 2 + [None, "", "{"]
    ticks = LV.live_ticks(spark.createDataFrame(list(enumerate(values)), "msg_id long, value string"))
    got = {r.msg_id: r.price for r in ticks.collect()}
    assert got == {i: p for i, p in enumerate([*prices.values()] * 2) if p is not None}
    assert re.search(r"THEN _e#\d+ ELSE try_variant_get", ticks._jdf.queryExecution().optimizedPlan().toString())
