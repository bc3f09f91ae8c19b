"""Time series and summaries against plain Python over whole tables."""

from __future__ import annotations

import bisect
import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal, getcontext

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickline.operators.forecast import forecast_moves
from tickline.operators.reports import schema_changes
from tickline.plans import jobs as J


getcontext().prec = 60


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_live_ticks_meet_the_last_quote_before_them(spark, folder):
    quotes = defaultdict(set)
    for r in J.load_features(spark, folder).where("mid > 0").collect():
        quotes[r.symbol].add((r.exchange_ts_ns, r.sequence_num, r.mid))
    quotes = {s: sorted(q) for s, q in quotes.items()}
    arrived = {r.msg_id: r.ns for r in spark.read.parquet(f"{folder}/enriched_ticks.parquet").select("msg_id", (F.unix_micros("broker_ts") * 1000).alias("ns")).collect()}
    want = Counter()
    for r in J.live_ticks(spark, folder).collect():
        known = quotes.get(r.symbol, [])
        i = bisect.bisect(known, (arrived[r.msg_id], float("inf")))
        want[r.msg_id, r.symbol, float(r.price), *((known[i - 1][0], known[i - 1][2]) if i else (None, None))] += 1
    got = J.live_tick_check(spark, folder).collect()
    assert Counter((r.msg_id, r.symbol, r.price, r.quote_ts_ns, r.mid) for r in got) == want
    assert any(r.mid for r in got)
    assert all(r.deviation_bps == pytest.approx((r.price / r.mid - 1) * 10000) if r.mid else r.deviation_bps is None for r in got)


def _median(values: list[Decimal]) -> Decimal:
    values = sorted(values)
    return (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2


def test_candles_without_gaps(spark, folder):
    by_symbol = defaultdict(dict)
    for r in J.candles_keep_nulls(spark, folder).where("width = '1m'").collect():
        by_symbol[r.symbol][r.ts] = r
    want = {}
    for symbol, candles in by_symbol.items():
        at, last = min(candles), None
        while at <= max(candles):
            r = candles.get(at)
            if r and r.close is not None:
                want[symbol, at], last = (r.high, r.low, r.volume, False), r.close
            else:
                want[symbol, at] = (last, last, r.volume if r else 0.0, last is not None)
            at += dt.timedelta(minutes=1)
    got = J.gap_filled_candles(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r.symbol, r.ts): r.volume for r in got} == pytest.approx({k: v[2] for k, v in want.items()})
    wrong = [r for r in got if (r.high, r.low, r.filled) != (*want[r.symbol, r.ts][:2], want[r.symbol, r.ts][3])]
    # Quotes that tie on time and sequence number may give either close.
    assert sum(r.filled for r in wrong) == len(wrong) <= len(want) // 100
    assert all(r.open == r.close for r in got if r.filled)


def test_return_correlations(spark, tiny):
    minute, quotes = 60 * 10**9, defaultdict(list)
    for r in J.load_features(spark, tiny).where("mid > 0").collect():
        quotes[r.symbol].append((r.exchange_ts_ns, r.sequence_num, r.mid))
    gains = {}
    for symbol, rows in quotes.items():
        closes = {ns // minute: mid for ns, _, mid in sorted(rows)}
        last, own = closes[min(closes)], {}
        for m in range(min(closes) + 1, max(closes) + 1):
            own[m], last = closes.get(m, last) / last - 1, closes.get(m, last)
        gains[symbol] = own
    want = {}
    for a in gains:
        for b in gains:
            both = gains[a].keys() & gains[b].keys()
            if a.encode() < b.encode() and both:
                x, y = (np.array([gains[s][m] for m in sorted(both)]) for s in (a, b))
                want[a, b] = len(both), np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else None
    got = {(r.symbol_a, r.symbol_b): (r.minutes, r.correlation) for r in J.return_correlations(spark, tiny).collect()}
    assert got.keys() == want.keys() and len(want) > 10
    assert all(got[k][0] == n and got[k][1] == (c if c is None else pytest.approx(c, abs=1e-9)) for k, (n, c) in want.items())


def test_spread_quantiles_over_daily_loads(spark, folder):
    spreads = defaultdict(list)
    for r in J.load_features(spark, folder).where("mid <> 0").collect():
        spreads[r.symbol, r.date].append(r.spread_bps)
    got = {(r.symbol, r.date): r for r in J.spread_quantiles(spark, folder).collect()}
    assert got.keys() == spreads.keys()
    for key, values in spreads.items():
        r = got[key]
        assert r.quotes == len(values) and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in values) <= (q + 0.01) * len(values) and sum(x <= v for x in values) >= (q - 0.01) * len(values)


def test_schema_changes_by_day(spark):
    day = lambda d: dt.datetime(2025, 11, d, 12)
    # Made-up frames: a changed type, a new key, a repeated key, and texts that are no JSON objects.
    frames = [
        (day(4), '{"a": 1, "b": [{"c": null}, {"c": "x"}, 2]}'), (day(3), '{"a": 2.5}'), (day(5), '{"a": "1", "a.b": {}} rest'), (day(5), '{"a": "x", "a": true}'),
        (day(3), "[1]"), (day(3), "{bad"), (day(3), ""), (day(3), None), (day(3), '{"z": NaN}'),
    ]
    got = {(r.path, r.type): (r.first_date.day, r.change, r.frames) for r in schema_changes(spark.createDataFrame(frames, "broker_ts timestamp, value string")).collect()}
    assert got == {
        ("a", "number"): (3, "new_key", 2), ("a", "string"): (5, "new_type", 1), ("a", "boolean"): (5, "new_type", 1), ("a.b", "object"): (5, "new_key", 1),
        ("b", "array"): (4, "new_key", 1), ("b[]", "object"): (4, "new_key", 1), ("b[]", "number"): (4, "new_key", 1),
        ("b[].c", "null"): (4, "new_key", 1), ("b[].c", "string"): (4, "new_key", 1),
    }


def test_schema_changes_cover_all_frames(spark, folder):
    got = {(r.path, r.type): r.frames for r in J.feed_schema_changes(spark, folder).collect()}
    frames = spark.read.parquet(f"{folder}/raw_frames.parquet").selectExpr("schema_of_variant(try_parse_json(value)) LIKE 'OBJECT%' AS object", "value")
    assert 0 < got["events[].tickers[].price", "string"] <= got["events", "array"] <= frames.where("object").count()
    plain = [json.loads(r.value) for r in frames.where("object AND value LIKE '{%}'").collect() if r.value.count("}{") == 0 and r.value.endswith("]}")]
    assert got["events", "array"] >= sum(isinstance(p.get("events"), list) for p in plain)


def test_forecast_beats_a_constant(spark):
    """Made-up quotes whose rises follow the imbalance, and whose products differ."""
    draw = np.random.default_rng(4)
    rows = []
    for i in range(6000):
        symbol, imbalance = int(draw.integers(3)), float(draw.uniform(-1, 1))
        up = draw.random() < 1 / (1 + np.exp(-(2 * imbalance + symbol - 2)))
        rows.append((f"P{symbol}", i, i, imbalance, 1.0 if up else 0.0))
    outcomes = spark.createDataFrame(rows, "symbol string, at long, sequence_num long, imbalance double, outcome double")
    got = forecast_moves(outcomes, 4000, 10).collect()
    loss = lambda p, up: -np.mean(np.log(np.where(up, p, 1 - p)))
    up = np.array([r.went_up for r in got])
    share = np.mean([o > 0 for _, at, _, _, o in rows if at + 10 < 4000])
    assert len(got) == 2000 and loss(np.array([r.p_up for r in got]), up) < loss(share, up) - 0.05
    assert forecast_moves(outcomes.where("at >= 4000"), 4000, 10).where("p_up = 0.5").count() == 2000
