"""Row-at-a-time model of the jobs' semantics, written with the standard library only.

The tests run it over small tables and compare it with the Spark jobs: an
independent, brute-force statement of what each job must return.
"""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

DEC_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INT_RE = re.compile(r"[+-]?[0-9]+")
TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?")
DECIMALS = ["price", "best_bid", "best_ask", "best_bid_quantity", "best_ask_quantity"]
MISSING = object()


def _no_constants(name):
    raise ValueError(name)


def loads(text):
    """Strict JSON (no NaN), text after the first complete value ignored; MISSING when not JSON."""
    if text is None:
        return MISSING
    s = text.lstrip(" \t\r\n")
    try:
        obj, _ = json.JSONDecoder(parse_constant=_no_constants).raw_decode(s)
    except (ValueError, RecursionError):
        return MISSING
    return obj


def json_text(x):
    if x is None or x is MISSING:
        return None
    if isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def dec(x):
    if x is None or x is MISSING or isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        f = float(x)
        if not math.isfinite(f):
            return None
        d = Decimal(repr(f))
    elif isinstance(x, str):
        s = x.strip(" \t\r\n\f\v")
        if not DEC_RE.fullmatch(s):
            return None
        d = Decimal(s)
    else:
        return None
    with localcontext() as ctx:
        ctx.prec = 200
        try:
            q = d.quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
        if abs(q) >= Decimal(10) ** 18:
            return None
    return q


def bigint(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x if -(2**63) <= x < 2**63 else None
    if isinstance(x, str) and INT_RE.fullmatch(x.strip(" \t\r\n\f\v")):
        v = int(x.strip(" \t\r\n\f\v"))
        return v if -(2**63) <= v < 2**63 else None
    return None


def flatten(msg_id, value):
    o = loads(value)
    if not isinstance(o, dict):
        return []
    ts = json_text(o.get("timestamp"))
    seq = bigint(o.get("sequence_num"))
    events = o.get("events")
    if not isinstance(events, list):
        return []
    out = []
    for e in events:
        if not isinstance(e, dict) or not isinstance(e.get("tickers"), list):
            continue
        for t in e["tickers"]:
            if not isinstance(t, dict):
                continue
            out.append(
                {"msg_id": msg_id, "exchange_ts": ts, "sequence_num": seq, "product_id": json_text(t.get("product_id")),
                 **{d: dec(t.get(d, MISSING)) for d in DECIMALS}}
            )
    return out


def first_ticker_obj(value):
    o = loads(value)
    if not isinstance(o, dict):
        return None
    ev = o.get("events")
    if not isinstance(ev, list) or not ev or not isinstance(ev[0], dict):
        return None
    tk = ev[0].get("tickers")
    if not isinstance(tk, list) or not tk or not isinstance(tk[0], dict):
        return None
    return tk[0]


def valid_ticker(t):
    return isinstance(t.get("product_id"), str) and all(dec(t.get(d, MISSING)) is not None for d in DECIMALS)


def status(value):
    o = loads(value)
    if o is MISSING:
        return "invalid_json"
    if not isinstance(o, dict):
        return "invalid_ticker"
    if "events" not in o:
        return "no_ticker"
    ev = o["events"]
    if not isinstance(ev, list) or not ev or not isinstance(ev[0], dict):
        return "invalid_ticker"
    tk = ev[0].get("tickers")
    if not tk:
        return "no_ticker"
    if not isinstance(tk, list) or not isinstance(tk[0], dict):
        return "invalid_ticker"
    return "ok" if valid_ticker(tk[0]) else "invalid_ticker"


def features(row, keep_nulls=False):
    """Feature row of one flattened ticker, or None when it is not usable."""
    pid, bid, ask = row["product_id"], row["best_bid"], row["best_ask"]
    if pid is None or pid == "" or bid is None or ask is None:
        return None
    bq, aq, price = row["best_bid_quantity"], row["best_ask_quantity"], row["price"]
    mid = float(bid + ask) / 2
    spread = float(ask - bid)
    bps = None if mid == 0 else spread / mid * 10000
    imb = None
    if bq is not None and aq is not None and float(bq + aq) != 0:
        imb = float(bq - aq) / float(bq + aq)
    out = {
        "symbol": pid, "exchange_ts": row["exchange_ts"], "sequence_num": row["sequence_num"],
        "price": None if price is None else float(price), "bid": float(bid), "ask": float(ask),
        "bid_qty": None if bq is None else float(bq), "ask_qty": None if aq is None else float(aq),
        "mid": mid, "spread": spread, "spread_bps": bps, "imbalance": imb,
    }
    if not keep_nulls:
        for c in ("price", "bid_qty", "ask_qty", "spread_bps", "imbalance"):
            if out[c] == 0:
                out[c] = None
    return out


def decode(value):
    """Decoded feature message (dict) or None when the value is not a JSON object (NaN allowed)."""
    if value is None:
        return None
    try:
        o, _ = json.JSONDecoder().raw_decode(value.lstrip(" \t\r\n"))
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None
    def txt(k):
        return json_text(o.get(k))
    seq = o.get("sequence_num")
    seq = seq if isinstance(seq, int) and not isinstance(seq, bool) and 0 <= seq < 2**63 else None
    out = {"symbol": txt("symbol"), "exchange_ts": txt("exchange_ts"), "sequence_num": seq}
    for m in ["price", "bid", "ask", "bid_qty", "ask_qty", "mid", "spread", "spread_bps", "imbalance"]:
        x = o.get(m)
        out[m] = float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) and math.isfinite(float(x)) else None
    return out


def time_rule(s):
    """(epoch_ns, micros) or None."""
    import datetime as dt
    if not isinstance(s, str):
        return None
    s = s.replace("T", " ", 1).replace("Z", "", 1)
    if not TIME_RE.fullmatch(s):
        return None
    try:
        t = dt.datetime.strptime(s[:19], "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    frac = (s[20:] if len(s) > 19 else "").ljust(9, "0")
    secs = int(t.timestamp())
    return secs * 10**9 + int(frac), secs * 10**6 + int(frac[:6])


def load(dec_row, keep_nulls=False):
    r = time_rule(dec_row["exchange_ts"])
    if r is None:
        return None
    ns, micros = r
    out = dict(dec_row)
    seq = out["sequence_num"]
    out["sequence_num"] = seq if seq is not None and seq >= 0 else None
    if not keep_nulls:
        out["symbol"] = out["symbol"] if out["symbol"] is not None else ""
        out["sequence_num"] = out["sequence_num"] if out["sequence_num"] is not None else 0
        for m in ["price", "bid", "ask", "bid_qty", "ask_qty", "mid", "spread", "spread_bps", "imbalance"]:
            out[m] = out[m] if out[m] is not None else 0.0
    out["exchange_ts_ns"] = ns
    out["micros"] = micros
    return out


def candles(rows, seconds, keep_nulls=False):
    """{(symbol, bucket_start_micros): (open, high, low, close, volume, open_keys, close_keys)}."""
    groups = {}
    for r in rows:
        b = r["micros"] - (r["micros"] % (seconds * 10**6))
        groups.setdefault((r["symbol"], b), []).append(r)
    out = {}
    for k, rs in groups.items():
        vol = sum((r["bid_qty"] or 0.0) + (r["ask_qty"] or 0.0) for r in rs)
        priced = [r for r in rs if r["price"] is not None] if keep_nulls else rs
        if not priced:
            out[k] = (None, None, None, None, vol, set(), set())
            continue
        key = lambda r: (r["exchange_ts_ns"], r["sequence_num"] or 0)
        lo, hi = min(key(r) for r in priced), max(key(r) for r in priced)
        opens = {r["price"] for r in priced if key(r) == lo}
        closes = {r["price"] for r in priced if key(r) == hi}
        out[k] = (None, max(r["price"] for r in priced), min(r["price"] for r in priced), None, vol, opens, closes)
    return out
