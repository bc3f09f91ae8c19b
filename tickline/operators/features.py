"""Quote features: usable quotes, derived measures, the feature topic's JSON, and the table load.

The path from a frame to a feature row is narrow (no shuffle) and built only
from Catalyst expressions, so a streaming micro-batch runs it as one
pipelined stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.quotes import imbalance, mid, spread, spread_bps, zero_to_null
from tickline.functions.timestamps import exchange_time, normalise_time_text, second_and_fraction, utc_date
from tickline.operators.frames import flatten_tickers
from tickline.operators.staging import pin
from tickline.schemas import FEATURE, FEATURE_FIELDS, FEATURE_TABLE_COLUMNS, MEASURES

REASON_INVALID_JSON = "invalid_json"
REASON_BAD_TIMESTAMP = "bad_timestamp"

_ZEROED = ("price", "bid_qty", "ask_qty", "spread_bps", "imbalance")


def usable_quotes(tickers: DataFrame) -> DataFrame:
    """Tickers with a non-empty product id and both a bid and an ask.

    Price and sizes may be missing; zero, negative, locked and crossed quotes pass.
    """
    return tickers.where(
        F.col("product_id").isNotNull()
        & (F.col("product_id") != F.lit(""))
        & F.col("best_bid").isNotNull()
        & F.col("best_ask").isNotNull()
    )


def quote_features(quotes: DataFrame, keep_nulls: bool = False, keep: list[str] | None = None) -> DataFrame:
    """The 12 feature columns of each usable quote.

    By default a zero price, size, spread_bps or imbalance becomes null, as the
    feature topic has always carried them; ``keep_nulls=True`` keeps real zeros
    so that null only ever means missing.
    """
    keep = keep or []
    bid, ask = F.col("best_bid"), F.col("best_ask")
    bq, aq = F.col("best_bid_quantity"), F.col("best_ask_quantity")
    mid_d = mid(bid, ask)
    spread_d = spread(bid, ask)
    cols = {
        "symbol": F.col("product_id"),
        "exchange_ts": F.col("exchange_ts"),
        "sequence_num": F.col("sequence_num"),
        "price": F.col("price").cast("double"),
        "bid": bid.cast("double"),
        "ask": ask.cast("double"),
        "bid_qty": bq.cast("double"),
        "ask_qty": aq.cast("double"),
        "mid": mid_d,
        "spread": spread_d,
        "spread_bps": spread_bps(spread_d, mid_d),
        "imbalance": imbalance(bq, aq),
    }
    if not keep_nulls:
        for c in _ZEROED:
            cols[c] = zero_to_null(cols[c])
    return quotes.select(*keep, *[cols[f].alias(f) for f in FEATURE_FIELDS])


def frames_to_features(frames: DataFrame, keep_nulls: bool = False, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Raw frames straight to feature rows: every ticker of every event, no gate."""
    keep = keep or []
    return quote_features(usable_quotes(flatten_tickers(frames, value_col, keep=keep)), keep_nulls, keep=keep)


def encode_features_json(features: DataFrame) -> DataFrame:
    """Compact flat JSON per feature row, keys in topic order, nulls written explicitly."""
    return features.select(
        F.to_json(F.struct(*[F.col(f) for f in FEATURE_FIELDS]), {"ignoreNullFields": "false"}).alias("value")
    )


def decoded_messages(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """``keep`` plus ``_j`` (the typed decode) and ``_is_object`` for every feature message.

    ``from_json`` keeps the fields it can read when one field has the wrong
    type, but then also fills ``_corrupt_record``; only when nothing at all
    was read is a second, type-free parse needed to tell a syntax error from
    a valid object whose values are all unusable.
    """
    keep = keep or []
    schema = T.StructType(FEATURE.fields + [T.StructField("_corrupt_record", T.StringType())])
    opts = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}
    parsed = pin(messages.select(*keep, F.col(value_col), F.from_json(F.col(value_col), schema, opts).alias("_j")), ["_j"])
    j = F.col("_j")
    any_field = F.lit(False)
    for f in FEATURE_FIELDS:
        any_field = any_field | j.getField(f).isNotNull()
    syntax_only = F.from_json(F.col(value_col), "_probe string, _corrupt_record string", opts)
    is_object = (
        F.when(j.isNull() | _odd_infinity(F.col(value_col)), F.lit(False))
        .when(j.getField("_corrupt_record").isNull() | any_field, F.lit(True))
        .otherwise(F.coalesce(syntax_only.getField("_corrupt_record").isNull(), F.lit(False)))
    )
    return parsed.select(*keep, F.col(value_col), "_j", is_object.alias("_is_object"))


def _odd_infinity(text: Column) -> Column:
    """Whether a bare value is spelled INF or with a plus, which the parser takes but the topic doesn't allow."""
    bare = F.regexp_replace(text, r'"(?:[^"\\]|\\.)*+"', "")
    spelled = lambda t: t.contains("INF") | t.contains("+Inf")
    return F.coalesce(F.when(spelled(text), spelled(bare)), F.lit(False))


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def decode_feature_messages(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Feature topic messages into the 12 typed feature columns.

    Values that are not JSON objects give no row (see ``feature_load_rejects``).
    Measures must be finite JSON numbers; ``sequence_num`` an integer from 0 to
    2^63-1.  Absent keys, JSON null and anything else give null.
    """
    return _typed_columns(decoded_messages(messages, value_col, keep).where(F.col("_is_object")), keep or [])


def _typed_columns(decoded: DataFrame, keep: list[str]) -> DataFrame:
    j = F.col("_j")
    seq = j.getField("sequence_num")
    cols = [j.getField("symbol").alias("symbol"), j.getField("exchange_ts").alias("exchange_ts"), F.when(seq >= 0, seq).alias("sequence_num")]
    cols += [_finite(j.getField(m)).alias(m) for m in MEASURES]
    return decoded.select(*keep, *cols)


def _table_columns(decoded: DataFrame, keep_nulls: bool, keep: list[str]) -> DataFrame:
    """``keep`` and the feature-table columns of every decoded row; the exchange time is null where it fails the time rule."""
    seq = F.when(F.col("sequence_num") >= 0, F.col("sequence_num"))
    cols = {
        "symbol": F.col("symbol"),
        "sequence_num": seq,
        **{m: F.col(m) for m in MEASURES},
    }
    if not keep_nulls:
        cols["symbol"] = F.coalesce(cols["symbol"], F.lit(""))
        cols["sequence_num"] = F.coalesce(cols["sequence_num"], F.lit(0).cast("bigint"))
        for m in MEASURES:
            cols[m] = F.coalesce(cols[m], F.lit(0.0))
    values = [c.alias(n) for n, c in cols.items()]
    # Each step of the time rule reads the one before several times.
    out = pin(decoded.select(*keep, *values, normalise_time_text(F.col("exchange_ts")).alias("_time")), ["_time"])
    seconds, fraction = second_and_fraction(F.col("_time"))
    out = pin(out.select(*keep, *cols, seconds.alias("_seconds"), fraction.alias("_fraction")), ["_seconds", "_fraction"])
    ts, ns = exchange_time(F.col("_seconds"), F.col("_fraction"))
    out = out.select(*keep, *cols, ts.alias("exchange_ts"), ns.alias("exchange_ts_ns"))
    out = pin(out, ["exchange_ts", "exchange_ts_ns"])
    date = utc_date(F.col("exchange_ts"))
    return out.select(*keep, *[F.col(c) if c != "date" else date.alias("date") for c in FEATURE_TABLE_COLUMNS])


def load_features(decoded: DataFrame, keep_nulls: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Decoded feature rows as feature-table rows.

    Rows whose exchange time fails the time rule are left out (they are
    reported by ``feature_load_rejects``).  Adds ``exchange_ts`` (TIMESTAMP,
    microseconds), ``exchange_ts_ns`` and ``date``.  By default a null measure
    loads as 0, a null symbol as '' and a null sequence number as 0;
    ``keep_nulls=True`` keeps the nulls.
    """
    return _table_columns(decoded, keep_nulls, keep or []).where(F.col("exchange_ts_ns").isNotNull())


def feature_load_rejects(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Feature messages the table load does not take, with the reason.

    ``invalid_json`` when the value is not a JSON object, else
    ``bad_timestamp`` when the exchange time is absent, null or fails the time rule.
    """
    return split_feature_load(decode_once(messages, value_col))[1]


def decode_once(messages: DataFrame, value_col: str = "value", keep_nulls: bool = False) -> DataFrame:
    """Every message of the topic for ``split_feature_load``: its feature-table columns, or its text and why it is rejected.

    Persist it to read and parse the messages once.
    """
    decoded = decoded_messages(messages, value_col, keep=["broker_ts"])
    carried = ["broker_ts", value_col, "_is_object"]
    rows = _table_columns(_typed_columns(decoded, carried), keep_nulls, carried)
    reason = F.when(~F.col("_is_object"), F.lit(REASON_INVALID_JSON)).when(F.col("exchange_ts_ns").isNull(), F.lit(REASON_BAD_TIMESTAMP))
    return rows.select(*FEATURE_TABLE_COLUMNS, F.when(reason.isNotNull(), F.col(value_col)).alias("value"), "broker_ts", reason.alias("reason"))


def split_feature_load(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(table_rows, rejects)`` of what ``decode_once`` gives; every message lands in exactly one."""
    rows = decoded.where(F.col("reason").isNull()).select(*FEATURE_TABLE_COLUMNS)
    return rows, decoded.where(F.col("reason").isNotNull()).select("value", "broker_ts", "reason")
