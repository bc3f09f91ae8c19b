"""Enriched ticks and the nine-field live tick feed.

An enriched tick is a flat JSON object: a strict ticker (string product id,
five decimals) plus ``spread``, ``mid`` and ``imbalance`` carried as strings.
The live tick keeps every decimal as it was written (``"100.50"`` stays
``"100.50"``); a number is never re-spelled through a double.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.json_values import decimal_from_text, decimal_rule, is_decimal_text, is_json_string, json_text, quote_numbers, trim_ws
from tickline.operators import frames as FR
from tickline.operators.frames import parse_json
from tickline.operators.staging import pin
from tickline.schemas import ENRICHED_EXTRA, TICKER_DECIMALS, TICKER_FIELDS

ENRICHED_STRUCT = "struct<" + ", ".join(f"{f}: variant" for f in TICKER_FIELDS + ENRICHED_EXTRA) + ">"
ENRICHED_FIELDS = TICKER_FIELDS + ENRICHED_EXTRA


def message_text(value: Column) -> Column:
    """Message bytes as text; null unless they are valid UTF-8 (string input passes through)."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def enriched_messages(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """``keep`` plus ``_text`` (UTF-8 text), ``_e`` (the fields as VARIANTs) and ``_ok`` (validity)."""
    keep = keep or []
    staged = messages.select(*keep, message_text(F.col(value_col)).alias("_text"))
    staged = pin(staged.select(*keep, "_text", F.try_variant_get(parse_json(F.col("_text")), "$", ENRICHED_STRUCT).alias("_e")), ["_e"])
    e = F.col("_e")
    ok = e.isNotNull() & is_json_string(e.getField("product_id"))
    for d in TICKER_DECIMALS:
        v = e.getField(d)
        ok = ok & F.when(is_json_string(v), is_decimal_text(json_text(v))).otherwise(decimal_rule(v).isNotNull())
    for s in ENRICHED_EXTRA:
        ok = ok & is_json_string(e.getField(s))
    return staged.select(*keep, "_text", "_e", F.coalesce(ok, F.lit(False)).alias("_ok"))


def validate_enriched(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """``valid`` for every enriched-tick message: a strict ticker plus spread, mid and imbalance as strings."""
    if keep is None:
        keep = [c for c in ("msg_id",) if c in messages.columns]
    return enriched_messages(messages, value_col, keep).select(*keep, F.col("_ok").alias("valid"))


def live_ticks(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Valid enriched ticks reshaped to the live tick: ``product_id`` becomes ``symbol``, extras dropped."""
    if keep is None:
        keep = [c for c in ("msg_id",) if c in messages.columns]
    valid = pin(enriched_messages(messages, value_col, keep), ["_ok"]).where(F.col("_ok"))
    # Only bare numbers lose their spelling when parsed; a message with its decimals in strings isn't parsed again.
    in_strings = reduce(and_, [is_json_string(F.col("_e").getField(d)) for d in TICKER_DECIMALS])
    quoted = F.try_variant_get(parse_json(quote_numbers(F.col("_text"), TICKER_DECIMALS)), "$", ENRICHED_STRUCT)
    staged = pin(valid.select(*keep, F.when(in_strings, F.col("_e")).otherwise(quoted).alias("_w")), ["_w"])
    w = F.col("_w")
    return staged.select(
        *keep,
        json_text(w.getField("product_id")).alias("symbol"),
        *[trim_ws(json_text(w.getField(d))).alias(d) for d in TICKER_DECIMALS],
        *[json_text(w.getField(s)).alias(s) for s in ENRICHED_EXTRA],
    )


def encode_live_ticks(ticks: DataFrame) -> DataFrame:
    """One JSON message per live tick (the nine string fields)."""
    from tickline.schemas import LIVE_TICK_FIELDS

    return ticks.select(F.to_json(F.struct(*LIVE_TICK_FIELDS), {"ignoreNullFields": "false"}).alias("value"))


def _plain(d: Column) -> Column:
    """Plain decimal text (no exponent) of a DECIMAL column."""
    return d.cast("string")


def enrich_tickers(frames: DataFrame, value_col: str = "value") -> DataFrame:
    """Enriched tickers built from raw frames, so the live relay has a producer.

    Every flattened ticker whose product id is a JSON string and whose five
    decimals are all usable; the decimals keep their text, and spread, mid
    and imbalance are computed on the decimals and written as plain decimal
    text (imbalance is null when the size sum is 0).
    """
    written = pin(frames.select("msg_id", quote_numbers(F.col(value_col), TICKER_DECIMALS).alias("written")), ["written"])
    staged = FR.typed_tickers(written, "written", keep=["msg_id"]).select("msg_id", F.explode("tickers").alias("_t"))
    tc = F.col("_t")
    dec = {d: decimal_from_text(tc.getField(d)) for d in TICKER_DECIMALS}
    ok = tc.getField("is_string")
    for d in TICKER_DECIMALS:
        ok = ok & dec[d].isNotNull()
    staged = pin(
        staged.select("msg_id", "_t", *[dec[d].alias("_" + d) for d in TICKER_DECIMALS], F.coalesce(ok, F.lit(False)).alias("_ok")),
        ["_ok", *["_" + d for d in TICKER_DECIMALS]],
    ).where(F.col("_ok"))
    bid, ask = F.col("_best_bid"), F.col("_best_ask")
    bq, aq = F.col("_best_bid_quantity"), F.col("_best_ask_quantity")
    size_sum = bq + aq
    imb = F.when(size_sum != 0, F.try_divide((bq - aq).cast("double"), size_sum.cast("double")).cast("decimal(38,18)"))
    return staged.select(
        "msg_id",
        tc.getField("product_id").alias("product_id"),
        *[trim_ws(tc.getField(d)).alias(d) for d in TICKER_DECIMALS],
        _plain(ask - bid).alias("spread"),
        _plain((bid + ask) / F.lit(2)).alias("mid"),
        _plain(imb).alias("imbalance"),
    )


def encode_enriched(enriched: DataFrame) -> DataFrame:
    """Enriched tickers as the enriched-tick topic's JSON messages (all ten fields, nulls written)."""
    return enriched.select("msg_id", F.to_json(F.struct(*ENRICHED_FIELDS), {"ignoreNullFields": "false"}).alias("value"))


def frames_to_live_ticks(frames: DataFrame, value_col: str = "value") -> DataFrame:
    """Raw frames -> enriched tickers -> validation -> live ticks, all on the executors."""
    return live_ticks(encode_enriched(enrich_tickers(frames, value_col)))
