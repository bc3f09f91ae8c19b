"""Schemas of the tables and messages the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL = T.DecimalType(36, 18)

# Landed raw feed: one row per message.
RAW_FRAMES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Feature topic: one flat JSON object per row.
FEATURE_MESSAGES = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

# Enriched-tick topic: UTF-8 JSON bytes.
ENRICHED_TICKS = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Old collector's archive.
LEGACY_ARCHIVE = T.StructType(
    [
        T.StructField("ingest_time", T.TimestampNTZType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

# Decoded feature message, in topic key order.
FEATURE_FIELDS = [
    "symbol",
    "exchange_ts",
    "sequence_num",
    "price",
    "bid",
    "ask",
    "bid_qty",
    "ask_qty",
    "mid",
    "spread",
    "spread_bps",
    "imbalance",
]
MEASURES = ["price", "bid", "ask", "bid_qty", "ask_qty", "mid", "spread", "spread_bps", "imbalance"]

FEATURE = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("exchange_ts", T.StringType()), T.StructField("sequence_num", T.LongType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

FEATURE_TABLE_COLUMNS = FEATURE_FIELDS + ["exchange_ts_ns", "date"]

CANDLE_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume"]

TICKER_DECIMALS = ["price", "best_bid", "best_ask", "best_bid_quantity", "best_ask_quantity"]
TICKER_FIELDS = ["product_id"] + TICKER_DECIMALS
ENRICHED_EXTRA = ["spread", "mid", "imbalance"]
LIVE_TICK_FIELDS = ["symbol"] + TICKER_DECIMALS + ENRICHED_EXTRA

ARCHIVE_PARTITIONS = ["exchange", "year", "month", "day", "hour"]
