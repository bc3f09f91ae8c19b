"""Reports on the feed: ticker quality, spreads, missing frames and what size imbalance foretells.

Times and sequence numbers are compared with their neighbours inside short
ranges, and only the ranges' edges are carried over, so that a product with a
third of all quotes is still spread over many tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.json_values import decimal_from_text
from tickline.functions.statistics import correlation
from tickline.functions.timestamps import utc_date, utc_hour
from tickline.operators.candles import bucket_start
from tickline.operators.frames import frame_sequence, typed_tickers
from tickline.operators.staging import pin
from tickline.schemas import TICKER_DECIMALS

BUCKET_SECONDS = 300
SEQUENCE_RANGE = 100_000
SECOND_NS = 1_000_000_000


def frame_quality_by_product(frames: DataFrame) -> DataFrame:
    """Tickers per UTC hour of arrival and product: all, usable, invalid, and with both sizes zero."""
    tickers = typed_tickers(frames, keep=["broker_ts"]).select(utc_hour(F.col("broker_ts")).alias("hour"), F.explode("tickers").alias("t"))
    typed = tickers.select("hour", F.coalesce("t.product_id", F.lit("")).alias("product_id"), F.col("t.is_string"), *[decimal_from_text(F.col(f"t.{d}")).alias(d) for d in TICKER_DECIMALS])
    typed = pin(typed, TICKER_DECIMALS)
    valid = F.coalesce("is_string", F.lit(False))
    for d in TICKER_DECIMALS:
        valid = valid & F.col(d).isNotNull()
    usable = (F.col("product_id") != "") & F.col("best_bid").isNotNull() & F.col("best_ask").isNotNull()
    zero_book = (F.col("best_bid_quantity") == 0) & (F.col("best_ask_quantity") == 0)
    return typed.groupBy("hour", "product_id").agg(
        F.count("*").alias("tickers"), F.count_if(usable).alias("usable"), F.count_if(~valid).alias("invalid"), F.count_if(zero_book).alias("zero_book")
    )


def spread_profile(rows: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per symbol and bucket holding a quote: mean spread in bps weighted by time in force, and the share of
    crossed or locked quotes. A quote holds until the symbol's next; the bucket's start belongs to the one before it."""
    quotes = rows.where("mid <> 0").withColumn("ts", bucket_start(F.col("exchange_ts"), seconds))
    share = F.avg(F.when(F.col("ask") <= F.col("bid"), 1.0).otherwise(0.0)).alias("crossed_or_locked")
    shares = quotes.groupBy("symbol", "ts").agg(share)
    held = quotes.groupBy("symbol", "ts", "exchange_ts_ns").agg(F.max(F.struct("sequence_num", "spread_bps"))["spread_bps"].alias("spread_bps"))
    start = F.unix_micros("ts") * 1000
    after = F.lead("exchange_ts_ns").over(Window.partitionBy("symbol", "ts").orderBy("exchange_ts_ns"))
    weighed = held.withColumn("ns", F.coalesce(after, start + seconds * SECOND_NS) - F.col("exchange_ts_ns"))
    buckets = weighed.groupBy("symbol", "ts").agg(
        F.sum(F.col("ns") * F.col("spread_bps")).alias("sum"), F.sum("ns").alias("ns"),
        F.min("exchange_ts_ns").alias("first"), F.max_by("spread_bps", "exchange_ts_ns").alias("last"),
    )
    carried = F.lag("last").over(Window.partitionBy("symbol").orderBy("ts"))
    buckets = buckets.withColumn("carried", carried).withColumn("gap", F.when(F.col("carried").isNotNull(), F.col("first") - start).otherwise(0))
    mean = (F.col("sum") + F.coalesce("carried", F.lit(0.0)) * F.col("gap")) / (F.col("ns") + F.col("gap"))
    return buckets.select("symbol", "ts", mean.alias("mean_spread_bps")).join(shares, ["symbol", "ts"])


def sequence_gaps(frames: DataFrame) -> DataFrame:
    """Runs of sequence numbers that no frame carries, with the arrival times of the frames around them."""
    numbered = pin(frames.select("broker_ts", frame_sequence(F.col("value")).alias("number")), ["number"]).where("number >= 0")
    seen = numbered.groupBy("number").agg(F.min("broker_ts").alias("at")).withColumn("range", F.floor(F.col("number") / SEQUENCE_RANGE))
    entry = F.struct("number", "at")
    within = F.lead(entry).over(Window.partitionBy("range").orderBy("number"))
    edges = seen.groupBy("range").agg(F.min(entry).alias("first"))
    edges = edges.select("range", F.lead("first").over(Window.orderBy("range")).alias("beyond"))
    pairs = seen.withColumn("next", within).join(edges, "range").select("number", "at", F.coalesce("next", "beyond").alias("next"))
    gaps = pairs.where(F.col("next.number") > F.col("number") + 1)
    first, last = F.col("number") + 1, F.col("next.number") - 1
    return gaps.select(first.alias("first_missing"), last.alias("last_missing"), (last - first + 1).alias("missing"), F.col("at").alias("last_before"), F.col("next.at").alias("first_after"))


def quote_outcomes(rows: DataFrame, seconds: int = 60) -> DataFrame:
    """Quotes (symbol, at, sequence_num, imbalance) with the mid price's move over the next seconds, in basis
    points. Quotes too near the symbol's last have no outcome yet and are left out."""
    span = seconds * SECOND_NS
    quotes = rows.where("mid > 0").select("symbol", F.col("exchange_ts_ns").alias("at"), "sequence_num", "mid", "imbalance")
    known = quotes.groupBy("symbol", "at").agg(F.max(F.struct("sequence_num", "mid"))["mid"].alias("last_mid"))
    # A range holds its own times and, for looking ahead, those of the next range.
    own = F.floor(F.col("at") / span)
    ranged = known.select("symbol", "at", "last_mid", own.alias("own"), F.explode(F.array(own, own - 1)).alias("range"))
    ahead = Window.partitionBy("symbol", "range").orderBy("at").rangeBetween(0, span)
    later = ranged.withColumn("later", F.last("last_mid").over(ahead)).where("own = range").select("symbol", "at", "later")
    ends = quotes.groupBy("symbol").agg(F.max("at").alias("end"))
    outcomes = quotes.join(ends, "symbol").where(F.col("at") <= F.col("end") - span).join(later, ["symbol", "at"])
    return outcomes.select("symbol", "at", "sequence_num", "imbalance", ((F.col("later") / F.col("mid") - 1) * 10000).alias("outcome"))


def imbalance_signal(rows: DataFrame, seconds: int = 60) -> DataFrame:
    """Per symbol: quotes with an outcome, and the correlation of size imbalance with it."""
    return quote_outcomes(rows, seconds).groupBy("symbol").agg(F.count("*").alias("quotes"), correlation("imbalance", "outcome").alias("correlation"))


def arrival_delays(rows: DataFrame, arrived: str = "broker_ts") -> DataFrame:
    """Rows by the seconds from exchange to arrival, in steps that double from one second, and the share of all
    rows that had arrived by then. It tells how long to wait before a candle counts as closed."""
    delay = F.ceil((F.unix_micros(arrived) - F.unix_micros("exchange_ts")) / 1_000_000)
    doublings = F.when(delay > 1, F.length(F.bin(delay - 1))).otherwise(0)
    steps = rows.groupBy(doublings.alias("doublings")).agg(F.count("*").alias("rows"))
    # At most 64 steps are left to add up.
    so_far = F.sum("rows").over(Window.orderBy("doublings"))
    total = F.sum("rows").over(Window.partitionBy())
    return steps.select(F.pow(F.lit(2), "doublings").cast("long").alias("within_seconds"), "rows", (so_far / total).alias("share_arrived"))


#: Size of a quantile sketch; its quantiles are off by some 0.3% of the rows.
SKETCH_SIZE = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def spread_sketches(rows: DataFrame) -> DataFrame:
    """Summaries of the spread in bps per symbol and date of the rows with a mid: their number and a mergeable sketch."""
    quotes = rows.where("mid <> 0").groupBy("symbol", "date")
    return quotes.agg(F.count("*").alias("quotes"), F.kll_sketch_agg_double("spread_bps", F.lit(SKETCH_SIZE)).alias("sketch"))


def spread_quantiles(sketches: DataFrame) -> DataFrame:
    """Quotes, median and upper quantiles of the spread per symbol and date, over the summaries of all loads."""
    merged = sketches.groupBy("symbol", "date").agg(F.sum("quotes").alias("quotes"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("symbol", "date", "quotes", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


_JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _not_json(name: str):
    raise ValueError(f"{name} is no JSON value")


def _shapes(value, path: str, found: set) -> None:
    """Add the (path, type) of everything within a parsed value."""
    parts = ((f"{path}.{k}" if path else k, v) for k, v in value.items()) if isinstance(value, dict) else ((f"{path}[]", v) for v in value)
    for inner, v in parts:
        found.add((inner, _JSON_TYPES[type(v)]))
        if isinstance(v, (dict, list)):
            _shapes(v, inner, found)


def schema_changes(frames: DataFrame) -> DataFrame:
    """Every path and value type in the frames' JSON, with the UTC date when it first came and the frames that hold it.

    Frames that aren't JSON objects are skipped. Each batch is summed up where
    it is read, so only a few rows per batch are shuffled.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(parse_constant=_not_json)
        for batch in batches:
            seen: dict = {}
            for day, text in zip(batch["day"].to_pylist(), batch["value"].to_pylist()):
                found: set = set()
                try:
                    frame, _ = decoder.raw_decode((text or "").lstrip(" \t\r\n"))
                    if isinstance(frame, dict):
                        _shapes(frame, "", found)
                except (ValueError, RecursionError):
                    continue
                for shape in found:
                    first, count = seen.get(shape, (day, 0))
                    seen[shape] = min(first, day), count + 1
            rows = [(*shape, *summary) for shape, summary in seen.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema(list(zip(names, (pa.string(), pa.string(), pa.date32(), pa.int64())))))

    names = ["path", "type", "day", "frames"]
    each = frames.select(utc_date(F.col("broker_ts")).alias("day"), F.col("value")).mapInArrow(summed, "path string, type string, day date, frames long")
    total = each.groupBy("path", "type").agg(F.min("day").alias("first_date"), F.sum("frames").alias("frames"))
    first = F.min("first_date").over(Window.partitionBy("path"))
    return total.select("path", "type", "first_date", F.when(F.col("first_date") == first, "new_key").otherwise("new_type").alias("change"), "frames")
