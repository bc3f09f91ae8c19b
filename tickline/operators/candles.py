"""OHLCV candles per symbol and UTC bucket at 1 s, 1 min, 5 min and 15 min.

Open and close are the prices of the first and last tick of the bucket,
ordered by exact exchange nanoseconds and then sequence number.  Both are
packed into one DECIMAL(38,0) order key, ``exchange_ts_ns * 10^19 +
sequence_num``, so that ``min_by``/``max_by`` stay in a hash aggregate with
map-side partial aggregation: a hot symbol is pre-combined inside each task
before the shuffle, so skew on the symbol does not reach a single reducer.

Multi-width outputs aggregate the feature rows once, to 1-second partial
candles that keep their order keys; each partial is fanned out to every width
and merged in one more aggregation, so the (expensive) input is read once.
Partials of any batch split merge to the same result, which is what the
streaming jobs rely on for late rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTHS = {"1s": 1, "1m": 60, "5m": 300, "15m": 900}
ORDER_KEY_TYPE = "decimal(38,0)"


def order_key(ns: Column, seq: Column) -> Column:
    """Exact 38-digit key: epoch nanoseconds then sequence number (null sequence counts as 0)."""
    return (
        ns.cast(ORDER_KEY_TYPE) * F.lit("10000000000000000000").cast(ORDER_KEY_TYPE) + F.coalesce(seq, F.lit(0)).cast(ORDER_KEY_TYPE)
    ).cast(ORDER_KEY_TYPE)


def bucket_start(ts: Column, seconds: int) -> Column:
    """UTC start of the epoch-aligned bucket holding ``ts``; half-open ``[start, start + width)``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def partial_candles(rows: DataFrame, seconds: int = 1, keep_nulls: bool = False, by: list[str] | None = None) -> DataFrame:
    """Mergeable candles of feature-table rows with the order keys of their open and close rows.

    ``by`` adds grouping columns (a batch id, for instance).  With
    ``keep_nulls`` rows without a price are ignored for open, high, low and
    close but still add their sizes to the volume.
    """
    by = by or []
    key = order_key(F.col("exchange_ts_ns"), F.col("sequence_num"))
    priced_key = F.when(F.col("price").isNotNull(), key) if keep_nulls else key
    volume = F.coalesce(F.col("bid_qty"), F.lit(0.0)) + F.coalesce(F.col("ask_qty"), F.lit(0.0))
    bucketed = rows.select(
        *by,
        "symbol",
        bucket_start(F.col("exchange_ts"), seconds).alias("ts"),
        "price",
        priced_key.alias("_key"),
        volume.alias("_volume"),
    )
    return bucketed.groupBy(*by, "symbol", "ts").agg(
        F.min_by("price", "_key").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "_key").alias("close"),
        F.sum("_volume").alias("volume"),
        F.min("_key").alias("open_key"),
        F.max("_key").alias("close_key"),
    )


def merge_candles(partials: DataFrame, seconds: int | None = None, by: list[str] | None = None) -> DataFrame:
    """Merge partial candles into one row per bucket, keeping the merged order keys.

    With ``seconds`` the partials are first re-bucketed to that (wider) width.
    The merge is associative and commutative, so any split of the input into
    batches, in any order, gives the same candles as one aggregation.
    """
    by = by or []
    ts = F.col("ts") if seconds is None else bucket_start(F.col("ts"), seconds)
    cols = [*by, "symbol", ts.alias("ts"), "open", "high", "low", "close", "volume", "open_key", "close_key"]
    return partials.select(*cols).groupBy(*by, "symbol", "ts").agg(
        F.min_by("open", "open_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "close_key").alias("close"),
        F.sum("volume").alias("volume"),
        F.min("open_key").alias("open_key"),
        F.max("close_key").alias("close_key"),
    )


def finish(candles: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Drop the order keys."""
    by = by or []
    return candles.select(*by, "symbol", "ts", "open", "high", "low", "close", "volume")


def candles(rows: DataFrame, width: str, keep_nulls: bool = False) -> DataFrame:
    """Candles of one width ('1s', '1m', '5m', '15m') straight from feature-table rows."""
    return finish(partial_candles(rows, WIDTHS[width], keep_nulls))


def _widen(df: DataFrame, widths: list[str], keep: list[str]) -> DataFrame:
    """One row per input row and width, with ``ts`` re-bucketed to that width."""
    per_width = F.array(*[F.struct(F.lit(w).alias("width"), bucket_start(F.col("ts"), WIDTHS[w]).alias("ts")) for w in widths])
    return df.select(*keep, F.inline(per_width))


def partials_all_widths(
    rows: DataFrame, by: list[str] | None = None, keep_nulls: bool = False, widths: list[str] | None = None
) -> DataFrame:
    """Partial candles of every width with a ``width`` column and their order keys, grouped also by ``by``.

    The feature rows are aggregated once to 1-second partials (the only
    shuffle of the raw rows); each partial is then fanned out to every width
    and merged in a single second aggregation, so nothing upstream is
    computed twice.
    """
    by = by or []
    widths = widths or list(WIDTHS)
    one = partial_candles(rows, 1, keep_nulls, by=by)
    keep = [*by, "symbol", "open", "high", "low", "close", "volume", "open_key", "close_key"]
    return merge_candles(_widen(one, widths, keep), by=[*by, "width"]).select(
        *by, "width", "symbol", "ts", "open", "high", "low", "close", "volume", "open_key", "close_key"
    )


def candles_all_widths(rows: DataFrame, keep_nulls: bool = False, widths: list[str] | None = None) -> DataFrame:
    """All widths as one DataFrame with a ``width`` column (see ``partials_all_widths``)."""
    return finish(partials_all_widths(rows, keep_nulls=keep_nulls, widths=widths), by=["width"])


def candles_from_1s(one_second: DataFrame, widths: list[str] | None = None) -> DataFrame:
    """1-, 5- and 15-minute candles derived from finished 1-second candles (no order keys).

    Open is the open of the earliest second, close the close of the latest
    second; the second itself orders them, as buckets never overlap.  All
    widths come out of one aggregation.
    """
    widths = widths or ["1m", "5m", "15m"]
    seconds = one_second.select("symbol", "ts", F.col("ts").alias("_second"), "open", "high", "low", "close", "volume")
    wide = _widen(seconds, widths, ["symbol", "_second", "open", "high", "low", "close", "volume"])
    return wide.groupBy("width", "symbol", "ts").agg(
        F.min_by("open", "_second").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "_second").alias("close"),
        F.sum("volume").alias("volume"),
    )
