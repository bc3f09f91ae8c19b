"""Batch jobs: the feature chain, candles, tables, gate reports, archive work and the live feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.timestamps import utc_date, utc_hour
from tickline.operators import candles as C
from tickline.operators import features as FT
from tickline.operators import forecast as FC
from tickline.operators import frames as FR
from tickline.operators import live as LV
from tickline.operators import reports as RP
from tickline.operators import series as SR
from tickline.sources import tables as TB

EXCHANGE = "nimbus"
COLLECTOR_ZONE = "-05:00"

# What archive_records returns, in DuckDB SQL over the landed raw_frames table.
ARCHIVE_RECORDS_SQL = """
SELECT broker_ts AS ingest_time, 'nimbus' AS exchange, value AS payload
FROM raw_frames
WHERE value <> ''
"""

# What raw_archive returns (the archive read back), in DuckDB SQL; directory keys are UTC parts.
RAW_ARCHIVE_SQL = """
SELECT broker_ts AS ingest_time, 'nimbus' AS exchange, value AS payload,
       year(t) AS year, month(t) AS month, day(t) AS day, hour(t) AS hour
FROM (SELECT broker_ts, value, make_timestamp(epoch_us(broker_ts)) AS t FROM raw_frames)
WHERE value <> ''
"""


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    TB.use_utc(spark)
    return TB.read_table(spark, folder, "raw_frames")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    TB.use_utc(spark)
    return TB.read_table(spark, folder, "feature_messages")


def subscribed_products(spark: SparkSession, folder: str, channel: str = "ticker") -> DataFrame:
    """Product ids subscribed on ``channel``."""
    return TB.read_table(spark, folder, "subscriptions").where(F.col("channel") == F.lit(channel)).select("product_id")


# ---------------------------------------------------------------- frames


def flatten_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ticker of every event of every raw frame."""
    return FR.flatten_tickers(_raw(spark, folder))


def usable_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened tickers with a product id, a bid and an ask."""
    return FT.usable_quotes(FR.flatten_tickers(_raw(spark, folder)))


def first_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """events[0].tickers[0] of every raw frame that has one."""
    return FR.first_ticker(_raw(spark, folder))


def validate_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Strict check of every first ticker, with its undeclared fields."""
    return FR.validate_tickers(_raw(spark, folder))


def frame_status(spark: SparkSession, folder: str) -> DataFrame:
    """Gate status of every raw frame."""
    return FR.frame_status(_raw(spark, folder))


def frame_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Reject report of the gate, written as a table and read back."""
    out = TB.run_folder(spark, "frame_rejects")
    TB.write_rejects(FR.frame_rejects(_raw(spark, folder)), out)
    return spark.read.parquet(out)


def frame_status_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Frames per UTC hour and gate status."""
    return FR.frame_status_hourly(_raw(spark, folder))


def route_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Gated frames keyed by the product of their first ticker."""
    return FR.route_frames(_raw(spark, folder))


def select_products(spark: SparkSession, folder: str) -> DataFrame:
    """Raw frames with ticker data for the subscribed products."""
    raw = _raw(spark, folder).select("msg_id", "value")
    return FR.select_products(raw, subscribed_products(spark, folder))


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw frames shaped as archive records, broker time as ingest time."""
    return FR.archive_records(_raw(spark, folder), EXCHANGE, ingest_time=F.col("broker_ts"))


def raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every non-empty raw frame under exchange/year/month/day/hour and read it back."""
    out = TB.run_folder(spark, "raw_archive")
    records = FR.with_archive_keys(FR.archive_records(_raw(spark, folder), EXCHANGE, ingest_time=F.col("broker_ts")))
    TB.write_archive(records, out)
    return TB.read_archive(spark, out)


def archive_relayout(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the old collector's archive into the UTC exchange/year/month/day/hour layout."""
    TB.use_utc(spark)
    legacy = TB.read_table(spark, folder, "legacy_archive")
    out = TB.run_folder(spark, "archive_relayout")
    TB.write_archive(relayout_records(legacy), out)
    return TB.read_archive(spark, out)


def relayout_records(legacy: DataFrame, zone: str = COLLECTOR_ZONE) -> DataFrame:
    """Legacy archive rows with ingest time moved from the collector's zone to UTC and keyed by their own time."""
    utc = F.concat(F.col("ingest_time").cast("string"), F.lit(zone)).cast("timestamp")
    return FR.with_archive_keys(legacy.select(utc.alias("ingest_time"), "exchange", "payload"))


# ---------------------------------------------------------------- features


def quote_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of every usable ticker, zeros as null."""
    return FT.frames_to_features(_raw(spark, folder))


def quote_features_keep_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of every usable ticker, real zeros kept."""
    return FT.frames_to_features(_raw(spark, folder), keep_nulls=True)


def encode_features_json(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows encoded as the feature topic's JSON messages."""
    return FT.encode_features_json(FT.frames_to_features(_raw(spark, folder)))


def decode_feature_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Feature topic messages typed into the 12 feature columns."""
    return FT.decode_feature_messages(_messages(spark, folder))


def load_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature messages as feature-table rows, nulls as defaults."""
    return FT.load_features(FT.decode_feature_messages(_messages(spark, folder)))


def load_features_keep_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Feature messages as feature-table rows, nulls kept."""
    return FT.load_features(FT.decode_feature_messages(_messages(spark, folder)), keep_nulls=True)


def feature_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feature messages the table load rejects, written as a table and read back."""
    out = TB.run_folder(spark, "feature_load_rejects")
    TB.write_rejects(FT.feature_load_rejects(_messages(spark, folder)), out)
    return spark.read.parquet(out)


def feature_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table from the feature topic and read it back."""
    out = TB.run_folder(spark, "feature_table")
    TB.write_feature_table(FT.load_features(FT.decode_feature_messages(_messages(spark, folder))), out)
    return TB.read_feature_table(spark, out)


def feature_table_read(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2025, 11, 4),
    end: dt.datetime = dt.datetime(2025, 11, 5),
    symbols: tuple[str, ...] = ("AVRO-USD", "BLIX-USD"),
) -> DataFrame:
    """Write the feature table, then read one UTC time range for a few symbols, pruning dates."""
    out = TB.run_folder(spark, "feature_table")
    TB.write_feature_table(FT.load_features(FT.decode_feature_messages(_messages(spark, folder))), out)
    return TB.read_feature_table(spark, out, start=start, end=end, symbols=list(symbols))


def raw_to_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the feature table straight from raw frames and read it back."""
    out = TB.run_folder(spark, "feature_table")
    TB.write_feature_table(FT.load_features(FT.frames_to_features(_raw(spark, folder))), out)
    return TB.read_feature_table(spark, out)


def _archive_features(spark: SparkSession, folder: str) -> DataFrame:
    TB.use_utc(spark)
    legacy = TB.read_table(spark, folder, "legacy_archive")
    return FT.load_features(FT.frames_to_features(legacy, value_col="payload"))


def archive_backfill_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature-table rows rebuilt from archived payloads, gate skipped."""
    return _archive_features(spark, folder)


def archive_backfill_candles(spark: SparkSession, folder: str) -> DataFrame:
    """All four candle widths rebuilt from archived payloads."""
    return C.candles_all_widths(_archive_features(spark, folder))


# ---------------------------------------------------------------- candles


def _loaded(spark: SparkSession, folder: str, keep_nulls: bool = False) -> DataFrame:
    return FT.load_features(FT.decode_feature_messages(_messages(spark, folder)), keep_nulls=keep_nulls)


def candles_1s(spark: SparkSession, folder: str) -> DataFrame:
    """1-second candles from the feature topic."""
    return C.candles(_loaded(spark, folder), "1s")


def candles_1m(spark: SparkSession, folder: str) -> DataFrame:
    """1-minute candles from the feature topic."""
    return C.candles(_loaded(spark, folder), "1m")


def candles_5m(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute candles from the feature topic."""
    return C.candles(_loaded(spark, folder), "5m")


def candles_15m(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute candles from the feature topic."""
    return C.candles(_loaded(spark, folder), "15m")


def candles_keep_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """All widths, rows without a price skipped for open, high, low and close."""
    return C.candles_all_widths(_loaded(spark, folder, keep_nulls=True), keep_nulls=True)


def partial_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Partial candles of all widths per broker hour (stand-in micro-batches), with order keys."""
    msgs = _messages(spark, folder).withColumn("batch", utc_hour(F.col("broker_ts")))
    rows = FT.load_features(FT.decode_feature_messages(msgs, keep=["batch"]), keep=["batch"])
    return C.partials_all_widths(rows, by=["batch"])


def merge_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly partial candles merged into one final candle per bucket."""
    partials = partial_candles(spark, folder)
    return C.finish(C.merge_candles(partials, by=["width"]), by=["width"])


def candles_from_1s(spark: SparkSession, folder: str) -> DataFrame:
    """1-, 5- and 15-minute candles derived from the finished 1-second candles."""
    return C.candles_from_1s(C.candles(_loaded(spark, folder), "1s"))


def candle_tables_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four candle tables from the feature topic and read them back."""
    out = TB.run_folder(spark, "candle_tables")
    TB.write_candle_tables(C.partials_all_widths(_loaded(spark, folder)), out)
    return TB.read_candle_tables(spark, out)


def raw_to_candles_1m(spark: SparkSession, folder: str) -> DataFrame:
    """1-minute candles straight from raw frames (features, load, aggregate)."""
    return C.candles(FT.load_features(FT.frames_to_features(_raw(spark, folder))), "1m")


def subscribed_candles_1m(spark: SparkSession, folder: str) -> DataFrame:
    """1-minute candles from raw frames for the subscribed products only."""
    rows = FT.load_features(FT.frames_to_features(_raw(spark, folder)))
    products = subscribed_products(spark, folder).withColumnRenamed("product_id", "symbol")
    return C.candles(rows.join(products, "symbol", "left_semi"), "1m")


# ---------------------------------------------------------------- live feed


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    TB.use_utc(spark)
    return TB.read_table(spark, folder, "enriched_ticks")


def validate_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of every enriched-tick message."""
    return LV.validate_enriched(_enriched(spark, folder))


def live_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid enriched ticks as nine-field live ticks."""
    return LV.live_ticks(_enriched(spark, folder))


def enrich_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched tickers built from raw frames."""
    return LV.enrich_tickers(_raw(spark, folder))


def frames_to_live_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Live ticks fed from raw frames."""
    return LV.frames_to_live_ticks(_raw(spark, folder))


# ---------------------------------------------------------------- loads into existing tables


def _days(topic: DataFrame) -> list[tuple[dt.date, Column]]:
    """The UTC dates on which a topic's messages arrived, each with a filter that the scan can apply."""
    bound = lambda day: F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
    days = sorted(r[0] for r in topic.select(utc_date(F.col("broker_ts"))).distinct().collect())
    return [(d, (F.col("broker_ts") >= bound(d)) & (F.col("broker_ts") < bound(d + dt.timedelta(days=1)))) for d in days]


def daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw frames day by day into one archive and one feature table; the feature table read back.

    Late tickers belong to dates that earlier loads wrote; every load keeps the others' rows.
    """
    raw = _raw(spark, folder)
    out = TB.run_folder(spark, "daily_loads")
    for day, arrived in _days(raw):
        frames = raw.where(arrived)
        records = FR.with_archive_keys(FR.archive_records(frames, EXCHANGE, ingest_time=F.col("broker_ts")))
        TB.write_archive(records, f"{out}/archive", load=str(day))
        TB.write_feature_table(FT.load_features(FT.frames_to_features(frames)), f"{out}/features", load=str(day))
    return TB.read_feature_table(spark, f"{out}/features")


def backfill_live_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Add archived payloads to the live feature table and to the four candle tables; the candles read back."""
    out = TB.run_folder(spark, "backfill_live_tables")
    for load, rows in (("live", _loaded(spark, folder)), ("archive", _archive_features(spark, folder))):
        TB.write_feature_table(rows, f"{out}/features", load=load)
        TB.write_candle_tables(C.partials_all_widths(rows), f"{out}/candles", load=load)
    return TB.read_candle_tables(spark, f"{out}/candles").drop("date")


def candle_compaction(spark: SparkSession, folder: str, hours: int = 6) -> DataFrame:
    """Candle tables loaded every few hours, each date's loads merged into one once it is over; the candles read back."""
    messages, out = _messages(spark, folder), TB.run_folder(spark, "candle_compaction")
    for day, arrived in _days(messages):
        of_day = messages.where(arrived)
        for hour in range(0, 24, hours):
            start = dt.datetime.combine(day, dt.time(hour), dt.timezone.utc)
            part = of_day.where((F.col("broker_ts") >= F.lit(start)) & (F.col("broker_ts") < F.lit(start + dt.timedelta(hours=hours))))
            rows = FT.load_features(FT.decode_feature_messages(part))
            TB.write_candle_tables(C.partials_all_widths(rows), out, load=f"{day}-{hour:02d}")
        TB.compact_candles(spark, out, before=day + dt.timedelta(days=1))
    return TB.read_candle_tables(spark, out).drop("date")


def reprocess_period(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2025, 11, 4, 6),
    end: dt.datetime = dt.datetime(2025, 11, 4, 18),
) -> DataFrame:
    """A period of the live feature table rebuilt from the raw frames, and the candle tables corrected; the candles read back."""
    out = TB.run_folder(spark, "reprocess_period")
    features, candles = f"{out}/features", f"{out}/candles"
    TB.write_feature_table(_loaded(spark, folder), features, load="live")
    TB.write_candle_tables(C.partials_all_widths(_loaded(spark, folder)), candles, load="live")
    rebuilt = FT.load_features(FT.frames_to_features(_raw(spark, folder)))
    TB.replace_period(rebuilt, features, candles, start, end)
    return TB.read_candle_tables(spark, candles).drop("date")


# ---------------------------------------------------------------- reports


def frame_quality_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of usable, invalid and zero-book tickers per product, to spot a degrading feed."""
    return RP.frame_quality_by_product(_raw(spark, folder))


def spread_profile_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Time-weighted mean spread and share of crossed or locked books per product and five minutes."""
    return RP.spread_profile(_loaded(spark, folder))


def sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Frames that never arrived, as gaps in the sequence numbers, to know what to backfill."""
    return RP.sequence_gaps(_raw(spark, folder))


def imbalance_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Whether size imbalance foretells the mid price's move over the next minute, per product."""
    return RP.imbalance_signal(_loaded(spark, folder))


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How late feature messages arrive, to choose how long closed candles wait for them."""
    decoded = FT.decode_feature_messages(_messages(spark, folder), keep=["broker_ts"])
    return RP.arrival_delays(FT.load_features(decoded, keep=["broker_ts"]))


def feed_schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and value types by the day they first came, to notice when the exchange changes its messages."""
    return RP.schema_changes(_raw(spark, folder))


def spread_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of the spread per product and day from a kept table of summaries, to which each day's load adds its own."""
    messages, out = _messages(spark, folder), TB.run_folder(spark, "spread_sketches")
    for day, arrived in _days(messages):
        rows = FT.load_features(FT.decode_feature_messages(messages.where(arrived)))
        TB.write_load(RP.spread_sketches(rows), out, str(day), [], ["symbol", "date"])
    return RP.spread_quantiles(TB.read_loads(spark, out, "symbol string, date date, quotes long, sketch binary, batch string"))


# ---------------------------------------------------------------- series


def live_tick_check(spark: SparkSession, folder: str) -> DataFrame:
    """Live ticks beside the market quote in force when they arrived, to find stale or wrong prices."""
    ticks = LV.live_ticks(_enriched(spark, folder), keep=["msg_id", "broker_ts"]).select("msg_id", "symbol", "price", "broker_ts")
    quotes = SR.quotes_by_time(_loaded(spark, folder))
    return SR.check_live_ticks(TB.staged(ticks, "live_ticks"), TB.staged(quotes, "quotes"))


def volume_bars(spark: SparkSession, folder: str, volume: int = 100) -> DataFrame:
    """Price bars of equal quoted volume from raw frames, so that busy periods get more bars."""
    quotes = SR.priced_quotes(FT.usable_quotes(FR.flatten_tickers(_raw(spark, folder))))
    return SR.volume_bars(TB.staged(quotes, "priced_quotes"), volume)


def bad_tick_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks of the raw frames, flagged where the price lies far from the ticks around it, so that candles can leave them out."""
    quotes = SR.priced_quotes(FT.usable_quotes(FR.flatten_tickers(_raw(spark, folder))))
    return SR.flag_bad_ticks(TB.staged(quotes, "priced_quotes"))


def gap_filled_candles(spark: SparkSession, folder: str, width: str = "1m") -> DataFrame:
    """Candles with a row for every minute, for charts and models that need one."""
    candles = C.candles(_loaded(spark, folder, keep_nulls=True), width, keep_nulls=True)
    return SR.gap_filled(TB.staged(candles, "candles"), width)


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How closely the mid prices of every two products move together from minute to minute."""
    mids = TB.staged(SR.minute_mids(_loaded(spark, folder)), "minute_mids")
    return SR.return_correlations(TB.staged(SR.gap_filled(mids), "minute_mids"))


def move_forecast(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2025, 11, 5)) -> DataFrame:
    """The probability that a product's mid price rises within a minute, for quotes from the cutoff (UTC) on."""
    outcomes = TB.staged(RP.quote_outcomes(_loaded(spark, folder)), "quote_outcomes")
    start = int(cutoff.replace(tzinfo=dt.timezone.utc).timestamp()) * RP.SECOND_NS
    return FC.forecast_moves(outcomes, start, 60 * RP.SECOND_NS)
