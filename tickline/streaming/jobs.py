"""Long-running jobs as Structured Streaming queries.

Every job takes a streaming DataFrame with the topic's columns (see
``tickline.sources.transport``) and output locations, and returns the
started ``StreamingQuery`` objects.  Progress lives in each query's own
checkpoint, so a stopped or failed job resumes where it left off:

* plain appends use the file sink, which commits each micro-batch exactly once;
* jobs that sort their output use ``foreachBatch`` and write each micro-batch to
  folders of its own, so a replayed one rewrites its files instead of adding rows.

Nothing is dropped for being late: candles are kept mergeable, so a late row
lands in its own bucket.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickline.functions.timestamps import normalise_time_text, second_and_fraction, utc_date
from tickline.operators import candles as C
from tickline.operators import features as FT
from tickline.operators import frames as FR
from tickline.operators import live as LV
from tickline.sources import tables as TB
from tickline.schemas import CANDLE_COLUMNS, FEATURE_TABLE_COLUMNS, MEASURES
from tickline.sources import transport as TR
from tickline.sources.loads import exists, read_folders

FEATURE_CHECKPOINT_INTERVAL = {"processingTime": "10 seconds"}
ARCHIVE_FILE_ROWS = 500


def ingest(
    frames: DataFrame,
    archive_path: str,
    routed_path: str,
    checkpoint_root: str,
    exchange: str,
    trigger: dict | None = None,
    kafka: dict | None = None,
):
    """Archive every non-empty frame and publish gated frames keyed by product: two queries, two checkpoints.

    The archive is partitioned by exchange/year/month/day/hour of each frame's
    own UTC ingest time (broker time when the source has it), at most 500 rows
    per file.  Routed frames go to ``routed_path`` as files, or to Kafka with
    idempotent, all-acknowledged, lz4 delivery when ``kafka`` gives
    ``bootstrap_servers`` and ``topic``.
    """
    ingest_time = F.col("broker_ts") if "broker_ts" in frames.columns else F.current_timestamp()
    records = FR.with_archive_keys(FR.archive_records(frames, exchange, ingest_time=ingest_time))
    archive = TR.write_files(
        records,
        archive_path,
        os.path.join(checkpoint_root, "archive"),
        trigger,
        partition_by=["exchange", "year", "month", "day", "hour"],
        max_records_per_file=ARCHIVE_FILE_ROWS,
        query_name=None,
    )
    routed = FR.route_frames(frames.select("value"), keep=[])
    if kafka:
        route = TR.write_kafka(routed, kafka["bootstrap_servers"], kafka["topic"], os.path.join(checkpoint_root, "routed"), trigger)
    else:
        route = TR.write_files(routed, routed_path, os.path.join(checkpoint_root, "routed"), trigger)
    return [archive, route]


def feature_stream(frames: DataFrame, topic_path: str, checkpoint: str, trigger: dict | None = None, kafka: dict | None = None):
    """One compact JSON feature message per usable ticker of every frame; a narrow, stateless query."""
    messages = FT.encode_features_json(FT.frames_to_features(frames.select("value")))
    trigger = trigger or FEATURE_CHECKPOINT_INTERVAL
    if kafka:
        return TR.write_kafka(messages, kafka["bootstrap_servers"], kafka["topic"], checkpoint, trigger)
    return TR.write_files(messages, topic_path, checkpoint, trigger)


class SharedTopic:
    """A feature topic that several loads take from one stream, which reads and decodes each micro-batch once for all of them.

    Give it to the loads in place of the messages, then ``start`` it: its
    checkpoint and trigger are those of all its loads.
    """

    def __init__(self, messages: DataFrame):
        self.messages, self.loads = messages, []

    def start(self, checkpoint: str, trigger: dict | None = None):
        def load_batch(batch: DataFrame, batch_id: int) -> None:
            key = TR.batch_key(batch, batch_id)
            # Every load writes several outputs from the micro-batch; read and decode it once.
            batch.persist()
            try:
                if len(self.loads) > 1:
                    # Loads that start together on an empty cache would each decode what the others have not cached yet.
                    batch.count()
                rows, rejects = FT.split_feature_load(batch)
                # The loads' many short stages leave cores idle, so they run side by side.
                with ThreadPoolExecutor(len(self.loads)) as pool:
                    running = [pool.submit(inheritable_thread_target(batch.sparkSession)(load), rows, rejects, key) for load in self.loads]
                for load in running:
                    load.result()
            finally:
                batch.unpersist()

        return (
            FT.decode_once(self.messages).writeStream.foreachBatch(load_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or FEATURE_CHECKPOINT_INTERVAL))
            .start()
        )


def _start_load(messages: DataFrame | SharedTopic, load: Callable[[DataFrame, DataFrame, str], None], checkpoint: str | None, trigger: dict | None):
    """Start a load of its own stream, or add it to those of a shared topic."""
    topic = messages if isinstance(messages, SharedTopic) else SharedTopic(messages)
    topic.loads.append(load)
    return None if topic is messages else topic.start(checkpoint, trigger)


def feature_table_load(messages: DataFrame | SharedTopic, table_path: str, rejects_path: str, checkpoint: str | None = None, trigger: dict | None = None):
    """Load the feature topic into the date-partitioned feature table; unloadable messages go to ``rejects_path``."""

    def load(rows: DataFrame, rejects: DataFrame, key: str) -> None:
        TB.write_feature_table(rows, table_path, load=key)
        TB.write_load(rejects, rejects_path, key, [], ["broker_ts"])

    return _start_load(messages, load, checkpoint, trigger)


def candle_stream(messages: DataFrame | SharedTopic, candles_root: str, rejects_path: str, checkpoint: str | None = None, trigger: dict | None = None):
    """Keep the four candle tables current from the feature topic, late rows included.

    Each micro-batch adds its own candles, with the order keys of open and
    close, and reading the tables merges them. So a batch costs the same
    however many came before, a late row counts in its own bucket, and a
    replayed batch overwrites only its own candles.
    """

    def load(rows: DataFrame, rejects: DataFrame, key: str) -> None:
        TB.write_candle_tables(C.partials_all_widths(rows), candles_root, load=key)
        TB.write_load(rejects, rejects_path, key, [], ["broker_ts"])

    return _start_load(messages, load, checkpoint, trigger)


def live_relay(enriched: DataFrame, subject_path: str, checkpoint: str, trigger: dict | None = None, publisher=None, subject: str = "ticks.live"):
    """Validate enriched ticks and publish one nine-field JSON live tick per valid message.

    Invalid messages are skipped.  With ``publisher`` (a factory of
    ``transport.Publisher``) messages go out from the executors on
    ``subject``; otherwise they are appended as files under ``subject_path``.
    """
    ticks = LV.encode_live_ticks(LV.live_ticks(enriched.select("value"), keep=[]))
    if publisher is not None:
        return TR.foreach_publisher(ticks, publisher, subject, checkpoint, trigger)
    return TR.write_files(ticks, subject_path, checkpoint, trigger or {"processingTime": "1 second"})


def closed_candles(messages: DataFrame, width: str, lateness: str, sink_path: str, checkpoint: str, trigger: dict | None = None):
    """Emit each candle when its bucket closes, and again, with a higher revision, when late rows change it.

    A bucket is closed once the latest exchange time seen is ``lateness`` (an
    interval such as '10 seconds') past its end. Nothing is dropped: the last
    revision of a closed bucket covers all of its rows that have arrived. The
    candles so far, and each batch's latest time, are kept beside the sink.
    """
    seconds = C.WIDTHS[width]
    partials_path, clock_path = f"{sink_path}-partials", f"{sink_path}-clock"
    slack = F.expr(f"INTERVAL {lateness}")

    def clock(spark: SparkSession, key: str) -> Row:
        """The latest exchange time seen up to a batch, and since when buckets may have been open then."""
        seen = spark.read.schema("latest timestamp").parquet(f"{clock_path}/{key}")
        return seen.select("latest", utc_date(F.col("latest")).alias("day"), utc_date(F.col("latest") - slack - F.expr(f"INTERVAL {seconds} SECONDS")).alias("open_since")).first()

    def emit_batch(batch: DataFrame, batch_id: int) -> None:
        spark, key = batch.sparkSession, TR.batch_key(batch, batch_id)
        query = key.rsplit("-", 1)[0]
        # The candles and the clock both need the rows; read and decode them once.
        rows = FT.load_features(FT.decode_feature_messages(batch)).persist()
        own = C.partial_candles(rows, seconds).withColumn("date", utc_date(F.col("ts"))).persist()
        try:
            TB.write_load(own, partials_path, key, ["date"], ["symbol", "ts"])
            # The clock only moves on, and a replay starts from the same entry of the batch before.
            before = clock(spark, f"{query}-{batch_id - 1:012d}") if batch_id > 0 else None
            latest = F.greatest(F.max("exchange_ts"), F.lit(before and before.latest).cast("timestamp"))
            rows.agg(latest.alias("latest")).write.mode("overwrite").parquet(f"{clock_path}/{key}")
            now = clock(spark, key)
            # Only dates with rows in this batch, or with buckets that it may close, are read.
            dates = {r["date"] for r in own.select("date").distinct().collect()}
            if before and before.latest:
                dates |= {before.open_since + dt.timedelta(days=i) for i in range((now.day - before.open_since).days + 1)}
            folders = [f"date={d}" for d in sorted(dates) if exists(spark, f"{partials_path}/date={d}")]
            known = read_folders(spark, partials_path, _PARTIALS, folders).where(F.col("batch").startswith(query) & (F.col("batch") <= key))
            end = F.timestamp_micros(F.unix_micros("ts") + seconds * 1_000_000) + slack
            touched = own.select("symbol", "ts", "date").where(end <= F.lit(now.latest))
            closing = known.where(end <= F.lit(now.latest))
            if before and before.latest:
                closing = closing.where(end > F.lit(before.latest))
            changed = touched.unionAll(closing.select("symbol", "ts", "date")).distinct()
            candles = C.finish(C.merge_candles(known.join(changed, ["symbol", "ts", "date"], "left_semi")))
            TB.write_load(candles.select(F.lit(width).alias("width"), *CANDLE_COLUMNS, F.lit(batch_id).cast("long").alias("revision")), sink_path, key, [], ["symbol", "ts"])
        finally:
            own.unpersist()
            rows.unpersist()

    return (
        messages.writeStream.foreachBatch(emit_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or FEATURE_CHECKPOINT_INTERVAL))
        .start()
    )


_PARTIALS = "symbol string, ts timestamp, open double, high double, low double, close double, volume double, open_key decimal(38,0), close_key decimal(38,0), date date, batch string"


def _is_late(allowed: Column) -> Column:
    return F.col("broker_ts") > F.col("exchange_ts") + allowed


def late_rows(frames: DataFrame, allowed: Column) -> DataFrame:
    """``broker_ts`` and feature-table rows of the frames that came more than ``allowed`` after their exchange time.

    These are few, so frames that are on time by their whole second are left
    out before their tickers are unpacked.
    """
    features = FT.frames_to_features(frames, keep=["broker_ts"])
    second, _ = second_and_fraction(normalise_time_text(F.col("exchange_ts")))
    features = features.where(F.col("broker_ts") > F.timestamp_seconds(second) + allowed)
    return FT.load_features(features, keep=["broker_ts"]).where(_is_late(allowed))


def resend_filter(frames: DataFrame, table_path: str, late_path: str, checkpoint_root: str, lateness: str = "1 hour", trigger: dict | None = None):
    """Load raw frames into the feature table, but for rows equal to one loaded before: two queries, two checkpoints.

    ``frames`` come in order of ``broker_ts``. A row is late if its frame came
    more than ``lateness`` after the row's exchange time. Rows are remembered
    until equal ones could only be late; late rows aren't compared but kept
    apart under ``late_path``.
    """
    allowed = F.expr(f"INTERVAL {lateness}")
    rows = FT.load_features(FT.frames_to_features(frames, keep=["broker_ts"]), keep=["broker_ts"])
    # Adding 0 makes -0 a plain 0, as states compare bytes.
    columns = [(F.col(c) + F.lit(0.0)).alias(c) if c in MEASURES else F.col(c) for c in FEATURE_TABLE_COLUMNS]
    forget = F.col("exchange_ts") + allowed + F.expr("INTERVAL 1 SECOND")
    on_time = rows.where(~_is_late(allowed)).select(*columns, forget.alias("forget_at")).withWatermark("forget_at", "0 seconds")
    # The watermark is the least of all inputs'. Arrival times are one, so that an exchange time
    # in the future makes nothing forgotten early; this input adds no rows.
    arrivals = frames.select(F.col("broker_ts").alias("forget_at")).withWatermark("forget_at", "0 seconds").where(F.col("forget_at").isNull())
    once = on_time.unionByName(arrivals, allowMissingColumns=True).dropDuplicates()

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        TB.write_feature_table(batch, table_path, load=TR.batch_key(batch, batch_id))

    # At its first start a query takes the session's shuffle partitions as the parts of its state for good.
    # Every micro-batch opens and saves each part, so there are no more of them than cores.
    conf, partitions = frames.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(partitions)
    conf.set(partitions, str(min(int(usual), frames.sparkSession.sparkContext.defaultParallelism)))
    try:
        table = (
            once.writeStream.foreachBatch(load_batch)
            .option("checkpointLocation", os.path.join(checkpoint_root, "table"))
            .trigger(**(trigger or FEATURE_CHECKPOINT_INTERVAL))
            .start()
        )
    finally:
        conf.set(partitions, usual)
    late = TR.write_files(late_rows(frames, allowed).select(*columns), late_path, os.path.join(checkpoint_root, "late"), trigger)
    return [table, late]


ALERT = "product_id string, alert string, alert_ts timestamp, last_seen timestamp"
_SPANS = "product_id string, since timestamp, last_seen timestamp, alerted boolean, alerted_before boolean, silent boolean, next timestamp"


def silence_alerts(frames: DataFrame, products: DataFrame, alerts_path: str, checkpoint: str, silence_seconds: int = 300, trigger: dict | None = None):
    """Alert when one of ``products`` sends no ticker for more than ``silence_seconds``, and when it returns.

    ``frames`` come in order of ``broker_ts``, which is the clock. A product
    never seen counts from the first frame on. Each micro-batch leaves what it
    knows of every product beside the alerts, for the next one to start from,
    so a replayed batch writes the same alerts to the same place.
    """
    state_path = f"{alerts_path}-state"
    silence = F.expr(f"INTERVAL {silence_seconds} SECONDS")

    def alert_batch(batch: DataFrame, batch_id: int) -> None:
        spark, key = batch.sparkSession, TR.batch_key(batch, batch_id)
        clock = batch.agg(F.min("broker_ts").alias("start"), F.max("broker_ts").alias("now")).first()
        watched = products.select("product_id").distinct()
        if batch_id > 0:
            known = spark.read.schema(_SPANS).parquet(f"{state_path}/{key.rsplit('-', 1)[0]}-{batch_id - 1:012d}").where("next IS NULL")
        else:
            known = spark.createDataFrame([], "product_id string, since timestamp, last_seen timestamp, alerted boolean")
        since = F.coalesce("since", F.lit(clock.start))
        marks = watched.join(known, "product_id", "left").select("product_id", since.alias("first"), since.alias("last"), "last_seen", F.coalesce("alerted", F.lit(False)).alias("alerted"), F.lit(0).alias("turn"))
        # Within a slot as long as the silence only the first and the last ticker matter.
        slot = F.floor(F.unix_seconds("broker_ts") / silence_seconds)
        tickers = FR.flatten_tickers(batch, keep=["broker_ts"]).join(watched, "product_id", "left_semi")
        seen = tickers.groupBy("product_id", slot.alias("slot")).agg(F.min("broker_ts").alias("first"), F.max("broker_ts").alias("last"))
        spans = marks.unionAll(seen.select("product_id", "first", "last", F.col("last").alias("last_seen"), F.lit(False).alias("alerted"), F.lit(1).alias("turn")))
        after = F.lead("first").over(Window.partitionBy("product_id").orderBy("turn", "first"))
        spans = spans.withColumn("next", after)
        silent = F.coalesce(F.coalesce("next", F.lit(clock.now)) > F.col("last") + silence, F.lit(False))
        spans = spans.select("product_id", F.col("last").alias("since"), "last_seen", (F.col("alerted") | silent).alias("alerted"), F.col("alerted").alias("alerted_before"), silent.alias("silent"), "next")
        # Alerts and the next micro-batch both start from what is written here, so it is worked out once.
        spans.write.mode("overwrite").parquet(f"{state_path}/{key}")
        row = lambda alert, at: F.struct(F.lit(alert).alias("alert"), at.alias("alert_ts"))
        both = F.array(F.when(~F.col("alerted_before"), row("silent", F.col("since") + silence)), F.when(F.col("next").isNotNull(), row("back", F.col("next"))))
        alerts = spark.read.schema(_SPANS).parquet(f"{state_path}/{key}").where("silent").select("product_id", "last_seen", F.inline(F.array_compact(both)))
        TB.write_load(alerts.select("product_id", "alert", "alert_ts", "last_seen"), alerts_path, key, [], ["product_id", "alert_ts"])

    return (
        frames.writeStream.foreachBatch(alert_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or FEATURE_CHECKPOINT_INTERVAL))
        .start()
    )
