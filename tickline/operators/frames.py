"""Raw exchange frames: parsing, flattening, the ingest gate, routing and archive records.

A frame is one JSON text with ``timestamp``, ``sequence_num`` and
``events[].tickers[]``.  Frames are parsed once into Spark's VARIANT type
(``try_parse_json``), which keeps JSON types (a product id written as a number
is not a string) and never fails: malformed text gives null.  Everything here
is a narrow transformation; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.json_values import (
    bigint_rule,
    decimal_from_text,
    is_decimal_text,
    is_json_string,
    json_text,
    number_text,
    trim_ws,
)
from tickline.functions.timestamps import utc_date, utc_hour, utc_hour_of_day
from tickline.operators.staging import pin
from tickline.schemas import TICKER_DECIMALS, TICKER_FIELDS

TICKER_STRUCT = "struct<" + ", ".join(f"{f}: variant" for f in TICKER_FIELDS) + ">"
# The ticker as extracted for typing: the product id keeps its JSON type, decimals are read as text.
TICKER_TEXT_STRUCT = "struct<product_id: variant, " + ", ".join(f"{f}: string" for f in TICKER_DECIMALS) + ">"
ENVELOPE_STRUCT = "struct<timestamp: variant, sequence_num: variant, events: variant>"

STATUS_OK = "ok"
STATUS_NO_TICKER = "no_ticker"
STATUS_INVALID_JSON = "invalid_json"
STATUS_INVALID_TICKER = "invalid_ticker"


def parse_json(text: Column) -> Column:
    """Parse JSON text to VARIANT; null for empty, blank or malformed text.

    Text after a complete top-level value is ignored; single quotes and bare
    NaN are malformed.
    """
    return F.try_parse_json(text)


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def ticker_objects(event: Column) -> Column:
    """The ``tickers`` of one event as an array of ticker structs (null for non-object elements)."""
    return F.transform(F.try_variant_get(event, "$.tickers", "array<variant>"), _as_text_ticker)


def _as_text_ticker(v: Column) -> Column:
    """Ticker object with decimals as text; null when ``v`` is not an object."""
    t = F.try_variant_get(v, "$", TICKER_STRUCT)
    return F.when(t.isNotNull(), F.struct(t.getField("product_id").alias("product_id"), *[number_text(t.getField(d)).alias(d) for d in TICKER_DECIMALS]))


def _typed_ticker(t: Column) -> list[Column]:
    return [json_text(t.getField("product_id")).alias("product_id")] + [
        decimal_from_text(t.getField(d)).alias(d) for d in TICKER_DECIMALS
    ]


def parsed_envelopes(frames: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``_env``: the frame parsed once into (timestamp, sequence_num, events) VARIANTs."""
    keep = keep or []
    return frames.select(*keep, F.try_variant_get(parse_json(F.col(value_col)), "$", ENVELOPE_STRUCT).alias("_env"))


# Typed decode of a frame for flattening: every leaf as text, so numbers keep their (double) spelling.
FLAT_FRAME_SCHEMA = (
    "timestamp string, sequence_num string, events array<struct<tickers: array<struct<"
    + ", ".join(f"{f}: string" for f in TICKER_FIELDS)
    + ">>>>, _corrupt_record string"
)
_FLAT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "mode": "PERMISSIVE",
}


def _integer_text(text: Column) -> Column:
    t = trim_ws(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def frame_sequence(value: Column) -> Column:
    """A frame's sequence number where it is an integer within BIGINT, with or without tickers."""
    j = F.from_json(value, "sequence_num string, _corrupt_record string", _FLAT_OPTIONS)
    env = F.try_variant_get(parse_json(value), "$", ENVELOPE_STRUCT)
    settled = j.isNotNull() & j.getField("_corrupt_record").isNull()
    return F.when(settled, _integer_text(j.getField("sequence_num"))).otherwise(bigint_rule(env.getField("sequence_num")))


def _events_from_variant(value: Column) -> Column:
    """Fallback for frames the typed decode cannot take: the same events array, built from VARIANT."""
    events = _as_array(F.try_variant_get(parse_json(value), "$.events", "variant"))

    def one_event(e: Column) -> Column:
        tickers = F.transform(
            ticker_objects(e),
            lambda t: F.when(
                t.isNotNull(),
                F.struct(json_text(t.getField("product_id")).alias("product_id"), *[t.getField(d).alias(d) for d in TICKER_DECIMALS]),
            ),
        )
        return F.struct(tickers.alias("tickers"))

    return F.transform(events, one_event)


def flatten_tickers(frames: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per ticker object of every event of every frame.

    Carries the frame's ``timestamp`` as text (``exchange_ts``) and its
    ``sequence_num`` when it is an integer within BIGINT.  Malformed frames,
    absent or non-array ``events``/``tickers`` and non-object elements give no
    rows; an empty ticker object gives a row of nulls.  ``keep`` names input
    columns to carry along (default ``msg_id`` when present).

    Well-shaped frames are decoded by ``from_json`` with a narrow all-text
    schema, which skips every field it does not need.  A frame that schema
    cannot take (an element that is not an object, ``events`` that is not an
    array, bad JSON) is decoded again through VARIANT, element by element;
    that second path only runs for those frames.
    """
    if keep is None:
        keep = [c for c in ("msg_id",) if c in frames.columns]
    value = F.col(value_col)
    decoded = pin(frames.select(*keep, value, F.from_json(value, FLAT_FRAME_SCHEMA, _FLAT_OPTIONS).alias("_j")), ["_j"])
    j = F.col("_j")
    typed_ok = j.isNotNull() & j.getField("_corrupt_record").isNull()
    env = F.try_variant_get(parse_json(value), "$", ENVELOPE_STRUCT)
    per_frame = decoded.select(
        *keep,
        F.when(typed_ok, j.getField("timestamp")).otherwise(json_text(env.getField("timestamp"))).alias("exchange_ts"),
        F.when(typed_ok, _integer_text(j.getField("sequence_num"))).otherwise(bigint_rule(env.getField("sequence_num"))).alias("sequence_num"),
        F.when(typed_ok, j.getField("events")).otherwise(_events_from_variant(value)).alias("_events"),
    )
    per_event = per_frame.select(*keep, "exchange_ts", "sequence_num", F.explode("_events").alias("_event"))
    per_ticker = per_event.select(*keep, "exchange_ts", "sequence_num", F.explode(F.col("_event").getField("tickers")).alias("_t"))
    t = F.col("_t")
    typed = per_ticker.where(t.isNotNull()).select(
        *keep,
        "exchange_ts",
        "sequence_num",
        t.getField("product_id").alias("product_id"),
        *[decimal_from_text(t.getField(d)).alias(d) for d in TICKER_DECIMALS],
    )
    return pin(typed, TICKER_FIELDS)


def _first_ticker_variant(v: Column) -> Column:
    """``events[0].tickers[0]`` when events and tickers are arrays; null otherwise."""
    events = _as_array(F.try_variant_get(v, "$.events", "variant"))
    first_event = F.get(events, 0)
    tickers = _as_array(F.try_variant_get(first_event, "$.tickers", "variant"))
    return F.get(tickers, 0)


def _first_tickers(frames: DataFrame, value_col: str, keep: list[str]) -> DataFrame:
    """``keep`` plus ``_tv`` (first ticker VARIANT) and ``_t`` (its struct), only frames that have one."""
    staged = frames.select(*keep, _first_ticker_variant(parse_json(F.col(value_col))).alias("_tv"))
    staged = pin(staged.select(*keep, "_tv", _as_text_ticker(F.col("_tv")).alias("_t")), ["_tv", "_t"])
    return staged.where(F.col("_t").isNotNull())


def first_ticker(frames: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """The first ticker of each frame, ``events[0].tickers[0]``, typed leniently.

    Frames without a first ticker object give no row.
    """
    if keep is None:
        keep = [c for c in ("msg_id",) if c in frames.columns]
    return _first_tickers(frames, value_col, keep).select(*keep, *_typed_ticker(F.col("_t")))


def _validity(t: Column) -> Column:
    """Strict ticker check (``t`` from ``TICKER_TEXT_STRUCT``): string product id, five usable decimals."""
    ok = is_json_string(t.getField("product_id"))
    for d in TICKER_DECIMALS:
        ok = ok & decimal_from_text(t.getField(d)).isNotNull()
    return F.coalesce(ok, F.lit(False))


def _extras(tv: Column, value: Column) -> Column:
    """Every key of the ticker object besides the six model fields, values as text (JSON null -> null).

    Nested objects keep the key order they were written in: the map is read
    from the first ticker's own text.  Only when that text cannot be read is
    the VARIANT used (which orders object keys).
    """
    named = F.array(*[F.lit(f) for f in TICKER_FIELDS])
    as_written = F.from_json(F.get_json_object(value, "$.events[0].tickers[0]"), "map<string,string>")
    from_variant = F.transform_values(F.try_variant_get(tv, "$", "map<string,variant>"), lambda _, x: json_text(x))
    return F.map_filter(F.coalesce(as_written, from_variant), lambda k, _: ~F.array_contains(named, k))


def validate_tickers(frames: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """First tickers with a strict ``valid`` flag and the ``extras`` map of undeclared fields."""
    if keep is None:
        keep = [c for c in ("msg_id",) if c in frames.columns]
    return _first_tickers(frames, value_col, keep + [value_col]).select(
        *keep,
        *_typed_ticker(F.col("_t")),
        _validity(F.col("_t")).alias("valid"),
        _extras(F.col("_tv"), F.col(value_col)).alias("extras"),
    )


def _is_falsy(v: Column) -> Column:
    """Absent, null or empty (array, object, string), zero or false: the gate's "no tickers"."""
    text = json_text(v)
    k = F.schema_of_variant(v)
    return (
        v.isNull()
        | F.is_variant_null(v)
        | (F.array_size(_as_array(v)) == 0)
        | ((k == "STRING") & (text == ""))
        | (k.startswith("OBJECT") & (F.size(F.try_variant_get(v, "$", "map<string,variant>")) == 0))
        | ((k == "BOOLEAN") & (text == "false"))
        | (k.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$") & (F.try_variant_get(v, "$", "double") == 0))
    )


# A product id rendered as text could have been a JSON number, boolean, object or array when it looks like this.
_MAYBE_NOT_A_STRING = r"^(-?[0-9].*|true|false|[\[{].*)$"


def _gate_from_variant(value: Column) -> Column:
    """``struct(status, product)`` of a frame, classified through VARIANT (types and shapes kept).

    The parsed value is bound once through a one-element ``transform``, so the
    frame is parsed once however often the classification refers to it.
    """

    def classify(v: Column) -> Column:
        t = F.try_variant_get(v, "$.events[0].tickers[0]", TICKER_TEXT_STRUCT)
        env = F.try_variant_get(v, "$", "struct<events: variant>")
        e0 = F.try_variant_get(v, "$.events[0]", "struct<tickers: variant>")
        status = (
            F.when(v.isNull(), F.lit(STATUS_INVALID_JSON))
            .when(t.isNotNull(), F.when(_validity(t), F.lit(STATUS_OK)).otherwise(F.lit(STATUS_INVALID_TICKER)))
            .when(env.isNull(), F.lit(STATUS_INVALID_TICKER))
            .when(env.getField("events").isNull(), F.lit(STATUS_NO_TICKER))
            .when(e0.isNull(), F.lit(STATUS_INVALID_TICKER))
            .when(F.coalesce(_is_falsy(e0.getField("tickers")), F.lit(False)), F.lit(STATUS_NO_TICKER))
            .otherwise(F.lit(STATUS_INVALID_TICKER))
        )
        return F.struct(status.alias("status"), json_text(t.getField("product_id")).alias("product"))

    return F.get(F.transform(F.array(parse_json(value)), classify), 0)


def with_gate(frames: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_status`` and ``_product`` (the first ticker's product id as text) as the ingest gate sees the frame.

    invalid_json: not JSON.  no_ticker: an object without ``events``, or whose
    ``events[0]`` is an object with no tickers.  ok: the first ticker exists
    and is valid.  invalid_ticker: everything else (events null, empty or not
    an array, a non-object first event or ticker, a failed check).

    Most frames are settled by the narrow typed decode: the first ticker is
    there and its product id is plainly text.  Frames without a first
    ticker, malformed frames and product ids that might not be JSON strings
    are classified through VARIANT instead, which keeps JSON types.
    """
    cols = frames.columns
    value = F.col(value_col)
    decoded = pin(frames.select(*cols, F.from_json(value, FLAT_FRAME_SCHEMA, _FLAT_OPTIONS).alias("_j")), ["_j"])
    j = F.col("_j")
    first = F.get(F.get(j.getField("events"), 0).getField("tickers"), 0)
    pid = first.getField("product_id")
    settled = (
        j.isNotNull()
        & j.getField("_corrupt_record").isNull()
        & first.isNotNull()
        & pid.isNotNull()
        & ~pid.rlike(_MAYBE_NOT_A_STRING)
    )
    valid = F.lit(True)
    for d in TICKER_DECIMALS:
        valid = valid & is_decimal_text(first.getField(d))
    fast = F.struct(
        F.when(F.coalesce(valid, F.lit(False)), F.lit(STATUS_OK)).otherwise(F.lit(STATUS_INVALID_TICKER)).alias("status"),
        pid.alias("product"),
    )
    gate = F.when(F.coalesce(settled, F.lit(False)), fast).otherwise(_gate_from_variant(value))
    out = decoded.select(*cols, gate.alias("_gate"))
    return pin(out.select(*cols, F.col("_gate").getField("status").alias("_status"), F.col("_gate").getField("product").alias("_product")), ["_status", "_product"])


def frame_status(frames: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Classify every frame as ok, no_ticker, invalid_json or invalid_ticker."""
    if keep is None:
        keep = [c for c in ("msg_id",) if c in frames.columns]
    return with_gate(frames.select(*keep, value_col), value_col).select(*keep, F.col("_status").alias("status"))


def frame_rejects(frames: DataFrame, value_col: str = "value") -> DataFrame:
    """Frames that failed parsing or validation, with the reason; no_ticker frames are not reported."""
    gated = with_gate(frames.select("msg_id", "broker_ts", value_col), value_col)
    return (
        gated.select("msg_id", "broker_ts", F.col("_status").alias("reason"), F.col(value_col).alias("value"))
        .where(F.col("reason").isin(STATUS_INVALID_JSON, STATUS_INVALID_TICKER))
    )


def frame_status_hourly(frames: DataFrame, time_col: str = "broker_ts", value_col: str = "value") -> DataFrame:
    """Frames per UTC hour and gate status; a hash aggregate with map-side combine."""
    gated = with_gate(frames.select(time_col, value_col), value_col)
    return (
        gated.select(utc_hour(F.col(time_col)).alias("hour"), F.col("_status").alias("status"))
        .groupBy("hour", "status")
        .agg(F.count(F.lit(1)).alias("frames"))
    )


def route_frames(frames: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Gate and key: frames whose first ticker is valid, keyed by that ticker's product id as written."""
    if keep is None:
        keep = [c for c in ("msg_id",) if c in frames.columns]
    gated = with_gate(frames.select(*keep, value_col), value_col)
    return (
        gated.where(F.col("_status") == STATUS_OK)
        .select(*keep, F.col("_product").alias("key"), F.col(value_col).alias("value"))
    )


def typed_tickers(frames: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """``keep`` plus ``tickers``: all ticker objects of a frame as ``struct(is_string, product_id, five decimal texts)``.

    The narrow typed decode serves every frame whose product ids are plainly
    text; a frame it cannot take, or with a product id that might be a JSON
    number, boolean or object, is read through VARIANT, which keeps types.
    """
    keep = keep or []
    value = F.col(value_col).alias("_text")
    decoded = pin(frames.select(*keep, value, F.from_json(value_col, FLAT_FRAME_SCHEMA, _FLAT_OPTIONS).alias("_j")), ["_j"])
    j = F.col("_j")
    events = F.coalesce(j.getField("events"), F.array())
    plain = F.flatten(
        F.transform(
            events,
            lambda e: F.transform(
                F.filter(F.coalesce(e.getField("tickers"), F.array()), lambda t: t.isNotNull()),
                lambda t: F.struct(
                    t.getField("product_id").isNotNull().alias("is_string"),
                    t.getField("product_id").alias("product_id"),
                    *[t.getField(d).alias(d) for d in TICKER_DECIMALS],
                ),
            ),
        )
    )
    fits = j.isNotNull() & j.getField("_corrupt_record").isNull()
    read = pin(decoded.select(*keep, "_text", fits.alias("_fits"), plain.alias("_plain")), ["_fits", "_plain"])
    ambiguous = F.exists("_plain", lambda t: t.getField("product_id").rlike(_MAYBE_NOT_A_STRING))
    settled = F.col("_fits") & ~F.coalesce(ambiguous, F.lit(False))
    slow_events = F.coalesce(F.try_variant_get(parse_json(F.col("_text")), "$.events", "array<variant>"), F.array().cast("array<variant>"))
    slow = F.flatten(
        F.transform(
            slow_events,
            lambda e: F.transform(
                F.filter(F.coalesce(ticker_objects(e), F.array().cast("array<" + TICKER_TEXT_STRUCT + ">")), lambda t: t.isNotNull()),
                lambda t: F.struct(
                    is_json_string(t.getField("product_id")).alias("is_string"),
                    json_text(t.getField("product_id")).alias("product_id"),
                    *[t.getField(d).alias(d) for d in TICKER_DECIMALS],
                ),
            ),
        )
    )
    tickers = F.when(F.coalesce(settled, F.lit(False)), F.col("_plain")).otherwise(slow)
    return pin(read.select(*keep, tickers.alias("tickers")), ["tickers"])


#: Product lists up to this length are compared where the frames are read; longer ones are joined.
LISTED_PRODUCTS = 10_000


def select_products(frames: DataFrame, products: DataFrame, value_col: str = "value") -> DataFrame:
    """Frames carrying ticker data for any of ``products`` (exact match on string product ids).

    ``products`` has a ``product_id`` column and may be of any length.
    """
    columns = frames.columns
    tickers = typed_tickers(frames, value_col, keep=columns)
    ids = F.array_compact(F.array_distinct(F.transform("tickers", lambda t: F.when(t.getField("is_string"), t.getField("product_id")))))
    listed = [r[0] for r in products.select("product_id").where("product_id IS NOT NULL").distinct().limit(LISTED_PRODUCTS + 1).collect()]
    if len(listed) <= LISTED_PRODUCTS:
        return tickers.where(F.exists(ids, lambda i: i.isin(listed))).select(*columns)
    # A frame naming several products matches several times; one row per msg_id stays.
    named = tickers.select(*columns, F.explode(ids).alias("_pid"))
    return named.join(products.select(F.col("product_id").alias("_pid")), "_pid", "left_semi").select(*columns).dropDuplicates(["msg_id"])


def archive_records(frames: DataFrame, exchange: str, ingest_time: Column | None = None, value_col: str = "value") -> DataFrame:
    """Archive records: ingest time, constant exchange name and the verbatim payload.

    Only the exact empty string is dropped; blank and malformed text is kept.
    ``ingest_time`` defaults to the processing time.
    """
    if ingest_time is None:
        ingest_time = F.current_timestamp()
    return frames.where(F.col(value_col) != F.lit("")).select(
        ingest_time.alias("ingest_time"), F.lit(exchange).alias("exchange"), F.col(value_col).alias("payload")
    )


def with_archive_keys(records: DataFrame, time_col: str = "ingest_time") -> DataFrame:
    """Add UTC year, month, day and hour of each record's own ingest time (the archive directory keys)."""
    t = F.col(time_col)
    return records.select(
        "*",
        F.year(utc_date(t)).alias("year"),
        F.month(utc_date(t)).alias("month"),
        F.dayofmonth(utc_date(t)).alias("day"),
        utc_hour_of_day(t).alias("hour"),
    )
