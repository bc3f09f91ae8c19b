"""The exchange-time rule used when feature rows are loaded into the table.

Exchange times arrive as text with up to nine fraction digits.  Spark
timestamps keep microseconds, which is enough for bucketing but not for
ordering ticks inside a bucket, so the exact epoch nanoseconds are carried in a
separate BIGINT column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After normalisation the text must be exactly this shape.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def normalise_time_text(s: Column) -> Column:
    """Replace the first 'T' by a space and delete the first 'Z'."""
    s = F.regexp_replace(s, r"^([^T]*)T", "$1 ")
    return F.regexp_replace(s, r"^([^Z]*)Z", "$1")


def parse_exchange_time(s: Column) -> tuple[Column, Column]:
    """Return ``(exchange_ts, exchange_ts_ns)`` for exchange-time text, both null when the rule fails.

    ``exchange_ts`` is the instant truncated to microseconds (UTC) and
    ``exchange_ts_ns`` its exact epoch nanoseconds, the fraction right-padded
    to nine digits.  The date and time must be valid (no 24:00, no Feb 30).
    """
    return exchange_time(*second_and_fraction(normalise_time_text(s)))


def second_and_fraction(norm: Column) -> tuple[Column, Column]:
    """Epoch seconds and nine fraction digits of normalised exchange-time text, both null when its shape is wrong."""
    ok = norm.rlike(TIME_SHAPE)
    seconds = F.try_to_timestamp(F.concat(F.substring(norm, 1, 19), F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(ok, F.unix_seconds(seconds)), F.when(ok, F.rpad(F.substring(norm, 21, 9), 9, "0"))


def exchange_time(seconds: Column, fraction: Column) -> tuple[Column, Column]:
    """``(exchange_ts, exchange_ts_ns)`` from what ``second_and_fraction`` gives."""
    ns = F.try_add(F.try_multiply(seconds, F.lit(1_000_000_000)), fraction.cast("bigint"))
    micros = F.when(ns.isNotNull(), seconds * F.lit(1_000_000) + F.substring(fraction, 1, 6).cast("bigint"))
    return F.timestamp_micros(micros), ns


def utc_date(ts: Column) -> Column:
    """UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of an instant's UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_hour_of_day(ts: Column) -> Column:
    """0 to 23, in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")
