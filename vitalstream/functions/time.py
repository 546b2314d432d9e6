"""Event-time and label expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The documented text form of a reading's created value: yyyy-MM-dd HH:mm:ss.
CREATED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Archive labels: yyyy-MM-dd_HH-mm-ss.
LABEL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def utc_wall_time(text: Column, pattern: str = CREATED_PATTERN, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp of a zone-less wall-time text read in UTC; null unless the
    text matches ``pattern`` exactly and is a real date and time."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(fmt + " XXX"))
    return F.when(F.coalesce(text.rlike(pattern), F.lit(False)), parsed)


# Largest epoch milliseconds a timestamp holds (9999-12-31 23:59:59.999 UTC).
MAX_EPOCH_MILLIS = 253402300799999


def event_time_from_created(created: Column | str) -> Column:
    """Event time of a reading: ``yyyy-MM-dd HH:mm:ss`` read in UTC, or an
    all-digit text taken as epoch milliseconds, else null.

    Digit texts beyond the timestamp range give null instead of overflowing.
    """
    created = F.col(created) if isinstance(created, str) else created
    ms = created.try_cast("bigint")
    in_range = created.rlike(r"^[0-9]+\z") & (ms <= F.lit(MAX_EPOCH_MILLIS))
    millis = F.when(F.coalesce(in_range, F.lit(False)), F.timestamp_millis(ms))
    return F.coalesce(utc_wall_time(created), millis)


def epoch_millis(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts)


def window_start_millis(ts: Column | str, length_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``, in epoch ms."""
    ms = epoch_millis(ts)
    return ms - F.pmod(ms, F.lit(length_ms))


def utc_label(ts: Column, fmt: str = "yyyy-MM-dd_HH-mm-ss") -> Column:
    """Format a timestamp in UTC whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def label_time(label: Column) -> Column:
    """Timestamp of an archive label ``yyyy-MM-dd_HH-mm-ss`` read in UTC."""
    return utc_wall_time(label, LABEL_PATTERN, "yyyy-MM-dd_HH-mm-ss")
