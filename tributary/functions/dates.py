"""Date and time expressions.

All times are zone-free wall-clock values (``timestamp_ntz``), so results do
not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order times are text in exactly this form; anything else has no date.
ORDER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Audit stamps are ISO text with microseconds, e.g. 2026-04-30T23:58:45.716246.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def order_time(text: Column) -> Column:
    """Order time text ``yyyy-MM-dd HH:mm:ss`` as a timestamp; null for any other text."""
    return F.when(text.rlike(ORDER_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def order_date(text: Column) -> Column:
    """Date of an order time text; null (failing every date condition) for malformed text."""
    return F.to_date(order_time(text))


def parse_iso(text: Column) -> Column:
    """ISO timestamp text as ``timestamp_ntz``; null when malformed."""
    return text.try_cast("timestamp_ntz")


def iso_text(ts: Column) -> Column:
    """A timestamp as ISO text with microseconds."""
    return F.date_format(ts, ISO_FORMAT)


def partition_parts(ts: Column) -> list[Column]:
    """Zero-padded ``year``, ``month``, ``day`` text of a timestamp."""
    return [
        F.date_format(ts, "yyyy").alias("year"),
        F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"),
    ]


def ts_literal(value: dt.datetime) -> Column:
    """A Python datetime as a ``timestamp_ntz`` literal, independent of time
    zones; an aware datetime is first converted to UTC wall-clock time."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def day_text_bound(day: dt.date) -> Column:
    """``yyyy-MM-dd`` text of a day: every valid order time on or after the day sorts
    at or above it, so a text comparison can be pushed into the Parquet scan."""
    return F.lit(day.isoformat())
