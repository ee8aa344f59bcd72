"""Expressions for UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert these values through the session time zone and
return wrong results at daylight-saving transitions. The expressions here avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ'{timestamp.isoformat(' ')}'")


def from_epoch_millis(millis: Column) -> Column:
    """Convert milliseconds since the Unix epoch to a timestamp."""
    return F.timestamp_add("MILLISECOND", millis, timestamp_literal(EPOCH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from start to end, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def truncate_to_day(col_name: str) -> Column:
    """Return the date of a timestamp column."""
    return F.col(col_name).cast("date")


def truncate_to_week(col_name: str) -> Column:
    """Truncate a timestamp column to the Monday of its week."""
    return F.trunc(truncate_to_day(col_name), "week")


def truncate_to_hour(col_name: str, bucket_hours: int = 1) -> Column:
    """Truncate a timestamp column to the hour, or to a multiple of ``bucket_hours`` hours after midnight."""
    midnight = truncate_to_day(col_name).cast("timestamp_ntz")
    return F.timestamp_add(
        "HOUR",
        F.expr(f"hour(`{col_name}`) div {bucket_hours} * {bucket_hours}"),
        midnight,
    )


def is_weekday(col_name: str) -> Column:
    """Return true for Monday through Friday."""
    return F.weekday(col_name) < 5
