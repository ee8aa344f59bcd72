"""Restrict incremental processing to the dates affected by new rows."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.times import truncate_to_day

MAX_DAY_RANGES = 32


def collect_distinct_dates(df: DataFrame, time_col: str) -> list[date]:
    """Collect a timestamp column's distinct dates. The result size is bounded by the date range, not the row count."""
    return sorted(
        row[0]
        for row in df.select(truncate_to_day(time_col)).dropna().distinct().collect()
    )


def with_adjacent_days(
    days: Collection[date], *, before: bool = True, after: bool = True
) -> list[date]:
    """Return the given days plus, by default, the day before and the day after each."""
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-before, after + 1)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


def on_days(time_col: str, days: Collection[date]) -> Column:
    """Return a predicate matching exactly the rows whose date or timestamp falls on one of the given days."""
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(days))
    return F.expr(
        f"CAST(`{time_col}` AS date) IN ({date_literals})" if days else "false"
    )


def overlaps_days(start_col: str, end_col: str, days: Collection[date]) -> Column:
    """Return a predicate matching every row whose range from ``start_col`` to ``end_col`` includes one of the days.

    The predicate is a short list of ranges that can be pushed down to Parquet statistics. If the days
    need more than ``MAX_DAY_RANGES`` ranges, the closest ranges are merged and some extra rows may match.
    """
    sorted_days = sorted(days)
    gaps = [
        (later - earlier, earlier, later)
        for earlier, later in zip(sorted_days, sorted_days[1:])
    ]
    largest_gaps = [
        gap
        for gap in sorted(gaps, reverse=True)[: MAX_DAY_RANGES - 1]
        if gap[0].days > 1
    ]
    starts = sorted_days[:1] + sorted(later for _, _, later in largest_gaps)
    ends = sorted(earlier for _, earlier, _ in largest_gaps) + sorted_days[-1:]
    ranges = [
        f"(`{end_col}` >= DATE'{start}' AND `{start_col}` <= DATE'{end}')"
        for start, end in zip(starts, ends)
    ]
    return F.expr(" OR ".join(ranges) or "false")
