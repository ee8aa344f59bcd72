"""Partitioning and clustering on write, and date-based pruning on read."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.constraints import REJECTION
from playledger.operators.days import collect_distinct_dates, on_days, overlaps_days
from playledger.schemas import TableSpec

OUTCOME = "outcome"
MONTH = "part_month"
DAY = "part_day"
KEPT, REJECTED = "kept", "rejected"
COMPRESSION = "zstd"
# Each task writes one file per month in its data. Above this many months, the files get too small.
MAX_MONTHS_PER_TASK = 24


def added_columns(spec: TableSpec) -> dict[str, str]:
    """Return the names and types of the columns that ``distribute`` adds."""
    day_columns = {DAY: "date"} if spec.dated_by else {}
    return {
        **day_columns,
        OUTCOME: "string",
        **({MONTH: "int"} if spec.clustered else {}),
    }


def spans_many_months(df: DataFrame, time_column: str) -> bool:
    """Return whether unordered rows span so many months that a shuffle is needed to avoid small files."""
    return (
        len({(day.year, day.month) for day in collect_distinct_dates(df, time_column)})
        > MAX_MONTHS_PER_TASK
    )


def distribute(
    df: DataFrame, spec: TableSpec, *, gather: bool | None = None
) -> DataFrame:
    """Add partition and day columns to validated rows.

    With ``gather``, the default for clustered tables, rows are also rebalanced by day to produce
    well-sized files covering few days each. Spark splits a day that is too large for one file.
    """
    gather = spec.clustered if gather is None else gather
    is_valid = f"{REJECTION} IS NULL"
    day = f"IF({is_valid}, CAST(`{spec.dated_by}` AS date), NULL)"
    exprs = {
        OUTCOME: f"IF({is_valid}, '{KEPT}', '{REJECTED}')",
        MONTH: f"year({day}) * 100 + month({day})",
        DAY: day,
    }
    labelled_df = df.withColumns(
        {name: F.expr(exprs[name]) for name in added_columns(spec)}
    )
    return labelled_df.hint("rebalance", *_day_columns(spec)) if gather else labelled_df


def write_parquet(
    df: DataFrame, spec: TableSpec, folder: str, *, all_kept: bool
) -> None:
    """Write the output of ``distribute`` to a new folder. ``all_kept`` (no rejected rows) skips the sort by outcome."""
    partition_columns = [MONTH] if spec.clustered else []
    if all_kept:
        df = df.drop(OUTCOME)
        folder = f"{folder}/{OUTCOME}={KEPT}"
    else:
        partition_columns.insert(0, OUTCOME)
    sort_columns = [*partition_columns, *_day_columns(spec)]
    sorted_df = df.sortWithinPartitions(sort_columns) if sort_columns else df
    sorted_df.write.partitionBy(partition_columns).parquet(
        folder, compression=COMPRESSION
    )


def day_filter(spec: TableSpec, days: Collection[date]) -> Column:
    """Build a predicate for the given days of a ``dated_by`` table that allows partition and row group pruning."""
    day_predicate = overlaps_days(DAY, DAY, days) & on_days(DAY, days)
    months = sorted({day.year * 100 + day.month for day in days})
    return (
        day_predicate & F.col(MONTH).isin(months) if spec.clustered else day_predicate
    )


def _day_columns(spec: TableSpec) -> list[str]:
    return [DAY] if spec.dated_by else []
