"""Lead, lag and as-of joins over ordered groups that may be too large for one task.

A plain window sends a whole group to one task, and a shared account can hold a third of all
events. These operators split each group into consecutive buckets that are sorted in parallel;
only the rows at bucket boundaries are shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playledger.functions.times import truncate_to_hour, seconds_between
from playledger.operators.joins import find_hot_keys, join_skewed


def adaptive_time_buckets(df: DataFrame, keys: Sequence[str], time_col: str) -> Column:
    """Bucket timestamps by hour, or by second where a sketch identifies the (group, hour) pair as a hot key."""
    hour = truncate_to_hour(time_col)
    group_hour_hash = F.xxhash64(*keys, hour)
    is_hot = group_hour_hash.isin(
        [row.item for row in find_hot_keys(df, group_hour_hash)]
    )
    second_of_hour = F.floor(seconds_between(hour, F.col(time_col))).cast("int")
    return F.timestamp_add("SECOND", F.when(is_hot, second_of_hour).otherwise(0), hour)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
) -> DataFrame:
    """Add ``next_<value_col>``, the value from the next row in the group.

    ``order_by`` must be unique within a group, and ``bucket`` must be non-decreasing in that order.
    """
    return _with_offset_values(
        df, keys, order_by, bucket, value_col, {f"next_{value_col}": 1}
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
) -> DataFrame:
    """Add ``previous_<value_col>``, the value from the previous row. See ``with_next`` for the requirements."""
    return _with_offset_values(
        df, keys, order_by, bucket, value_col, {f"previous_{value_col}": -1}
    )


def with_following(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
    n: int,
) -> DataFrame:
    """Add ``following``, an array of the next n values that is padded with nulls at the end of the group."""
    offsets = {f"_ahead_{offset}": offset for offset in range(1, n + 1)}
    with_leads = _with_offset_values(df, keys, order_by, bucket, value_col, offsets)
    return with_leads.select(*df.columns, F.array(*offsets).alias("following"))


def join_asof_bidirectional(
    left: DataFrame, right: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Perform a backward and forward as-of join on the numeric ``position_col``, bucketed by its floor.

    Each left row gets ``below`` and ``above``: the nearest right row in its group at or below it and the nearest
    above it, as structs of the non-key columns, or null. Right rows must have distinct positions within a group.
    """
    right_struct = F.struct(
        position_col,
        *(name for name in right.columns if name not in (*keys, position_col)),
    )
    combined = left.unionByName(
        right.select(*keys, position_col, right_struct.alias("_point")),
        allowMissingColumns=True,
    )
    combined = combined.withColumn("_slice", F.floor(position_col))
    bucket_keys = [*keys, "_slice"]

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    cross_bucket_matches = (
        combined.groupBy(bucket_keys)
        .agg(F.min("_point").alias("_first"), F.max("_point").alias("_last"))
        .select(
            *bucket_keys,
            F.expr("lag(_last) IGNORE NULLS").over(group_window).alias("_before"),
            F.expr("lead(_first) IGNORE NULLS").over(group_window).alias("_after"),
        )
    )
    bucket_window = Window.partitionBy(bucket_keys).orderBy(
        position_col, F.isnull("_point")
    )
    in_bucket_matches = combined.withColumns(
        {
            "below": F.expr("lag(_point) IGNORE NULLS").over(bucket_window),
            "above": F.expr("lead(_point) IGNORE NULLS").over(bucket_window),
        }
    ).filter(F.isnull("_point"))
    return join_skewed(in_bucket_matches, cross_bucket_matches, bucket_keys).select(
        *left.columns,
        F.coalesce("below", "_before").alias("below"),
        F.coalesce("above", "_after").alias("above"),
    )


def _with_offset_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
    offsets: Mapping[str, int],
) -> DataFrame:
    """Compute lead/lag values per bucket, then resolve cross-bucket offsets in a second pass over the boundary rows."""
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    farthest_offset = max(offsets.values(), key=abs)

    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lead(value_col, offset).over(window)
            for name, offset in offsets.items()
        }

    def crosses_boundary(offset: int) -> Column:
        return F.lead(F.lit(False), offset, True).over(bucket_window)

    boundary_flags = {
        "_open": crosses_boundary(farthest_offset),
        "_sought": crosses_boundary(-farthest_offset),
    }
    flagged = df.withColumn("_slice", bucket).withColumns(
        {**build_offset_columns(bucket_window), **boundary_flags}
    )
    boundary_rows = (
        flagged.filter("_open OR _sought")
        .withColumns(build_offset_columns(group_window))
        .filter("_open")
    )
    return (
        flagged.filter("NOT _open")
        .unionByName(boundary_rows)
        .drop("_slice", *boundary_flags)
    )
