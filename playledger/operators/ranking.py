"""Ranking and top-N selection over a table or within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.joins import join_skewed

TIE_SALTS = 256


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first n rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so even a huge group shuffles at most n rows
    from each task. This holds for n up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row of each group in the given order."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def number_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, item_col: str, rank_col: str
) -> DataFrame:
    """Rank the items of each group from 1 by descending count, breaking ties arbitrarily but deterministically.

    Items are numbered within salted buckets of equal count, and only the bucket sizes are
    accumulated per group. Counts that sum to n have at most sqrt(2n) distinct values.
    """
    bucket_keys = [*keys, count_col, "_salt"]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(item_col), F.lit(TIE_SALTS)))
    cumulative_window = Window.partitionBy(*keys).orderBy(F.desc(count_col), "_salt")
    bucket_sizes = salted.groupBy(bucket_keys).agg(F.count("*").alias("_size"))
    offsets = bucket_sizes.select(
        *bucket_keys,
        (F.sum("_size").over(cumulative_window) - F.col("_size")).alias("_ahead"),
    )
    rank = F.col("_ahead") + F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy(item_col)
    )
    return join_skewed(salted, offsets, bucket_keys).select(
        *df.columns, rank.alias(rank_col)
    )


def latest_with_ties(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return all rows with their group's latest timestamp, treating null as the latest.

    A ranking window over the group would send all its ties to one task, so the latest timestamps are
    aggregated and joined back instead. Only the latest rows of each partition take part in that join,
    and Spark selects them before the shuffle.
    """
    latest_times = df.groupBy(*keys).agg(
        F.when(F.every(F.isnotnull(time_col)), F.max(time_col)).alias(time_col)
    )
    partition_rank = F.rank().over(
        Window.partitionBy(*keys, "_task").orderBy(F.desc_nulls_first(time_col))
    )
    ranked = df.withColumn("_task", F.spark_partition_id()).withColumn(
        "_place", partition_rank
    )
    return join_skewed(
        ranked.filter("_place = 1").drop("_task", "_place"),
        latest_times,
        [*keys, time_col],
        "left_semi",
    )
