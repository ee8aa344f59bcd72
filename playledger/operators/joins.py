"""Joins that preserve parallelism when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playledger.operators.sizes import broadcast_limit, is_small
from playledger.session import materialize, materialize_with_metrics

# A key with at least this share of the rows is salted, so there are at most 200 such keys.
HOT_KEY_SHARE = 0.005
SALTS_PER_PARTITION = 4
# Each Bloom filter row stores a 64-bit word and its index.
BYTES_PER_FILTER_WORD = 16


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join whose skewed partitions Spark can always split.

    Adaptive query execution splits a skewed join only if both inputs come directly from the join's own
    shuffles and nothing downstream relies on its partitioning. An aggregate on the same keys, before or
    after the join, silently disables that optimization. A null-safe join hashes expressions derived from
    the keys, so adjacent operators never share its partitioning. Spark still broadcasts a side that is
    small enough. The result keeps the left side's key columns.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def find_hot_keys(df: DataFrame, key: Column) -> list[Row]:
    """Return ``item``, ``count`` and the ``total`` row count for keys with about ``HOT_KEY_SHARE`` of the rows or more."""
    sketch = df.select(key.alias("key"))
    sketch = sketch.selectExpr(
        f"approx_top_k(key, {int(1 / HOT_KEY_SHARE)}) AS top", "count(*) AS total"
    )
    return (
        sketch.selectExpr("inline(top)", "total")
        .filter(f"count >= {HOT_KEY_SHARE} * total")
        .collect()
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    *,
    sketched: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left ``join_skewed``, salting the left side's hot keys.

    Hot keys are detected with a frequent-items sketch, which costs one extra scan of the key columns.
    Their left rows are salted by ``row_id``, with a salt count proportional to key frequency, and their
    right rows are replicated for every salt. The sketch affects only partitioning, never the result.
    If the left side is expensive to compute, pass a cheaper DataFrame with the same keys as ``sketched``.
    """
    sketched = left if sketched is None else sketched
    key_hash = f"xxhash64({', '.join(keys)})"
    total_salts = SALTS_PER_PARTITION * _shuffle_partitions(left)
    hot_keys = [] if is_small(sketched) else find_hot_keys(sketched, F.expr(key_hash))
    if not hot_keys:
        return join_skewed(left, right, keys, how)
    salt_counts = ", ".join(
        f"{item}L, {min(count, ceil(total_salts * count / total))}"
        for item, count, total in hot_keys
    )
    n_salts = f"coalesce(try_element_at(map({salt_counts}), {key_hash}), 1)"
    salted = left.selectExpr("*", f"pmod(hash({row_id}), {n_salts}) AS _salt")
    replicated = right.selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) AS _salt")
    return join_skewed(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def bloom_prefilter(
    df: DataFrame, key: Sequence[Column | str], lookup_keys: DataFrame
) -> DataFrame:
    """Keep the rows whose key may be in ``lookup_keys``, without shuffling ``df``.

    Each lookup key sets one bit of a Bloom filter, which stays within the broadcast limit regardless of
    the key count. False positives are left for the subsequent join to drop. The key must have the same
    types on both sides.
    """
    n_words = broadcast_limit(df) // BYTES_PER_FILTER_WORD
    if n_words <= 0:
        return df

    def hash_to_word_and_mask(*columns: Column | str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*columns)
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        return F.pmod(F.shiftright(key_hash, 6), F.lit(n_words)), mask

    word_index, mask = hash_to_word_and_mask(*lookup_keys.columns)
    bloom_filter = materialize(
        lookup_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    word_index, mask = hash_to_word_and_mask(*key)
    return df.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 128
) -> DataFrame:
    """Perform an inner join that spreads high-fanout keys across partitions, even if their rows are duplicates.

    Spark detects skew from a partition's input size, which can be small while its output is huge. For
    each key, both sides are split into stripes of about ``tile_rows`` rows, and each pair of left and
    right stripes is joined as a separate tile. Most keys fit in one tile and need no replication.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    stripe_counts = tagged_keys.groupBy(*keys).agg(
        F.expr(f"ceil(count_if(_is_left) / {tile_rows}) AS _left_stripes"),
        F.expr(f"ceil(count_if(NOT _is_left) / {tile_rows}) AS _right_stripes"),
    )
    stripe_counts, metrics = materialize_with_metrics(
        stripe_counts.filter("_left_stripes * _right_stripes > 1"), n=F.count("*")
    )
    if not metrics["n"]:
        return left.join(right, list(keys))
    # The tile key must have an identical type on both sides, or Spark adds a cast and reshuffles.
    tile_type = f"struct<key: {left.select(*keys).schema.simpleString()}, left: long, right: long>"
    tile = (
        F.struct(F.struct(*keys), "_left_stripe", "_right_stripe")
        .cast(tile_type)
        .alias("_tile")
    )

    def partition_by_tile(
        df: DataFrame, stripe_col: str, other_stripe_col: str
    ) -> DataFrame:
        row_counts = (
            df.dropna(subset=list(keys))
            .groupBy(*df.columns)
            .agg(F.count("*").alias("_copies"))
        )
        striped = join_skewed(row_counts, stripe_counts, keys, "left").fillna(
            1, ["_left_stripes", "_right_stripes"]
        )
        # Distribute a row's duplicates round-robin across the stripes, starting from the row's hash.
        assignments = striped.selectExpr(
            "*", f"explode(sequence(0, least(_copies, {stripe_col}s) - 1)) AS _turn"
        ).select(
            *df.columns,
            F.pmod(F.hash(*df.columns) + F.col("_turn"), F.col(f"{stripe_col}s")).alias(
                stripe_col
            ),
            F.expr(
                f"explode(sequence(0, {other_stripe_col}s - 1)) AS {other_stripe_col}"
            ),
            F.expr(f"(_copies - 1 - _turn) div {stripe_col}s + 1 AS _copies"),
        )
        # An explicit partition count stops Spark from coalescing the partitions based on their small input size.
        n_partitions = SALTS_PER_PARTITION * _shuffle_partitions(df)
        repartitioned = assignments.select(*df.columns, "_copies", tile).repartition(
            n_partitions, "_tile"
        )
        return repartitioned.withColumn(
            "_copy", F.expr("explode(sequence(1, _copies))")
        ).drop("_copy", "_copies")

    left = partition_by_tile(left, "_left_stripe", "_right_stripe")
    right = partition_by_tile(right, "_right_stripe", "_left_stripe")
    return left.join(right.drop(*keys).hint("merge"), "_tile").drop("_tile")


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
