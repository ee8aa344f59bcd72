"""Exact top-n item co-occurrence for baskets of any size.

Generating a basket's item pairs is quadratic, and one basket may contain a large fraction of all
items, so large baskets are not expanded into item pairs. Items that appear in exactly the same large
baskets form an equivalence class. Only classes are paired, and only the first few items of a class
can reach the top n through large baskets alone.

For small baskets, pair counts are partially aggregated before the shuffle. Items below the minimum
support are pruned first. Nothing is sampled or capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import join_many_to_many, join_skewed
from playledger.operators.ranking import top_per_group
from playledger.session import materialize, materialize_with_metrics

CHUNK_ITEMS = 256


def top_cooccurring_items(
    basket_items: DataFrame, n: int, min_shared: int, chunk_size: int = CHUNK_ITEMS
) -> DataFrame:
    """Rank each item's top n co-occurring items by shared basket count, breaking ties by ascending item.

    Args:
        basket_items: Rows of ``basket`` and ``item``. Duplicates are ignored.
        min_shared: Minimum number of baskets that a pair must share.
        chunk_size: Item count above which a basket is treated as large. It does not affect the result.

    Returns:
        A DataFrame with columns ``item``, ``rank``, ``other``, ``shared`` and ``jaccard``.
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    large_baskets = _find_large_baskets(basket_items, chunk_size)
    basket_items = _with_chunk_counts(basket_items, large_baskets)
    items = materialize(_index_frequent_items(basket_items, min_shared))
    indexed = basket_items.join(items, "item").select("basket", "a", "chunks")

    pairs = _count_cooccurrences(indexed.filter("chunks = 1"), any_long=False)
    if large_baskets is None:
        pairs = _symmetrize_pairs(pairs.filter(F.col("shared") >= min_shared))
    else:
        pairs = _add_large_basket_counts(
            pairs, indexed.filter("chunks > 1"), items, n, min_shared, chunk_size
        )

    top_pairs = top_per_group(pairs, ["a"], [F.desc("shared"), "b"], n, "rank")
    other_items = items.selectExpr(
        "a AS b", "item AS other", "support AS other_support"
    )
    return (
        top_pairs.join(items, "a")
        .join(other_items, "b")
        .selectExpr(
            "item",
            "rank",
            "other",
            "shared",
            "shared / (support + other_support - shared) AS jaccard",
        )
    )


def _find_large_baskets(basket_items: DataFrame, chunk_size: int) -> DataFrame | None:
    """Return the baskets that span multiple ``chunks``, or None if there are none."""
    chunk_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / chunk_size).alias("chunks")
    )
    large_baskets, metrics = materialize_with_metrics(
        chunk_counts.filter("chunks > 1"), n=F.count("*")
    )
    return large_baskets if metrics["n"] else None


def _with_chunk_counts(
    basket_items: DataFrame, large_baskets: DataFrame | None
) -> DataFrame:
    if large_baskets is None:
        return basket_items.withColumn("chunks", F.lit(1))
    return join_skewed(basket_items, large_baskets, ["basket"], "left").fillna(
        {"chunks": 1}
    )


def _index_frequent_items(basket_items: DataFrame, min_shared: int) -> DataFrame:
    """Assign each frequent item an order-preserving id ``a`` and a 128-bit fingerprint of its large baskets."""
    hashes = (
        F.expr(f"bit_xor(xxhash64({seed}, basket)) FILTER (WHERE chunks > 1)")
        for seed in range(2)
    )
    return (
        basket_items.groupBy("item")
        .agg(
            F.count("*").alias("support"),
            F.expr("count_if(chunks > 1) AS n_long"),
            F.array(*hashes).alias("long"),
        )
        .filter(F.col("support") >= min_shared)
        .orderBy("item")
        .withColumn("a", F.monotonically_increasing_id())
    )


def _count_cooccurrences(basket_items: DataFrame, any_long: bool) -> DataFrame:
    """Count the ``shared`` baskets of each pair ``a`` < ``b``. Large baskets are parallelized by chunk pair."""
    chunked = basket_items.withColumn("chunk", F.expr("pmod(xxhash64(a), chunks)"))
    chunks = chunked.groupBy("basket", "chunk").agg(
        F.sort_array(F.collect_list("a")).alias("items")
    )
    exploded = chunks.selectExpr("items", "posexplode(items) AS (place, b)")
    pairs = exploded.selectExpr("explode(slice(items, 1, place)) AS a", "b")
    if any_long:
        cross_chunk_pairs = (
            join_many_to_many(
                chunks,
                chunks.toDF("basket", "other_chunk", "others"),
                ["basket"],
                tile_rows=1,
            )
            .filter("chunk < other_chunk")
            .selectExpr("explode(items) AS one", "others")
            .selectExpr("one", "explode(others) AS other")
        )
        pairs = pairs.union(
            cross_chunk_pairs.selectExpr("least(one, other)", "greatest(one, other)")
        )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", "shared")


def _add_large_basket_counts(
    pairs: DataFrame,
    large_basket_items: DataFrame,
    items: DataFrame,
    n: int,
    min_shared: int,
    chunk_size: int,
) -> DataFrame:
    """Add large-basket counts to the small-basket pairs, and include each item's top pairs from large baskets alone.

    A class is identified by its smallest item id. Each ranking keeps n + 1 rows to allow for a self-pair.
    """
    items_to_classify = items.filter("n_long > 0")
    classes = materialize(
        items_to_classify.groupBy("long", "n_long").agg(F.min("a").alias("class_a"))
    )
    item_classes = materialize(
        join_skewed(items_to_classify, classes, ["long", "n_long"]).select(
            "a", "class_a"
        )
    )
    representatives = materialize(
        large_basket_items.join(classes.selectExpr("class_a AS a"), "a").select(
            "basket", "a"
        )
    )
    large_baskets = _find_large_baskets(representatives, chunk_size)
    class_pairs = _symmetrize_pairs(
        _count_cooccurrences(
            _with_chunk_counts(representatives, large_baskets),
            any_long=large_baskets is not None,
        )
    )
    overlaps = class_pairs.union(classes.select("class_a", "class_a", "n_long")).toDF(
        "class_a", "class_b", "overlap"
    )
    overlaps = materialize(overlaps)

    totals = join_skewed(
        join_skewed(pairs, item_classes, ["a"], "left"),
        item_classes.toDF("b", "class_b"),
        ["b"],
        "left",
    )
    totals = join_skewed(totals, overlaps, ["class_a", "class_b"], "left")
    totals = totals.selectExpr(
        "a", "b", "shared + coalesce(overlap, 0) AS shared"
    ).filter(F.col("shared") >= min_shared)

    def keep_top(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
        return top_per_group(df, [key], order_by, n + 1, "place").drop("place")

    top_classes = keep_top(
        overlaps.filter(F.col("overlap") >= min_shared),
        "class_a",
        F.desc("overlap"),
        "class_b",
    )
    class_candidates = join_skewed(
        top_classes,
        keep_top(item_classes.toDF("b", "class_b"), "class_b", "b"),
        ["class_b"],
    )
    item_candidates = join_skewed(
        item_classes,
        keep_top(class_candidates, "class_a", F.desc("overlap"), "b"),
        ["class_a"],
    ).filter("a != b")
    combined = _symmetrize_pairs(totals).union(
        item_candidates.select("a", "b", "overlap")
    )
    return combined.groupBy("a", "b").agg(F.max("shared").alias("shared"))
