"""An exact similarity join for edit distances of at most two, using blocking to avoid comparing all pairs.

Based on the partition filter of Li, Deng, Wang and Feng ("Pass-Join", VLDB 2012): two edits leave at
least one of a string's three segments unchanged and near its original position. Only strings that
share such a segment need to be compared. After removing that segment, the remainders are still within
two edits, so oversized blocks can be split recursively in the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import join_skewed
from playledger.session import materialize, materialize_with_metrics

MAX_EDITS = 2
N_SEGMENTS = MAX_EDITS + 1

# Possible offsets of an unchanged segment for each length difference: segment i has at most i
# edits before it and the remaining edits after it.
_PLACEMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
    for segment in range(N_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]


def find_fuzzy_matches(
    queries: DataFrame, references: DataFrame, key: str, max_block_size: int = 64
) -> DataFrame:
    """Return all pairs of query and reference strings that share a join key and are within two edits.

    Each input has the key and a string column: ``typed`` in ``queries`` and ``known`` in ``references``.
    The result has those columns and ``distance``, in code points. Blocks are split until one side has at
    most ``max_block_size`` strings, which keeps the number of comparisons linear in the input size, or
    until the remainders are so short that nearly every pair matches.
    """
    left = _build_query_blocks(
        queries.selectExpr(key, "typed", f"xxhash64({key}) AS block", "typed AS rest"),
        first=True,
    )
    right = _build_reference_blocks(
        references.selectExpr(
            key, "known", f"xxhash64({key}) AS block", "known AS rest"
        )
    )
    candidates = []
    while True:
        oversized, metrics = materialize_with_metrics(
            _find_oversized_blocks(left, right, max_block_size), n_blocks=F.count("*")
        )
        ready_blocks = (
            left.join(oversized, "block", "left_anti") if metrics["n_blocks"] else left
        )
        # Force a sort-merge join: Spark's size estimate ignores the explode into blocks, so it would broadcast too eagerly.
        probes = ready_blocks.select(key, "block", "typed").hint("merge")
        candidates.append(join_skewed(probes, right.drop("rest"), [key, "block"]))
        if not metrics["n_blocks"]:
            break
        right = materialize(
            _build_reference_blocks(right.join(oversized, "block", "left_semi"))
        )
        sub_blocks = _build_query_blocks(
            left.join(oversized, "block", "left_semi"), first=False
        )
        left = materialize(sub_blocks.distinct())

    distance = F.levenshtein("typed", "known", MAX_EDITS).alias("distance")
    pairs = reduce(DataFrame.unionByName, candidates).select(
        key, "typed", "known", distance
    )
    return pairs.filter("distance >= 0").distinct()


def _build_reference_blocks(df: DataFrame) -> DataFrame:
    segments = df.selectExpr(
        "*",
        f"explode(sequence(0, {N_SEGMENTS - 1})) AS segment",
        "0 AS growth",
        "0 AS shift",
    )
    return _extend_blocking_key(segments).drop("growth")


def _build_query_blocks(df: DataFrame, *, first: bool) -> DataFrame:
    placements = ", ".join(f"struct{placement}" for placement in _PLACEMENTS)
    segments = df.selectExpr(
        "*", f"inline(array({placements})) AS (new_growth, segment, shift)"
    )
    if not first:
        segments = segments.filter("new_growth = growth").drop("growth")
    return _extend_blocking_key(segments.withColumnRenamed("new_growth", "growth"))


def _extend_blocking_key(segments: DataFrame) -> DataFrame:
    """Hash one segment into the blocking key and remove it from ``rest``. Boundaries follow the reference string."""
    ref_length = "(length(rest) - growth)"
    start = f"({ref_length} * segment div {N_SEGMENTS} + shift)"
    end = f"({ref_length} * (segment + 1) div {N_SEGMENTS} + shift)"
    return (
        segments.filter(f"{ref_length} >= 0 AND {start} >= 0 AND {end} <= length(rest)")
        .withColumns(
            {
                "block": F.expr(
                    f"xxhash64(block, {ref_length}, segment, substring(rest, {start} + 1, {end} - {start}))"
                ),
                "rest": F.expr(f"left(rest, {start}) || substring(rest, {end} + 1)"),
            }
        )
        .drop("segment", "shift")
    )


def _find_oversized_blocks(
    left: DataFrame, right: DataFrame, max_block_size: int
) -> DataFrame:
    def find_over_limit(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("block")
            .count()
            .filter(F.col("count") > max_block_size)
            .select("block")
        )

    return find_over_limit(right.filter(F.length("rest") >= N_SEGMENTS)).join(
        find_over_limit(left), "block"
    )
