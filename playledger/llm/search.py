"""Exact top-k inner-product search with block-max pruning.

See Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (SIGIR 2024).
Vector components are treated as term weights. Pruning is effective when vectors are sparse or adjacent
ids have similar vectors; otherwise every block is scored, with the same result.

Each query has its own block order and early termination point. Queries are processed in batches, so a
block is read once for all queries that need it in the same iteration.
"""

from __future__ import annotations

from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm import arrays
from playledger.session import materialize_with_metrics

# Shard by id ranges of this size to preserve locality, so similar adjacent vectors still share a block.
ID_RANGE = 256
# Maximum queries per batch and blocks per query per iteration. These bound the memory used for scores.
SWEEP_QUERIES, RUN_BLOCKS = 1024, 256
INT64_INFO = np.iinfo(np.int64)
# Numeric dtypes, fastest first, keyed by a magnitude up to which their integer sums are exact.
EXACT_TYPES = {
    2.0**23: np.float32,
    2.0**52: np.float64,
    2.0**62: np.int64,
    np.inf: object,
}


def quantize(vector: Column, scale: int) -> Column:
    """Quantize components to ``floor(scale * x)``, clamped to int64. Null and non-finite values become null."""

    def quantize_component(value: Column) -> Column:
        value = value.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(scale * value))

    return F.transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_rows: int = 16,
    shard_rows: int = 16_384,
    queries_per_task: int = 16_384,
) -> DataFrame:
    """Return up to k top candidates per query as ``query_id``, 1-based ``rank``, candidate id and ``score``.

    Both inputs must have integer ids and integer vectors. The score is the inner product, clamped to int64,
    with ties broken by the smaller id. Neither input is broadcast: each task searches one candidate shard
    for one query group and emits up to k rows per query. The three size parameters only affect performance.

    Rows with a null id, vector or vector component are dropped. Shorter or empty vectors are zero-padded.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    If either input is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_df, n_groups = _prepare_vectors(queries, id_col, vector_col, queries_per_task)
    candidate_df, n_shards = _prepare_vectors(
        candidates, id_col, vector_col, shard_rows
    )
    query_df = query_df.withColumn("group", F.pmod(F.hash("id"), F.lit(n_groups)))
    query_df = query_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    candidate_df = candidate_df.withColumn(
        "shard", F.pmod(F.hash(F.expr(f"id div {ID_RANGE}")), F.lit(n_shards))
    )
    candidate_df = candidate_df.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
    )

    def search_shard(query_group: pa.Table, shard: pa.Table) -> pa.Table:
        hits = np.zeros((3, 0), np.int64)
        if len(query_group) and len(shard):
            index = BlockIndex(
                shard["id"].to_numpy(), _to_matrix(shard["vector"]), block_rows
            )
            query_ids = query_group["id"].to_numpy()
            top_hits, _ = index.search(
                _to_matrix(query_group["vector"]), k, query_ids if skip_own_id else None
            )
            hits = query_ids[top_hits.queries], top_hits.ids, top_hits.scores
        return pa.table(list(hits), ["query_id", "id", "score"])

    cogrouped = query_df.groupBy("shard", "group").cogroup(
        candidate_df.groupBy("shard", "group")
    )
    hits = cogrouped.applyInArrow(search_shard, "query_id long, id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "score"
    ).filter(F.col("rank") <= k)


class Hits(NamedTuple):
    """Search results as parallel arrays of query row indices, candidate ids and scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def take(self, indexer: np.ndarray) -> Hits:
        """Select hits by index array or boolean mask."""
        return Hits(*(column[indexer] for column in self))


class BlockIndex:
    """A block-max index of vectors sorted by id, with a forward index and per-term min/max values for each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        # Pad the last block by repeating the last vector, which leaves its min/max values unchanged.
        rows = np.pad(np.argsort(ids), (0, -len(ids) % block_rows), "edge").reshape(
            -1, block_rows
        )
        self._real = np.arange(rows.size).reshape(rows.shape) < len(ids)
        self._ids = ids[rows]
        self._forward = vectors[rows]
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self._reach = np.maximum(
            self._maxima.max(axis=0), -self._minima.min(axis=0).astype(np.float64)
        )

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> tuple[Hits, int]:
        """Return the top k hits for each row of ``queries``, best first, and the total number of blocks scored.

        ``excluded_ids`` holds one candidate id per query to omit from that query's results.
        """
        n_dims = len(self._reach)
        queries = np.pad(
            queries[:, :n_dims], ((0, 0), (0, max(n_dims - queries.shape[1], 0)))
        )
        tiers = np.searchsorted(
            list(EXACT_TYPES), np.abs(queries.astype(np.float64)) @ self._reach
        )
        results, n_scored = [], 0
        for tier, dtype in enumerate(EXACT_TYPES.values()):
            tier_rows = np.flatnonzero(tiers == tier)
            for start in range(0, len(tier_rows), SWEEP_QUERIES):
                rows = tier_rows[start : start + SWEEP_QUERIES]
                batch_excluded_ids = (
                    None if excluded_ids is None else excluded_ids[rows]
                )
                top_hits, n_blocks = self._sweep(
                    queries[rows].astype(dtype), k, batch_excluded_ids
                )
                results.append(top_hits._replace(queries=rows[top_hits.queries]))
                n_scored += n_blocks
        return _concat_hits(*results), n_scored

    def _sweep(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> tuple[Hits, int]:
        """Scan each query's blocks by descending upper bound, in growing steps, until the bound is below its kth score.

        Negative weights use the term's minimum for the bound. A block whose bound equals the kth score is
        still scored, since it may contain a tied candidate with a smaller id.
        """
        maxima = self._maxima.astype(queries.dtype)
        minima = self._minima.astype(queries.dtype)
        bounds = _clip_to_int64(
            np.maximum(queries, 0) @ maxima.T + np.minimum(queries, 0) @ minima.T
        )
        pending_blocks = np.argsort(bounds)[:, ::-1]
        kth_scores = np.full(len(queries), INT64_INFO.min)
        kth_ids = np.full(len(queries), INT64_INFO.max)
        top_hits = _concat_hits()
        n_scored = 0
        step_size = 1
        while True:
            next_blocks = pending_blocks[:, :step_size]
            pending_blocks = pending_blocks[:, step_size:]
            scan_mask = np.zeros(bounds.shape, bool)
            np.put_along_axis(
                scan_mask,
                next_blocks,
                np.take_along_axis(bounds, next_blocks, 1) >= kth_scores[:, None],
                1,
            )
            blocks, query_rows = np.nonzero(scan_mask.T)
            if not len(blocks):
                return top_hits, n_scored
            new_hits = self._score(queries, query_rows, blocks, kth_scores)
            qualifies = (new_hits.scores > kth_scores[new_hits.queries]) | (
                new_hits.ids <= kth_ids[new_hits.queries]
            )
            if excluded_ids is not None:
                qualifies &= new_hits.ids != excluded_ids[new_hits.queries]
            top_hits, kth_hits = _top_k_hits(
                _concat_hits(top_hits, new_hits.take(qualifies)), k
            )
            kth_scores[kth_hits.queries], kth_ids[kth_hits.queries] = (
                kth_hits.scores,
                kth_hits.ids,
            )
            n_scored = n_scored + len(blocks)
            step_size = min(3 * step_size, RUN_BLOCKS)

    def _score(
        self,
        queries: np.ndarray,
        query_rows: np.ndarray,
        blocks: np.ndarray,
        thresholds: np.ndarray,
    ) -> Hits:
        """Score (query, block) pairs, which must be sorted by block, and drop hits below the query's threshold."""
        scores = np.empty((len(blocks), self._ids.shape[1]), queries.dtype)
        for start, end in pairwise(arrays.run_offsets(blocks).tolist()):
            scores[start:end] = (
                queries[query_rows[start:end]]
                @ self._forward[blocks[start]].astype(queries.dtype).T
            )
        scores = _clip_to_int64(scores)
        pairs, rows = np.divmod(
            np.flatnonzero(
                (scores >= thresholds[query_rows, None]) & self._real[blocks]
            ),
            scores.shape[1],
        )
        return Hits(
            query_rows[pairs], self._ids[blocks[pairs], rows], scores[pairs, rows]
        )


def _concat_hits(*parts: Hits) -> Hits:
    return Hits(*np.hstack([np.zeros((3, 0), np.int64), *parts]))


def _top_k_hits(hits: Hits, k: int) -> tuple[Hits, Hits]:
    """Return each query's top k hits in rank order, and the kth hit of each query that has at least k."""
    hits = hits.take(np.lexsort((hits.ids, ~hits.scores, hits.queries)))
    ranks = np.arange(len(hits.queries)) - np.searchsorted(hits.queries, hits.queries)
    return hits.take(ranks < k), hits.take(ranks == k - 1)


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    return (
        np.clip(values, INT64_INFO.min, INT64_INFO.max)
        if values.dtype == object
        else values
    ).astype(np.int64)


def _prepare_vectors(
    rows: DataFrame, id_col: str, vector_col: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Materialize one valid ``vector`` per ``id`` and compute how many partitions of ``partition_rows`` are needed."""
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    rows = (
        rows.dropna()
        .filter(~F.exists("vector", F.isnull))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    materialized_df, metrics = materialize_with_metrics(rows, n=F.count("*"))
    return materialized_df, max(ceil(metrics["n"] / partition_rows), 1)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    components, offsets = arrays.flatten_lists(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components.to_numpy()
    return matrix
