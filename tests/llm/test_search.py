"""Tests for top-k search against brute-force pairwise scoring."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.llm import queries, search
from tests.llm.support import get_reference_rows, with_extra_columns

COLUMNS = "vec_id long, vector array<long>"


def brute_force_search(vectors, query_ids, k):
    hits = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        clamped_scores = {
            vec_id: max(min(score, 2**63 - 1), -(2**63))
            for vec_id, score in scores.items()
            if vec_id != query_id
        }
        top_ids = sorted(
            clamped_scores, key=lambda vec_id: (-clamped_scores[vec_id], vec_id)
        )[:k]
        hits += [
            (query_id, rank, vec_id, clamped_scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(hits)


def test_hits_match_brute_force_with_ties_and_edge_cases(spark):
    rng = random.Random(0)
    vectors = {
        n: [rng.randint(-2, 2) for _ in range(rng.choice([0, 2, 4, 4, 4]))]
        for n in range(-300, 900)
    }
    vectors |= {40: [2**62, -(2**63), 1], 41: [2**40, 0, 5], 80: [1] * 3000}
    edge_case_rows = [
        (None, [9, 9]),
        (1000, None),
        (1040, [1, None]),
        (7, vectors[7]),
        (8, [99]),
    ]
    vectors_df = with_extra_columns(
        spark.createDataFrame([*vectors.items(), *edge_case_rows], COLUMNS),
        "score",
        "id",
        "shard",
        "rank",
    )
    queries_df = vectors_df.filter("vec_id % 40 = 0")
    hits_df = search.top_k_search(
        queries_df, vectors_df, 5, block_rows=3, shard_rows=400, queries_per_task=12
    )
    assert sorted(map(tuple, hits_df.collect())) == brute_force_search(
        vectors, [n for n in vectors if n % 40 == 0], 5
    )


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-100, 100, (100, 32)), 32, axis=0) + rng.integers(
        -5, 5, (3200, 32)
    )
    (_, ids, scores), n_scored = search.BlockIndex(np.arange(3200), vectors, 16).search(
        vectors[[777]], 5
    )
    assert (
        scores.tolist()
        == sorted(vectors @ vectors[777])[:-6:-1]
        == (vectors[ids] @ vectors[777]).tolist()
    )
    assert n_scored <= 4


@pytest.mark.parametrize("bits", [0, 10, 11, 12, 24, 25, 26, 27, 29, 30, 31, 40])
def test_scores_are_exact_across_magnitudes_with_many_duplicates(monkeypatch, bits):
    monkeypatch.setattr(search, "SWEEP_QUERIES", 7)
    monkeypatch.setattr(search, "RUN_BLOCKS", 5)
    rng = np.random.default_rng(bits)
    vectors = rng.integers(-1, 2, (200, 4)) * 2**bits + rng.integers(-3, 4, (200, 4))
    vectors[::3], vectors[10] = vectors[0], 0
    query_ids = np.arange(0, 200, 5)
    hits, _ = search.BlockIndex(np.arange(200), vectors, 6).search(
        vectors[query_ids], 5, query_ids
    )
    expected = brute_force_search(
        dict(enumerate(vectors.tolist())), query_ids.tolist(), 5
    )
    actual = sorted(
        zip(query_ids[hits.queries], hits.ids, hits.scores), key=lambda hit: hit[0]
    )
    assert actual == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_allows_self_matches_when_skip_own_id_is_false(spark):
    vectors_df = spark.createDataFrame([(0, [1]), (1, [-3])], COLUMNS)
    hits_df = search.top_k_search(vectors_df, vectors_df, 1, skip_own_id=False)
    assert sorted(map(tuple, hits_df.collect())) == [(0, 1, 0, 1), (1, 1, 1, 9)]


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = spark.createDataFrame([(0, [1]), (1, [-3])], COLUMNS)
    empty_df = spark.createDataFrame([], COLUMNS)
    assert sorted(
        map(tuple, search.top_k_search(vectors_df, vectors_df, 5).collect())
    ) == [(0, 1, 1, -3), (1, 1, 0, -3)]
    assert (
        search.top_k_search(vectors_df, empty_df, 5).collect()
        == search.top_k_search(empty_df, vectors_df, 5).collect()
        == []
    )


def test_quantize_floors_components_and_maps_invalid_values_to_null(spark):
    rows = [([0.5, -0.001, None, float("nan"), float("-inf"), 1e30],)]
    vector = (
        spark.createDataFrame(rows, "x array<float>")
        .select(search.quantize(F.col("x"), 256))
        .first()[0]
    )
    assert vector == [128, -1, None, None, None, 2**63 - 1]


def test_query_matches_reference_sql(spark, data_dir):
    rows = queries.nearest_vectors(spark, data_dir).collect()
    assert sorted(map(tuple, rows)) == get_reference_rows(
        data_dir, "highest_inner_products"
    )
