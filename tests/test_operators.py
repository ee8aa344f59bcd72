"""Tests comparing skew-resistant operators with brute force, using size limits low enough to cover every code path."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.operators.communities import detect_item_communities
from playledger.operators.components import find_component_roots
from playledger.operators.cooccurrence import top_cooccurring_items
from playledger.operators.edit_distance import find_fuzzy_matches
from playledger.operators.joins import join_many_to_many
from playledger.operators.pagerank import pagerank
from playledger.operators.ranking import number_by_count
from playledger.operators.sequences import (
    with_following,
    with_next,
    with_previous,
    join_asof_bidirectional,
)
from playledger.quality import queries as quality
from tests.brute_force import edit_distance, stationary_distribution
from tests.support import to_multiset, make_df, query_reference


@pytest.fixture
def pick():
    return random.Random(3)


def test_lead_and_lag_cross_bucket_boundaries(spark, pick):
    groups = {
        key: sorted(pick.sample(range(300), size))
        for key, size in {"hot": 200, "few": 9, None: 1}.items()
    }
    values = {
        (key, position): pick.choice([position, None])
        for key, positions in groups.items()
        for position in positions
    }
    df = make_df(
        spark,
        {"key": "string", "at": "int", "v": "int"},
        [(*row_key, v) for row_key, v in values.items()],
    )
    args = (df, ["key"], ["at"], F.expr("at div 7"), "v")

    def build_expected(*offsets):
        return to_multiset(
            [
                (
                    key,
                    position,
                    *(
                        (
                            values[key, positions[i + offset]]
                            if 0 <= i + offset < len(positions)
                            else None
                        )
                        for offset in offsets
                    ),
                )
                for key, positions in groups.items()
                for i, position in enumerate(positions)
            ]
        )

    assert to_multiset(with_next(*args)) == build_expected(0, 1)
    assert to_multiset(with_previous(*args)) == build_expected(0, -1)
    following = with_following(*args, 3).collect()
    assert to_multiset(
        [(row.key, row.at, *row.following) for row in following]
    ) == build_expected(1, 2, 3)


def test_asof_join_finds_nearest_point_in_each_direction(spark, pick):
    def sample_positions(n):
        return sorted(
            {
                (pick.choice("ab"), Decimal(pick.randrange(-80, 80)) / 4)
                for _ in range(n)
            }
        )

    probes = [*sample_positions(150), ("c", Decimal(1))]
    points = sample_positions(25)
    schema = {"key": "string", "at": "decimal(18,5)"}
    result_df = join_asof_bidirectional(
        make_df(spark, schema, probes), make_df(spark, schema, points), ["key"], "at"
    )
    assert to_multiset(
        result_df.select("key", "at", "below.at", "above.at")
    ) == to_multiset(
        [
            (
                key,
                position,
                max(
                    (
                        point
                        for group, point in points
                        if group == key and point <= position
                    ),
                    default=None,
                ),
                min(
                    (
                        point
                        for group, point in points
                        if group == key and point > position
                    ),
                    default=None,
                ),
            )
            for key, position in probes
        ]
    )


def test_many_to_many_join_emits_each_pair_once(spark, pick):
    left = [(pick.choice([1, 1, 1, 2, 3, None]), pick.randrange(20)) for _ in range(60)]
    right = [(pick.choice([1, 2, 4, None]), pick.randrange(5)) for _ in range(20)]
    input_dfs = make_df(spark, {"key": "int", "a": "int"}, left), make_df(
        spark, {"key": "int", "b": "int"}, right
    )
    assert to_multiset(
        join_many_to_many(*input_dfs, ["key"], tile_rows=4)
    ) == to_multiset(
        [
            (left_key, a, b)
            for left_key, a in left
            for right_key, b in right
            if left_key == right_key and left_key is not None
        ]
    )


def test_numbering_by_count_has_no_gaps(spark, pick):
    rows = [
        (pick.choice(["a", None]), item, pick.choice([1, 1, 1, 2, 9]))
        for item in range(900)
    ]
    items_df = make_df(spark, {"key": "string", "item": "int", "n": "int"}, rows)
    ranked_rows = (
        number_by_count(items_df, ["key"], "n", "item", "place")
        .orderBy("place")
        .collect()
    )
    for key in ("a", None):
        counts = sorted((n for group, _, n in rows if group == key), reverse=True)
        assert [(row.place, row.n) for row in ranked_rows if row.key == key] == list(
            enumerate(counts, start=1)
        )


@pytest.mark.parametrize("chunk_items", [1, 3, 8, 50, 1000])
def test_top_cooccurring_items_are_exact_for_any_basket_size(spark, pick, chunk_items):
    sizes = [60, 45, 45, 20] + [pick.randint(1, 8) for _ in range(60)]
    baskets = [pick.sample(range(70), size) for size in sizes]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in support:
        top_items = sorted(
            (-n, other_item)
            for (source_item, other_item), n in pair_counts.items()
            if source_item == item and n >= 2
        )[:3]
        for rank, (n, other_item) in enumerate(top_items, start=1):
            expected.append(
                (
                    item,
                    rank,
                    other_item,
                    -n,
                    -n / (support[item] + support[other_item] + n),
                )
            )

    basket_items = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    result_df = top_cooccurring_items(
        make_df(spark, {"basket": "int", "item": "int"}, basket_items),
        3,
        2,
        chunk_items,
    )
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("crowd", [3, 1000])
def test_fuzzy_matches_equal_brute_force_for_any_block_size(spark, pick, crowd):
    def sample_strings():
        suffixes = (
            "".join(pick.choices("ab\u00e9\U0001f3b5", k=pick.randint(0, 6)))
            for _ in range(160)
        )
        return sorted(
            {
                (pick.choice("xxy"), pick.choice(["", "the "]) + suffix)
                for suffix in suffixes
            }
        )

    query_rows = sample_strings()
    reference_rows = sample_strings()
    result_df = find_fuzzy_matches(
        make_df(spark, {"key": "string", "typed": "string"}, query_rows),
        make_df(spark, {"key": "string", "known": "string"}, reference_rows),
        "key",
        crowd,
    )
    pairs = [
        (key, a, b, edit_distance(a, b))
        for key, a in query_rows
        for reference_key, b in reference_rows
        if key == reference_key
    ]
    assert to_multiset(result_df) == to_multiset(
        [pair for pair in pairs if pair[3] <= 2]
    )


@pytest.mark.parametrize("inputs", ["odd_dir", "data_dir"])
def test_title_suggestions_minimise_edit_distance(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    titles_by_artist = defaultdict(set)
    for title, artist in query_reference(
        input_dir, "listed_tracks", "SELECT title, artist_name FROM defined"
    ):
        if title and artist:
            titles_by_artist[artist].add(title)
    expected = []
    tracks = query_reference(
        input_dir,
        "played_tracks",
        "SELECT song, artist, count(*) FROM defined GROUP BY ALL",
    )
    for song, artist, n in tracks:
        if song and titles_by_artist[artist] and song not in titles_by_artist[artist]:
            distance, title = min(
                (edit_distance(song, title), title)
                for title in titles_by_artist[artist]
            )
            if distance <= 2:
                expected.append((song, artist, title, distance, n))
    assert expected and to_multiset(
        quality.fuzzy_match_tracks(spark, input_dir)
    ) == to_multiset(expected)


def test_connected_components_of_chain_star_and_ring_graphs(spark, pick):
    nodes = pick.sample(range(1000), 330)
    chain = nodes[:200]
    star = nodes[200:320]
    ring = nodes[320:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
    ] * 2
    assert to_multiset(
        find_component_roots(make_df(spark, {"a": "int", "b": "int"}, edges))
    ) == to_multiset(
        [
            (node, min(component))
            for component in (chain, star, ring)
            for node in component
            if node != min(component)
        ]
    )


def test_pagerank_is_within_tolerance_with_hub_rank_sink_and_dangling_nodes(
    spark, pick
):
    weights = Counter(
        (pick.randrange(1, 40), pick.choice([0, 0, pick.randrange(45)]))
        for _ in range(200)
    )
    weights.update([(0, 1), (3, 50), (50, 51), (51, 50)])
    edges = [(*edge, weight) for edge, weight in weights.items()] + [(99, None, 1)]
    actual = pagerank(
        make_df(spark, {"source": "int", "target": "int", "weight": "bigint"}, edges)
    ).collect()
    expected = stationary_distribution(
        {node for edge in weights for node in edge} | {99}, weights
    )
    assert {row.node: row.score for row in actual} == pytest.approx(expected, rel=0.001)
    assert np.isclose(sum(row.score for row in actual), 1)


def test_planted_communities_are_detected_despite_hub_item(spark, pick):
    edges = Counter()
    for member in range(120):
        community_items = [member % 3 * 100 + pick.randrange(12) for _ in range(15)]
        edges.update(
            (member, item)
            for item in [
                *community_items,
                pick.randrange(3) * 100 + pick.randrange(12),
                999,
            ]
        )
    edges_df = make_df(
        spark,
        {"member": "int", "item": "int", "weight": "bigint"},
        [(*edge, n) for edge, n in edges.items()],
    )
    label_pairs = {
        (row.item // 100, row.label)
        for row in detect_item_communities(edges_df).collect()
        if row.item != 999
    }
    assert len(label_pairs) == len({label for _, label in label_pairs}) == 3
    with pytest.raises(RuntimeError, match="still changed"):
        detect_item_communities(edges_df, max_passes=1)
