"""Tests for SimHash fingerprints and near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from playledger.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
    split_words,
)


def plain_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def test_fingerprints_match_reference_for_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b É",
        "a B c D",
        "a b c d e",
        "to be " * 30 + "or not",
        generate_text(0, 200_000),
    ]
    rows = (
        simhash.with_fingerprints(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("distance", "depth", "cell_rows"),
    [(4, 2, 4096), (4, 3, 4096), (4, 2, 20), (1, 2, 50), (6, 2, 99)],
)
def test_connected_components_match_brute_force(spark, distance, depth, cell_rows):
    rng, fingerprints = random.Random(0), set()
    for cluster_size, n_bits in [
        (600, 24),
        *[(rng.randint(1, 5), 64) for _ in range(200)],
    ]:
        centre, flippable_bits = rng.getrandbits(64), rng.sample(range(64), n_bits)
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 6)))
            for _ in range(cluster_size)
        }
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.find_fingerprint_edges(
            signed_df, distance, depth, cell_rows
        ).collect()
    ]
    reference_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, reference_edges
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    dense_df = spark.range(2**14).selectExpr("shiftleft(id, 48) AS fingerprint")
    assert simhash.find_fingerprint_edges(dense_df, 4).count() < 80 * 2**14


def test_keeps_one_row_per_near_duplicate_group(spark):
    texts = [
        generate_text(1, 900),
        generate_text(1, 900) + " more",
        generate_text(2, 50),
        generate_text(2, 50),
        generate_text(3, 50),
        generate_text(4, 50),
        None,
        "",
    ]
    ids = [None, 5, 7, 7, 7, None, 9, 8]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts, ids), "fingerprint", "id", "first", "checksum"
    )
    groups = (
        simhash.group_near_duplicates(docs_df)
        .select("doc_id", "component_id")
        .collect()
    )
    expected = [(None, 5), (5, 5), (7, 7), (7, 7), (7, 7), (None, None), (9, 8), (8, 8)]
    assert sorted(map(tuple, groups), key=str) == sorted(expected, key=str)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.text for row in deduplicated_df.collect()) == sorted(
        texts[i] for i in (1, 2, 4, 5, 7)
    )


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    docs = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in docs}
    reference_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = connected_components(fingerprints, reference_edges)
    rows = queries.simhash_groups(spark, data_dir).collect()
    assert sorted(map(tuple, rows)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
