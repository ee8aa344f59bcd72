"""Tests for source mixing: target sizes, sample sizes and inclusion probabilities."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playledger.llm import mixing
from tests.llm.support import EDGE_CASE_TEXTS, with_extra_columns, split_words

COLUMNS = "doc_id long, text string, source string"


def reference_targets(sizes):
    """Allocate the total size by weight, redistributing until no target exceeds three times its source size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining, total_weight = sum(sizes.values()) - sum(targets.values()), sum(
            weights.values()
        )
        allocations = {
            source: remaining * weight / total_weight
            for source, weight in weights.items()
        }
        over_cap = [
            source for source in allocations if allocations[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def mix(docs_df, **options):
    return mixing.mix_sources(
        docs_df, mixing.assign_cyclic_weights(docs_df, (1, 2, 3)), **options
    )


def test_sampled_sizes_are_within_half_a_document_of_targets(spark, monkeypatch):
    rng = random.Random(0)
    counts = {"a": 900, "B": 5, "é": 150, "😀": 60, "～": 200, "": 100, None: 120}
    rows = [
        ("w " * rng.randint(1, 80), source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    rows += [(text, "a") for text in EDGE_CASE_TEXTS] + [
        (None, "silent"),
        ("w " * 20_000, "one long"),
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], COLUMNS
    )
    mixed_rows = mix(docs_df).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in mixed_rows:
        source_sizes[row.source] += len(split_words(row.text))
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(source_sizes)
    assert len(mixed_rows) == len(rows)
    for row in mixed_rows:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in mixed_rows if row.source == source) / 2 + 1e-6
        )

    monkeypatch.setattr(mixing, "RANK_BINS", (1, 4))
    assert sorted(mix(docs_df.repartition(5)).collect()) == sorted(mixed_rows)


def test_targets_match_reference_with_high_source_cardinality(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "string(id) AS source", "1 + id * id div 1000 AS words"
    )
    columns = (
        mix(docs_df, size=F.col("words"))
        .select("source", "words", "target")
        .toArrow()
        .to_pydict()
    )
    targets = reference_targets(dict(zip(columns["source"], columns["words"])))
    assert columns["target"] == pytest.approx(
        [targets[source] for source in columns["source"]]
    )


def test_fixed_size_sampling_with_unequal_probabilities(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "'s' AS source", "array(1, 2, 5, 100)[id % 4] AS worth"
    )
    mixed_df = mix(docs_df, share=1.5, size=F.lit(1), priority=F.col("worth"))
    sample_stats = (
        mixed_df.groupBy("worth")
        .agg(F.max("inclusion"), F.sum("copies") - 3000)
        .orderBy("worth")
        .collect()
    )
    assert [row[1] for row in sample_stats] == pytest.approx([0.125, 0.25, 0.625, 1])
    assert [row[2] / 3000 for row in sample_stats] == pytest.approx(
        [0.125, 0.25, 0.625, 1], abs=0.025
    )
    assert sum(row[2] for row in sample_stats) == 6000 and sample_stats[-1][2] == 3000
    assert dict(mixing.explode_copies(mixed_df).groupBy("copy").count().collect()) == {
        0: 12_000,
        1: 6000,
    }


def test_handles_duplicates_null_ids_unweighted_sources_and_column_collisions(spark):
    rows = [
        (doc_id, "a b c", source)
        for doc_id in (None, *range(9))
        for source in ("s", "s", "unweighted")
    ]
    docs_df = with_extra_columns(
        spark.createDataFrame(rows, COLUMNS), "size", "target", "rank", "doc", "weight"
    )
    weights_df = spark.createDataFrame(
        [("s", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    mixed_rows = mixing.mix_sources(docs_df, weights_df).collect()
    assert Counter((row.source, row.copies) for row in mixed_rows) == {
        ("s", 1): 10,
        ("s", 2): 10,
        ("unweighted", 0): 10,
    }
    assert len(set(mixed_rows)) == 20
    assert {(row.size, row.rank, row.doc, row.weight) for row in mixed_rows} == {
        (3, "extra", "extra", "extra")
    }


def test_empty_input(spark):
    assert mix(spark.createDataFrame([], COLUMNS)).collect() == []
