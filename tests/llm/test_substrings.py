"""Tests for substring deduplication against brute-force sliding-window counts."""

import random

import pytest
from pyspark.sql import functions as F

from playledger.llm.queries import substring_dedup
from playledger.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_reference_rows,
    make_documents_df,
    generate_text,
    with_extra_columns,
    words_in_repeated_windows,
    split_words,
)


def generate_overlapping_texts(seed, window):
    """Generate texts from overlapping excerpts, repeated patterns and noise to get a highly branched k-mer graph."""
    rng = random.Random(seed)
    source_words = generate_text(seed, 12 * window, vocabulary=30).split()
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(len(source_words))
            length = rng.randrange(2 * window + 2)
            repeated_pattern = (
                generate_text(rng.random(), rng.randint(1, 4), vocabulary=400).split()
                * length
            )[:length]
            words += rng.choice(
                [
                    source_words[start : start + length],
                    repeated_pattern,
                    generate_text(rng.random(), length).split(),
                ]
            )
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    return texts


@pytest.mark.parametrize("window", [1, 4, 9, 35])
def test_removed_words_match_brute_force(spark, window):
    texts = (
        EDGE_CASE_TEXTS
        + generate_overlapping_texts(window, window)
        + [generate_text(seed, 90, vocabulary=2) for seed in range(9)]
    )
    rows = remove_repeated_passages(make_documents_df(spark, texts), window).collect()
    assert len(rows) == len(texts)
    removed_by_doc = words_in_repeated_windows(texts, window)
    for row in rows:
        words, removed_positions = split_words(row.text), removed_by_doc[row.doc_id]
        assert {
            i for span in row.removed_spans for i in range(*span)
        } == removed_positions
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert split_words(row.kept_text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert removed_positions or row.kept_text == (row.text or "")


def test_keeps_unique_windows_composed_of_repeated_kmers(spark):
    words = generate_text(1, 60).split()
    texts = [
        " ".join(words),
        *(" ".join(["x", *words[i : i + 34], f"y{i}"]) for i in range(27)),
    ]
    assert (
        remove_repeated_passages(make_documents_df(spark, texts))
        .filter("n_removed > 0")
        .collect()
        == []
    )


def test_handles_duplicate_ids_null_ids_and_column_collisions(spark):
    passage = generate_text(0, 40)
    long_text = generate_text(9, 250_000, vocabulary=10**9)
    texts = [
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(2, 50),
        f"Keep\nthis. {passage}\nAnd this.",
        f"{long_text} {passage}",
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts, [7, 7, 7, None, None]),
        "id",
        "paths",
        "kept_text",
        "cited",
    )
    rows = remove_repeated_passages(docs_df).collect()
    assert sorted(row.kept_text for row in rows) == sorted(
        ["", "", generate_text(2, 50), "Keep\nthis. And this.", f"{long_text} "]
    )
    assert {(row.id, row.paths, row.cited) for row in rows} == {("extra",) * 3}


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    rows = substring_dedup(spark, data_dir).collect()
    assert sorted(map(tuple, rows)) == get_reference_rows(
        data_dir, "words_outside_repeated_windows"
    )


@pytest.mark.parametrize("shared_id", [None, 7])
def test_distinguishes_texts_with_same_id_despite_hash_collisions(spark, shared_id):
    # Generate synthetic texts with the same passage at different offsets, enough to cause 32-bit hash collisions.
    text_expr = "concat(array_join(transform(sequence(0, id % 9), n -> concat(id, '_', n)), ' '), ' a b c d e f ', id)"
    grouped_by_hash = (
        spark.range(200_000)
        .select(F.expr(text_expr).alias("text"))
        .groupBy(F.hash("text"))
    )
    collisions = (
        grouped_by_hash.agg(F.collect_list("text").alias("texts"))
        .filter("size(texts) > 1")
        .collect()
    )
    texts = [text for collision in collisions for text in collision.texts]
    rows = remove_repeated_passages(
        make_documents_df(spark, texts, [shared_id] * len(texts)), window=4
    ).collect()
    expected = {text: text.replace("a b c d e f ", "") for text in texts}
    assert expected and {row.text: row.kept_text for row in rows} == expected
