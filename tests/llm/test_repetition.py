"""Tests for suffix arrays and repetition rules against reference implementations."""

import os
import random

import numpy as np

from playledger.llm.queries import read_table, repetition_rules
from playledger.llm.repetition import METRIC_COLUMNS, apply_repetition_rules
from playledger.llm.suffix_array import SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_extra_columns,
    words_in_repeated_windows,
    split_words,
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    longest_repeat = 0
    while words_in_repeated_windows([text], longest_repeat + 1)[0]:
        longest_repeat += 1
    repeated_word_counts = [
        len(words_in_repeated_windows([text], window)[0]) for window in (3, 10)
    ]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        *repeated_word_counts,
        longest_repeat,
    )


def test_suffix_and_lcp_arrays_match_brute_force():
    rng = random.Random(0)
    for size in (0, 1, 2, 3, 17, 64, 200):
        for alphabet_size in (1, 2, 9):
            symbols = [rng.randrange(alphabet_size) for _ in range(size)]
            suffix_array = SuffixArray(np.array(symbols, np.int64))
            suffixes = sorted(symbols[i:] for i in range(size))
            assert [symbols[i:] for i in suffix_array.order] == suffixes
            expected_lcp = [
                len(os.path.commonprefix(pair))
                for pair in zip([[], *suffixes], suffixes)
            ]
            assert suffix_array.common_prefixes().tolist() == expected_lcp


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é# ", "a\n", "\n", " \n", "<b>\t", "c\r\n"]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]
        + ["go " * 90] * 2
    )
    rows = (
        apply_repetition_rules(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .select(*METRIC_COLUMNS)
        .collect()
    )
    assert [tuple(row) for row in rows] == [reference_metrics(text) for text in texts]


def test_thresholds_are_enforced_and_inclusive(spark):
    def make_repeated_text(n_repeated, n_between):
        passage = " ".join(f"r{n}" for n in range(n_repeated))
        return " ".join([passage, *(f"u{n}" for n in range(n_between)), passage])

    expected = {
        make_repeated_text(0, 49): (True, False),
        make_repeated_text(0, 50): (False, True),
        make_repeated_text(15, 70): (False, True),
        make_repeated_text(15, 69): (False, False),
        make_repeated_text(25, 50): (False, False),
        make_repeated_text(25, 49): (True, False),
        make_repeated_text(200, 5000): (False, True),
        make_repeated_text(201, 5000): (False, False),
    }
    rows = apply_repetition_rules(make_documents_df(spark, list(expected))).collect()
    assert {row.text: (row.base_failed, row.kept) for row in rows} == expected


def test_long_text_is_measured_without_truncation(spark):
    (row,) = (
        apply_repetition_rules(make_documents_df(spark, ["la di " * 200_000 + "da"]))
        .drop("text")
        .collect()
    )
    assert (row.n_words, row.n_repeat_words, row.longest_repeat) == (
        400_001,
        400_000,
        399_998,
    )


def test_handles_null_ids_column_collisions_and_empty_input(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, ["a b", "a b"], [None, None]),
        "n_words",
        "KEPT",
        "input_0",
    )
    rows = apply_repetition_rules(docs_df).collect()
    assert [(row.doc_id, row.n_words, row.kept, row.input_0) for row in rows] == [
        (None, 2, False, "extra")
    ] * 2
    assert apply_repetition_rules(make_documents_df(spark, [])).collect() == []


def test_keeps_high_quality_sample_documents_that_pass_base_rules(spark, large_dir):
    result_df = repetition_rules(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    assert (
        result_df.filter("quality = 1 AND NOT base_failed")
        .selectExpr("avg(int(kept))")
        .first()[0]
        > 0.97
    )
