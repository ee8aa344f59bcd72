"""Brute-force and held-out accuracy tests for the quality and toxicity classifiers. The texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import quality, queries, toxicity
from playledger.llm.frames import labelled_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    held_out_recall_by_label,
    generate_text,
    with_extra_columns,
)

CLASSIFIERS = [
    (quality.fit_neighbours, quality.score_quality),
    (toxicity.fit_toxicity, toxicity.score_toxicity),
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, mark int")


def test_knn_scores_match_brute_force_including_ties(monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_PRODUCTS", 500)
    rng = np.random.default_rng(0)
    vectors, examples = (
        rng.choice(np.float32([-0.25, 0.25]), (count, 16)) for count in (50, 70)
    )
    labels = rng.integers(0, 2, len(examples))
    expected = []
    for vector in vectors:
        cosines = [float(vector @ example) for example in examples]
        votes = [
            (cosine**16, label)
            for cosine, label in zip(cosines, labels)
            if cosine >= sorted(cosines)[-5]
        ]
        expected.append(
            sum(weight * label for weight, label in votes)
            / sum(weight for weight, _ in votes)
        )
    assert quality.knn_scores(vectors, examples, labels, 5) == pytest.approx(expected)


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = toxicity.FactorizationMachine(
        np.arange(10, 16), -1.0, rng.normal(size=6), rng.normal(size=(6, 3))
    )
    doc_terms = [[], [99], [12], [10, 15, 77], [10, 11, 12, 13, 14]]
    doc_terms = [
        [{"term": term, "value": rng.random()} for term in terms] for terms in doc_terms
    ]
    logits = []
    for features in (
        {entry["term"] - 10: entry["value"] for entry in entries if entry["term"] < 16}
        for entries in doc_terms
    ):
        interactions = sum(
            model.factors[a] @ model.factors[b] * features[a] * features[b]
            for a, b in combinations(features, 2)
        )
        logits.append(
            model.bias
            + sum(model.weights[term] * value for term, value in features.items())
            + interactions
        )
    assert model.probabilities(pa.array(doc_terms)) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )


def test_factorization_machine_learns_interactions_a_linear_model_cannot(spark):
    rng = random.Random(0)
    phrase_labels = {
        "Slimy goblins!": 1,
        "rusty robots": 1,
        "slimy robots": 0,
        "rusty goblins": 0,
        "slimy": 0,
        "robots": 0,
    }
    phrases = [rng.choice([*phrase_labels, ""]) for _ in range(900)]
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_text(n, 20, 300)} {phrase} {generate_text(-n, 20, 300)}"
            for n, phrase in enumerate(phrases)
        ],
    )
    labels_df = make_labels_df(
        spark,
        (
            (doc_id, phrase_labels.get(phrase, 0))
            for doc_id, phrase in enumerate(phrases)
        ),
    )

    def evaluate_accuracy(factors):
        model = toxicity.fit_toxicity(
            docs_df,
            labels_df.filter("doc_id < 600"),
            "mark",
            toxicity.TrainingConfig(factors=factors),
        )
        held_out_df = toxicity.score_toxicity(docs_df, model).join(
            labels_df.filter("doc_id >= 600"), "doc_id"
        )
        return held_out_df.filter("int(score >= 0.5) = mark").count() / 300

    assert evaluate_accuracy(factors=4) > 0.97 and evaluate_accuracy(factors=0) < 0.88


def test_labelled_sample_limits_size_and_deduplicates_texts(spark):
    docs_df = make_documents_df(
        spark,
        ["same", "same", "b", "a", *map(str, range(50))],
        [0, 1, 2, 2, None, *range(3, 52)],
    )
    labels_df = make_labels_df(
        spark, [(0, 1), (1, 0), (2, 1), (2, 1), (3, None), (4, 7), (None, 1), (999, 1)]
    )
    rows = labelled_sample(docs_df, labels_df, "mark", 10, "doc_id", "text").collect()
    assert sorted(map(tuple, rows)) == [("a", 2, 1.0), ("same", 0, 0.5)]
    labels_df = make_labels_df(spark, ((doc_id, 1) for doc_id in range(3, 52)))
    assert (
        labelled_sample(docs_df, labels_df, "mark", 10, "doc_id", "text").count() == 10
    )


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_handles_edge_cases_column_collisions_and_empty_input(spark, fit, score):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 300_000)]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts * 2, [None, *range(1, len(texts))] * 2),
        "score",
        "label",
        "terms",
        "id",
    )
    for labels_df in (
        make_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in range(9))),
        make_labels_df(spark, []),
    ):
        model = fit(docs_df, labels_df, "mark")
        scores = [
            row.score
            for row in score(docs_df, model)
            .filter("label = 'extra'")
            .drop("text")
            .collect()
        ]
        assert (
            all(0 <= value <= 1 for value in scores)
            and scores[0] == scores[1] == scores[2]
        )
        assert scores[: len(texts)] == pytest.approx(scores[len(texts) :], abs=1e-5)
    assert score(make_documents_df(spark, []), model).collect() == []


def test_quality_recall_on_held_out_documents(spark, large_dir):
    assert (
        min(
            held_out_recall_by_label(
                spark, queries.quality_scores(spark, large_dir), large_dir, "quality"
            )
        )
        > 0.98
    )


def test_toxicity_recall_on_held_out_documents(spark, large_dir):
    """Recall is higher on prose because some low-quality texts are labelled toxic but contain no toxic words."""
    predictions_df = queries.toxicity_scores(spark, large_dir)
    specificity, prose_recall = held_out_recall_by_label(
        spark, predictions_df, large_dir, "toxic", among="toxic = 0 OR quality = 1"
    )
    assert specificity > 0.99 and prose_recall > 0.95
    _, overall_recall = held_out_recall_by_label(
        spark, predictions_df, large_dir, "toxic"
    )
    assert overall_recall > 0.9
