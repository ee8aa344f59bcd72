"""Toxicity scoring with a factorization machine over hashed terms.

See Rendle, "Factorization Machines" (ICDM 2010). Each term has a weight and a vector of latent factors, and
each pair of terms in a document contributes the dot product of their factors. An insult combined with the
name of a group can therefore score higher than the two do separately, which a linear model cannot express.

Most terms carry no signal about toxicity, and their noise would accumulate in long texts. Training therefore
keeps the model sparse: Spark scores every term against the current residuals and selects the most
informative ones (Perkins, Lacker and Theiler, "Grafting", 2003), and regularization prunes unhelpful ones.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm import arrays
from playledger.llm.frames import (
    labelled_sample,
    list_slices,
    sanitize_text,
    with_batch_results,
)
from playledger.llm.words import WHITE_SPACE, WordBatch
from playledger.session import materialize, scratch_scope

SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# Typographic punctuation to trim from both ends of a word.
UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…‹›"
# Longer words also emit prefixes of these lengths as stems, so inflected forms share a term.
STEM_LENGTHS = (5, 7)
TERM_BITS = 40
TERMS_TYPE = "array<struct<term: long, value: float>>"
# A term's value is its count, capped at MAX_COUNT and then halved. Texts longer than USUAL_WORDS contain
# terms by chance, so their counts are damped by the cube root of their relative length.
MAX_COUNT, USUAL_WORDS = 4, 300


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Gain, penalties and ``toxic_weight`` are in units of a non-toxic example's loss."""

    max_examples: int = 16_000
    passes: int = 3
    terms_per_pass: int = 150
    min_gain: float = 1.5
    factors: int = 4
    steps: int = 200
    toxic_weight: float = 3.0
    term_penalty: float = 3.0
    factor_penalty: float = 6.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: the hashes of the selected ``terms``, each with a weight and a row of latent factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, term_lists: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each term list from ``extract_hashed_terms``.

        Pairwise interactions are computed in linear time.
        """
        rows, term_indices, values = _lookup_terms(term_lists, self.terms)
        self_interactions = np.square(self.factors).sum(axis=1)[
            term_indices
        ] * np.square(values)
        logits = self.bias + np.bincount(
            rows,
            self.weights[term_indices] * values - self_interactions / 2,
            len(term_lists),
        )
        for factor in self.factors.T:
            logits += (
                np.square(
                    np.bincount(rows, factor[term_indices] * values, len(term_lists))
                )
                / 2
            )
        return _sigmoid(logits)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> FactorizationMachine:
    """Fit a model on a ``labelled_sample`` of at most ``training.max_examples`` untruncated texts.

    Full term lists stay on the executors. Only selected terms are collected to the driver, at most ``passes``
    times ``terms_per_pass`` per example. With no examples, the model scores every text as non-toxic.
    """
    model = FactorizationMachine(
        np.zeros(0, np.int64), -3.0, np.zeros(0), np.zeros((0, training.factors))
    )
    sample = labelled_sample(
        docs, labels, label_col, training.max_examples, id_col, text_col
    )
    hashed = with_batch_results(
        sample,
        lambda texts: [extract_hashed_terms(texts)],
        [F.col("text")],
        {"terms": TERMS_TYPE},
    )
    with scratch_scope():
        examples = materialize(hashed.drop("text"))
        count, positive_rate = examples.select(F.count("*"), F.avg("label")).first()
        if not count:
            return model
        model = replace(
            model,
            bias=float(
                np.log(
                    (count * positive_rate + 0.5) / (count * (1 - positive_rate) + 0.5)
                )
            ),
        )
        for _ in range(training.passes):
            new_terms = _select_candidate_terms(examples, model, training)
            if not len(new_terms):
                break
            model = _refit(model, new_terms, examples, training)
    return model


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic. Requires no shuffle.

    Terms count regardless of their position, in texts of any length. Null or empty text is scored from the
    bias alone. Identical texts and duplicate rows get the same score. An existing ``score`` column is
    overwritten; all others are preserved, including nulls. An empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.probabilities(extract_hashed_terms(texts))]

    return with_batch_results(
        docs, score_batch, [sanitize_text(text_col)], {"score": "double"}
    )


def extract_hashed_terms(texts: pa.Array) -> pa.Array:
    """Return a hashed ``term`` and ``value`` for each text's words and stems, lowercased and split on punctuation."""
    words = WordBatch(texts, SEPARATORS)
    word_ids, vocabulary = words.encoded()
    vocabulary = pc.utf8_trim(pc.utf8_lower(vocabulary), UNICODE_PUNCTUATION)
    lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]

    def pack_keys(hashes: np.ndarray) -> np.ndarray:
        return (
            words.text_of << TERM_BITS
            | (hashes.view(np.int64) % 2**TERM_BITS)[word_ids]
        )

    keys = [pack_keys(arrays.hash_texts(vocabulary))]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        keys.append(
            pack_keys(~arrays.hash_texts(stems.dictionary)[stems.indices.to_numpy()])[
                lengths > length
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, terms = np.divmod(keys, 2**TERM_BITS)
    damping = np.cbrt(np.maximum(words.counts / USUAL_WORDS, 1))[rows]
    return _as_term_lists(
        rows, terms, np.minimum(counts / damping, MAX_COUNT) / 2, len(texts)
    )


def _as_term_lists(
    rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.Array:
    entries = pa.StructArray.from_arrays(
        [terms, values.astype(np.float32)], ["term", "value"]
    )
    return arrays.unflatten_lists(entries, np.searchsorted(rows, np.arange(n_rows + 1)))


def _lookup_terms(
    term_lists: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term index and value of every entry whose term is in ``terms``."""
    entries, offsets = arrays.flatten_lists(term_lists)
    entry_terms, values = entries.flatten()
    term_indices = pc.index_in(entry_terms, pa.array(terms)).fill_null(-1).to_numpy()
    matches = np.flatnonzero(term_indices >= 0)
    return (
        np.searchsorted(offsets, matches, "right") - 1,
        term_indices[matches],
        values.to_numpy()[matches],
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _select_candidate_terms(
    examples: DataFrame, model: FactorizationMachine, training: TrainingConfig
) -> np.ndarray:
    """Select the new terms whose individual weights would reduce the loss most, estimated by one Newton step."""
    scored = with_batch_results(
        examples,
        lambda terms: [model.probabilities(terms)],
        [F.col("terms")],
        {"p": "double"},
        list_slices,
    )
    gain = "pow(greatest(sum(value * (label - p)), 0), 2) / (sum(value * value * p * (1 - p)) + 1) / 2"
    top_terms = (
        scored.select("label", "p", F.inline("terms"))
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.expr(gain).alias("gain"))
        .filter(
            (F.col("n") > 1)
            & (F.col("gain") > training.min_gain)
            & ~F.col("term").isin(model.terms.tolist())
        )
        .orderBy(F.round("gain", 6).desc(), "term")
        .limit(training.terms_per_pass)
    )
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _refit(
    model: FactorizationMachine,
    new_terms: np.ndarray,
    examples: DataFrame,
    training: TrainingConfig,
) -> FactorizationMachine:
    """Continue training with ``new_terms`` added, then prune terms whose weight and factors are all near zero."""
    terms = np.concatenate([model.terms, new_terms])

    def filter_terms(term_lists: pa.Array) -> list[pa.Array]:
        rows, term_indices, values = _lookup_terms(term_lists, terms)
        return [_as_term_lists(rows, terms[term_indices], values, len(term_lists))]

    table = with_batch_results(
        examples, filter_terms, [F.col("terms")], {"terms": TERMS_TYPE}, list_slices
    ).toArrow()
    table = table.sort_by("id")
    rows, term_indices, values = _lookup_terms(table["terms"].combine_chunks(), terms)
    features = np.zeros((len(table), len(terms)), np.float32)
    features[rows, term_indices] = values

    parameters = (
        np.random.default_rng(0)
        .normal(0, 0.05, (len(terms), 1 + training.factors))
        .astype(np.float32)
    )
    parameters[: len(model.terms)] += np.column_stack([model.weights, model.factors])
    bias, parameters = _optimize_adam(
        features, table["label"].to_numpy(), model.bias, parameters, training
    )
    is_active = np.abs(parameters).max(axis=1) > 0.05
    return FactorizationMachine(
        terms[is_active], bias, parameters[is_active, 0], parameters[is_active, 1:]
    )


def _optimize_adam(
    features: np.ndarray,
    labels: np.ndarray,
    bias: float,
    parameters: np.ndarray,
    training: TrainingConfig,
) -> tuple[float, np.ndarray]:
    """Minimize the logistic loss with Adam. Each row of ``parameters`` holds a term's weight, then its factors.

    Factors have an L2 penalty. Weights have a log penalty, which zeroes small weights and barely shrinks
    large ones. Weights are non-negative, so a large number of harmless words cannot offset an insult.
    """
    flat_params = np.append(parameters, np.float32(bias))
    parameters = flat_params[:-1].reshape(parameters.shape)
    weights = parameters[:, 0]
    factors = parameters[:, 1:]
    features_sq = np.square(features)
    sample_weights = 1 + (training.toxic_weight - 1) * labels
    first_moment = np.zeros_like(flat_params)
    second_moment = np.zeros_like(flat_params)
    for step in range(1, training.steps + 1):
        sums = features @ parameters
        interactions = (
            np.square(sums[:, 1:]).sum(axis=1)
            - features_sq @ np.square(factors).sum(axis=1)
        ) / 2
        errors = (
            sample_weights
            * (
                _sigmoid(np.clip(flat_params[-1] + sums[:, 0] + interactions, -30, 30))
                - labels
            )
        ).astype(np.float32)
        sums[:, 0] = 1
        grads = features.T @ (errors[:, None] * sums)
        grads[:, 1:] += (training.factor_penalty - errors @ features_sq)[
            :, None
        ] * factors
        grads = np.append(grads, errors.sum())

        first_moment = 0.9 * first_moment + 0.1 * grads
        second_moment = 0.95 * second_moment + 0.05 * np.square(grads)
        learning_rate = 0.3 * min(step / 10, 1) * (1 - step / (training.steps + 1))
        step_sizes = learning_rate / (np.sqrt(second_moment / (1 - 0.95**step)) + 0.3)
        flat_params -= step_sizes * first_moment / (1 - 0.9**step)
        shrinkage = (
            training.term_penalty
            / (1 + np.abs(weights))
            * step_sizes[:-1].reshape(parameters.shape)[:, 0]
        )
        weights -= np.minimum(weights, shrinkage)
    return float(flat_params[-1]), parameters.astype(np.float64)
