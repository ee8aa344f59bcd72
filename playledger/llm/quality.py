"""A k-nearest-neighbours (k-NN) document quality classifier using latent semantic analysis (LSA).

See Deerwester et al., "Indexing by Latent Semantic Analysis" (1990). Each word produces three terms: its
lowercase form, its word shape, and the distance to its previous occurrence. Document similarity
therefore reflects topic, typography and repetition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm import arrays
from playledger.llm.frames import (
    BATCH_BYTES,
    labelled_sample,
    sanitize_text,
    with_batch_results,
)
from playledger.llm.words import WordBatch

WORD_TERMS, SHAPE_TERMS, GAP_TERMS = 1024, 496, 16
N_TERMS = WORD_TERMS + SHAPE_TERMS + GAP_TERMS
BLOCK_PRODUCTS = 2**21
# Word shapes map uppercase to "A", digits to "0", and lowercase and non-ASCII to "a". Punctuation is unchanged.
_SHAPE_OF_BYTE = np.array(
    [
        ord("A" if c.isupper() else "0" if c.isdigit() else "a" if c.isalpha() else c)
        for c in map(chr, range(128))
    ]
    + [ord("a")] * 128,
    np.uint8,
)


@dataclass(frozen=True)
class KnnModel:
    """A fitted k-NN model: the LSA ``projection`` and the training examples' unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 8000,
    dimensions: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> KnnModel:
    """Fit LSA on a ``labelled_sample`` of at most ``max_examples`` untruncated texts, and embed those texts.

    Terms are counted on the executors. The driver collects at most ``max_examples * N_TERMS`` term weights,
    regardless of text length, and the model stores ``dimensions`` values per example and per term.
    """

    def serialize_term_weights(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [row.tobytes() for row in _term_weights(texts).astype(np.float16)],
                pa.binary(),
            )
        ]

    sample_df = labelled_sample(docs, labels, label_col, max_examples, id_col, text_col)
    terms_df = with_batch_results(
        sample_df,
        serialize_term_weights,
        [F.col("text")],
        {"terms": "binary"},
        _batch_slices,
    )
    examples = terms_df.select("id", "label", "terms").toArrow().sort_by("id")
    tf = (
        arrays.flatten_bytes(examples["terms"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, N_TERMS)
    )
    idf = (1 + np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)))).astype(
        np.float32
    )
    tfidf = _normalize_rows(tf * idf)
    components = _top_singular_vectors(tfidf, dimensions)
    return KnnModel(
        idf[:, None] * components,
        _normalize_rows(tfidf @ components),
        examples["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame, model: KnnModel, neighbours: int = 15, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the similarity-weighted mean label of the nearest training examples, without a shuffle.

    The model is broadcast, and each document is compared with every example in blocks of ``BLOCK_PRODUCTS``
    dot products. All examples tied with the kth neighbour are included. Weights are cosine similarity to the
    power of 16, so a few close neighbours outweigh many distant ones. A text scores 0 if it is null, has no
    words or has no similar example, or if the model is empty. Texts are not truncated, and duplicate rows
    are scored independently. An existing ``score`` column is overwritten; other columns are preserved,
    including nulls. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.projection, model.vectors, model.labels)
    )

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        projection, examples, labels = broadcast_model.value
        return [
            knn_scores(
                _normalize_rows(_term_weights(texts) @ projection),
                examples,
                labels,
                neighbours,
            )
        ]

    return with_batch_results(
        docs, score_batch, [sanitize_text(text_col)], {"score": "double"}, _batch_slices
    )


def knn_scores(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Compute weighted k-NN scores for unit vectors, as described in ``score_quality``."""
    scores = np.zeros(len(vectors))
    if not len(examples):
        return scores
    kth_index = max(len(examples) - neighbours, 0)
    block_rows = max(BLOCK_PRODUCTS // len(examples), 1)
    for start in range(0, len(vectors), block_rows):
        similarities = vectors[start : start + block_rows] @ examples.T
        thresholds = np.maximum(
            np.partition(similarities, kth_index)[:, kth_index, None], np.float32(1e-6)
        )
        rows, cols = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(examples)
        )
        weights = similarities[rows, cols].astype(np.float64) ** 16
        weight_sums, label_sums = (
            np.bincount(rows, x, len(similarities))
            for x in (weights, weights * labels[cols])
        )
        np.divide(
            label_sums,
            weight_sums,
            out=scores[start : start + block_rows],
            where=weight_sums > 0,
        )
    return scores


def _batch_slices(texts: pa.Array):
    """Split a batch by size, allowing for each text's term vector, which can be much larger than a short text."""
    return arrays.bounded_slices(
        arrays.lengths_to_offsets(pc.binary_length(texts).to_numpy() + N_TERMS // 2),
        BATCH_BYTES,
    )


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix holding the square root of each hashed term's count."""
    words = WordBatch(texts)
    word_ids, vocab = words.encoded()
    word_terms = arrays.hash_texts(pc.utf8_lower(vocab)) % WORD_TERMS
    shapes = _word_shapes(vocab).dictionary_encode()
    shape_terms = (WORD_TERMS + arrays.hash_texts(shapes.dictionary) % SHAPE_TERMS)[
        shapes.indices.to_numpy()
    ]
    gap_terms = (
        WORD_TERMS
        + SHAPE_TERMS
        + np.minimum(np.frexp(_repeat_distances(words, word_ids))[1], GAP_TERMS - 1)
    )
    terms = np.stack(
        [
            word_terms.astype(np.int64)[word_ids],
            shape_terms.astype(np.int64)[word_ids],
            gap_terms,
        ]
    )
    counts = np.bincount(
        (terms + words.text_of * N_TERMS).ravel(), minlength=len(texts) * N_TERMS
    )
    return np.sqrt(counts.astype(np.float32)).reshape(len(texts), N_TERMS)


def _word_shapes(words: pa.Array) -> pa.Array:
    """Return each word's shape, collapsing runs of a character class: ``Don't!!`` becomes ``Aa'a!``."""
    data, offsets = arrays.flatten_bytes(words)
    char_classes = _SHAPE_OF_BYTE[data]
    run_offsets = arrays.run_offsets(char_classes, arrays.offsets_to_run_ids(offsets))
    return arrays.unflatten_bytes(
        char_classes[run_offsets[:-1]], np.searchsorted(run_offsets, offsets)
    )


def _repeat_distances(words: WordBatch, word_ids: np.ndarray) -> np.ndarray:
    """Return the distance in words to each word's previous occurrence in the same text, or 0 if there is none."""
    keys = np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(words)))
    positions = keys & 0xFFFFFFFF
    is_repeat = (np.diff(keys >> 32) == 0) & (np.diff(words.text_of[positions]) == 0)
    distances = np.zeros(len(words), np.float32)
    distances[positions[1:]] = np.diff(positions) * is_repeat
    return distances


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in place. All-zero rows are unchanged."""
    matrix /= np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-20)[:, None]
    return matrix


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Approximate the top right singular vectors by subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], n_components + 16), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    projected = matrix @ basis
    return basis @ np.linalg.eigh(projected.T @ projected)[1][:, ::-1][:, :n_components]
