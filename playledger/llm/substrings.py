"""Remove repeated passages using a compacted De Bruijn graph.

1. Word k-mers are the graph's edges, and a document is a walk through it. The graph is sparse: only the
   minimizer (smallest k-mer) of each window is kept (Roberts et al., "Reducing Storage Requirements for
   Biological Sequence Comparison", 2004). With k at half a window, consecutive minimizers leave no gaps,
   so a walk still covers its text. Identical windows have the same minimizer, so no duplicate is missed.
2. Joins find the repeated edges and their branches, and compact each nonbranching path to its endpoints.
3. The endpoints are mapped back to the source text for verification by digest. Each path is checked as a
   whole, and any of its windows that extend beyond it are checked individually.

All counts are partially aggregated before the shuffle, and Spark can split the joins that are skewed by
a frequent k-mer. No step collects the list of documents that share a passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm import arrays
from playledger.llm.frames import (
    map_batches,
    named_struct,
    temp_column_name,
    text_slices,
    sanitize_text,
    with_batch_results,
)
from playledger.llm.words import WordBatch
from playledger.operators.joins import join_skewed
from playledger.session import materialize, materialize_scoped

# Composite key that identifies a document.
DOCUMENT_KEY = ["id", "checksum"]
MAX_WINDOW = 2**15
EDGE_SCHEMA = (
    "id long, checksum int, kmer long, start int, first_window short, last_window short"
)
CANDIDATE_SCHEMA = "id long, checksum int, claim int, digest_high long, digest_low long"
RESULT_COLUMNS = {
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<start: long, end: long>>",
    "kept_text": "string",
}


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs elsewhere, in any document.

    All occurrences are removed, including the first. Adds ``n_words``, ``n_removed``, ``removed_spans``
    (half-open, zero-based word offsets) and ``kept_text``, which omits each span and its trailing
    whitespace. Input columns with those names are overwritten; all others are preserved.

    Text without duplicates is returned unchanged, and null is treated as empty. Texts are never
    truncated. IDs are integers and may be null or duplicated: every row counts, so the passages of a
    duplicate row are duplicates too. An empty input returns no rows.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"A window has 1 to {MAX_WINDOW} words.")
    row_id_col, checksum_col, paths_col, rejected_col = (
        temp_column_name() for _ in range(4)
    )
    text = sanitize_text(text_col)
    keyed_docs = docs.withColumns(
        dict(zip((row_id_col, checksum_col), _document_key(docs, id_col, text_col)))
    )

    texts = keyed_docs.select(row_id_col, checksum_col, text).toDF(
        *DOCUMENT_KEY, "text"
    )
    edges = map_batches(texts, partial(_emit_kmer_edges, window=window), EDGE_SCHEMA)
    paths = materialize_scoped(
        docs.sparkSession,
        lambda: _compact_paths(materialize(edges), _kmer_length(window)),
    )

    with_paths = join_skewed(
        keyed_docs,
        paths.toDF(row_id_col, checksum_col, paths_col),
        [row_id_col, checksum_col],
        "left",
    )
    fields = {
        "id": F.col(row_id_col),
        "checksum": F.col(checksum_col),
        "text": text,
        "paths": F.col(paths_col),
    }
    hash_input = with_paths.withColumn(temp_column_name(), named_struct(fields)).drop(
        text_col
    )
    # Avoid column pruning so that verification and removal reuse the same shuffle of the texts.
    hash_input = hash_input.toDF(
        *(temp_column_name() for _ in hash_input.columns[:-1]), "cited"
    )
    candidates = map_batches(
        hash_input, partial(_hash_candidate_spans, window=window), CANDIDATE_SCHEMA
    )
    verified = join_skewed(
        with_paths,
        _find_false_positives(candidates).toDF(row_id_col, checksum_col, rejected_col),
        [row_id_col, checksum_col],
        "left",
    )
    inputs = [text, F.col(paths_col), F.col(rejected_col)]
    deduplicated = with_batch_results(
        verified, partial(_remove_spans, window=window), inputs, RESULT_COLUMNS
    )
    return deduplicated.drop(row_id_col, checksum_col, paths_col, rejected_col)


def _document_key(docs: DataFrame, id_col: str, text_col: str) -> tuple[Column, Column]:
    """Return a (long, int) key that distinguishes rows with different IDs or text.

    The key is shuffled with every edge, so unique IDs are used directly because they compress well.
    Otherwise the key is a 96-bit hash, which is enough for billions of texts with the same ID.
    """
    doc_id = F.col(id_col).cast("long")
    if docs.select(F.count("*") == F.count_distinct(doc_id)).first()[0]:
        return doc_id, F.lit(0)
    return F.xxhash64(doc_id, text_col), F.hash(doc_id, text_col)


def _kmer_length(window: int) -> int:
    return window // 2 + 1


def _kmer_hashes(words: WordBatch, k: int) -> np.ndarray:
    """Hash every k consecutive words by repeated doubling; the final two halves may overlap."""
    word_ids, vocabulary = words.encoded()
    hashes = arrays.hash_texts(vocabulary)[word_ids]
    width = 1
    while width < k:
        step = min(width, k - width)
        hashes = arrays.combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _emit_kmer_edges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's edges: the minimizer hash, its start, and its window range relative to that start."""
    k = _kmer_length(window)
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            words = WordBatch(batch["text"][chunk])
            window_starts = np.flatnonzero(words.remaining() >= window)
            if not len(window_starts):
                continue
            kmers = _kmer_hashes(words, k)
            min_offsets = np.lib.stride_tricks.sliding_window_view(
                kmers.astype(np.uint32), window - k + 1
            ).argmin(axis=1)
            minimizer_starts = window_starts + min_offsets[window_starts]
            runs = arrays.run_offsets(minimizer_starts)
            starts = minimizer_starts[runs[:-1]]
            text_indices = words.text_of[starts]
            positions = (starts - words.offsets[text_indices]).astype(np.int32)
            window_bounds = (
                np.stack([window_starts[runs[:-1]], window_starts[runs[1:] - 1]])
                - starts
            ).astype(np.int16)
            keys = batch[chunk].select(DOCUMENT_KEY).take(text_indices).columns
            names = [*DOCUMENT_KEY, "kmer", "start", "first_window", "last_window"]
            yield pa.record_batch(
                [*keys, kmers[starts].view(np.int64), positions, *window_bounds], names
            )


def _compact_paths(edges: DataFrame, k: int) -> DataFrame:
    """Return each document's repeated nonbranching ``paths`` and their window ranges.

    Consecutive edges are merged only if every walk through either passes through both. A document that
    enters a path therefore traverses all of it, and a window inside a path cannot match one outside it.
    """
    repeated_kmers = edges.groupBy("kmer").count().filter("count > 1").select("kmer")
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    first_window = F.col("start") + F.col("first_window")
    last_window = F.col("start") + F.col("last_window")

    def hash_neighbour(offset: int, is_adjacent: Column) -> Column:
        """Hash the previous or next repeated edge with its distance; return null if it is not adjacent."""
        edge_hash = F.xxhash64(
            F.lead("kmer", offset).over(doc_window),
            F.lead("start", offset).over(doc_window) - F.col("start"),
        )
        return F.when(is_adjacent, edge_hash)

    repeated_edges = materialize(
        join_skewed(edges, repeated_kmers, ["kmer"], "left_semi")
        .distinct()
        .withColumns(
            {
                "before": hash_neighbour(
                    -1, F.lag(last_window).over(doc_window) + 1 == first_window
                ),
                "after": hash_neighbour(
                    1, F.lead(first_window).over(doc_window) - 1 == last_window
                ),
            }
        )
    )
    branch_flags = repeated_edges.groupBy("kmer").agg(
        F.expr("count(before) = count(*) AND min(before) = max(before) AS one_way_in"),
        F.expr("count(after) = count(*) AND min(after) = max(after) AS one_way_out"),
    )
    continues_path = F.col("one_way_in") & F.lag("one_way_out", 1, False).over(
        doc_window
    )
    return (
        join_skewed(repeated_edges.drop("before", "after"), branch_flags, ["kmer"])
        .withColumn("opens", (~continues_path).cast("int"))
        .withColumn("path", F.sum("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "path")
        .agg(
            F.min("start").alias("start"),
            (F.max("start") + k).alias("end"),
            F.min(first_window).alias("first_window"),
            F.max(last_window).alias("last_window"),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "end", "first_window", "last_window"))
            ).alias("paths")
        )
    )


def _find_candidate_spans(
    words: WordBatch, paths: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of candidate duplicate spans, and each text's offset into those arrays."""
    paths, offsets = arrays.flatten_lists(paths)
    text_starts = words.offsets[arrays.offsets_to_run_ids(offsets)]
    start, end, first_window, last_window = (
        field.to_numpy() + text_starts for field in paths.flatten()
    )
    n_windows = last_window - first_window + 1
    window_starts = arrays.concat_ranges(first_window, n_windows)
    overhanging = window_starts[
        (window_starts < np.repeat(start, n_windows))
        | (window_starts + window > np.repeat(end, n_windows))
    ]
    fits_window = end - start >= window
    starts = np.concatenate([start[fits_window], overhanging])
    ends = np.concatenate([end[fits_window], overhanging + window])
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order], np.searchsorted(starts[order], words.offsets)


def _hash_candidate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate span's index within its document and the first 128 bits of its words' SHA-256."""
    for batch in batches:
        batch = pa.RecordBatch.from_struct_array(batch["cited"])
        batch = batch.filter(batch["paths"].is_valid())
        for chunk in text_slices(batch["text"]):
            words = WordBatch(batch["text"][chunk])
            starts, ends, offsets = _find_candidate_spans(
                words, batch["paths"][chunk], window
            )
            digests = b"".join(
                hashlib.sha256(phrase).digest()
                for phrase in words.phrases(starts, ends)
            )
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 4).T[:2]
            text_indices = arrays.offsets_to_run_ids(offsets)
            span_indices = (
                np.arange(len(text_indices)) - offsets[text_indices]
            ).astype(np.int32)
            keys = batch[chunk].select(DOCUMENT_KEY).take(text_indices).columns
            yield pa.record_batch(
                [*keys, span_indices, high, low],
                [*DOCUMENT_KEY, "claim", "digest_high", "digest_low"],
            )


def _find_false_positives(candidates: DataFrame) -> DataFrame:
    """Return, per document, the indices of candidate spans whose digest occurs only once.

    A false positive is the only row in its group, so the aggregation can return its document key and
    index directly. This avoids a join over every copy of a frequent passage.
    """
    key_aggs = (F.min(name).alias(name) for name in (*DOCUMENT_KEY, "claim"))
    singletons = (
        candidates.groupBy("digest_high", "digest_low")
        .agg(F.count("*").alias("n"), *key_aggs)
        .filter("n = 1")
    )
    return singletons.groupBy(*DOCUMENT_KEY).agg(F.collect_list("claim"))


def _remove_spans(
    texts: pa.Array, paths: pa.Array, refuted: pa.Array, window: int
) -> list:
    words = WordBatch(texts)
    starts, ends, offsets = _find_candidate_spans(words, paths, window)
    rejected_indices, rejected_offsets = arrays.flatten_lists(refuted)
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        offsets[arrays.offsets_to_run_ids(rejected_offsets)]
        + rejected_indices.to_numpy()
    ] = False
    is_removed = arrays.span_mask(starts[is_duplicate], ends[is_duplicate], len(words))

    runs = arrays.run_offsets(is_removed, words.text_of)
    starts = runs[:-1][is_removed[runs[:-1]]]
    ends = runs[1:][is_removed[runs[:-1]]]
    text_indices = words.text_of[starts]
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[text_indices], ends - words.offsets[text_indices]],
        ["start", "end"],
    )
    span_offsets = np.searchsorted(starts, words.offsets)

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.byte_offsets[text_indices + 1],
    )
    output_bytes = np.delete(
        words.data, arrays.concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    output_offsets = (
        words.byte_offsets
        - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    return [
        words.counts,
        arrays.run_sums(is_removed, words.offsets),
        arrays.unflatten_lists(spans, span_offsets),
        arrays.unflatten_bytes(output_bytes, output_offsets).cast(pa.string()),
    ]
