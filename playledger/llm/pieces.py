"""SentencePiece encoding (via suffix-array matching) and decoding.

Each batch is split at boundaries that no piece can span. The segments are deduplicated, concatenated and
indexed with a suffix array. Two binary searches per piece find all its occurrences, which form the edges of a
lattice. The edges are sorted by position and relaxed, and the resulting path is the encoding. A unigram
model keeps the edge with the best total score (Viterbi). A BPE model, whose scores are merge ranks, keeps
the one edge that is compatible with the preceding piece. In both cases the ids match SentencePiece's output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm import arrays
from playledger.llm.frames import (
    list_slices,
    text_slices,
    sanitize_text,
    with_batch_results,
)
from playledger.llm.piece_model import SPACE_MARK, PieceModel
from playledger.llm.suffix_array import SuffixArray

# The lattice uses on the order of a hundred bytes per indexed byte.
INDEX_BYTES = 256 * 1024
# Relaxation is vectorized across segments up to this offset. The few longer segments continue one edge at a time.
SHARED_OFFSETS = 64
# This byte never occurs in valid UTF-8.
SEPARATOR = 0xFF

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text). Requires no shuffle.

    No BOS or EOS token is added. Null or empty texts yield no ids, and long texts are never truncated.
    Only texts containing U+2581 fail the round trip, because SentencePiece treats it as a space. Unigram
    models break ties in favour of the path with the longer last piece. Rows are encoded independently, so
    duplicates get identical ids. Existing columns with the output names are replaced; other columns are
    preserved, including nulls. Empty input returns no rows.
    """
    output_schema = {
        "token_ids": "array<int>",
        "n_tokens": "long",
        "round_trip": "boolean",
    }
    return with_batch_results(
        docs, partial(_encode, model=model), [sanitize_text(text_col)], output_schema
    )


def decode(df: DataFrame, model: PieceModel, ids_col: str = "token_ids") -> DataFrame:
    """Decode each list of token ids into ``text``, replacing any existing column with that name.

    Null lists, empty lists and control pieces decode to an empty string. Null or out-of-vocabulary ids
    map to the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoded = with_batch_results(
        df,
        lambda ids: [_decode(ids, model)],
        [F.col(ids_col)],
        {"text": "binary"},
        list_slices,
    )
    return decoded.withColumn("text", sanitize_text("text"))


def _encode(texts: pa.Array, model: PieceModel) -> list:
    normalized = pc.replace_substring(texts, SPACE_MARK, " ")
    data, offsets = arrays.flatten_bytes(normalized)
    if model.dummy_prefix:
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + arrays.lengths_to_offsets(non_empty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = model.may_cut.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = arrays.unflatten_bytes(data, boundaries).dictionary_encode()

    unique_segments = segments.dictionary
    paths = [
        _encode_segments(unique_segments[chunk], model)
        for chunk in text_slices(unique_segments, INDEX_BYTES)
    ]
    paths = pa.chunked_array(paths, pa.list_(pa.int32())).combine_chunks()
    ids, id_offsets = arrays.flatten_lists(paths.take(segments.indices))
    id_offsets = id_offsets[np.searchsorted(boundaries, offsets)]
    token_ids = arrays.unflatten_lists(ids, id_offsets)
    return [
        token_ids,
        np.diff(id_offsets),
        pc.equal(_decode(token_ids, model), texts.cast(pa.binary())),
    ]


def _decode(token_ids: pa.Array, model: PieceModel) -> pa.Array:
    ids, offsets = arrays.flatten_lists(token_ids)
    ids = ids.fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.lengths)), ids, model.unknown)
    data, piece_offsets = arrays.flatten_bytes(model.surfaces.take(ids))
    offsets = piece_offsets[offsets]
    if model.dummy_prefix:
        has_prefix = np.diff(offsets) > 0
        first_pieces = ids[
            np.searchsorted(piece_offsets, offsets[:-1][has_prefix], "right") - 1
        ]
        has_prefix[np.flatnonzero(has_prefix)] = model.opens_word[first_pieces]
        data = np.delete(data, offsets[:-1][has_prefix])
        offsets = offsets - arrays.lengths_to_offsets(has_prefix)
    return arrays.unflatten_bytes(data, offsets).cast(pa.binary())


def _encode_segments(segments: pa.Array, model: PieceModel) -> pa.Array:
    """Return the token ids for each segment."""
    data, offsets = arrays.flatten_bytes(segments)
    text = np.insert(data, offsets[1:], SEPARATOR)
    offsets = offsets + np.arange(len(offsets))
    starts, pieces = _find_lattice_edges(text, model)
    ends = starts + model.lengths[pieces]

    pos_in_segment = np.arange(len(text)) - np.repeat(offsets[:-1], np.diff(offsets))
    bucket_ids = np.minimum(pos_in_segment, SHARED_OFFSETS).astype(np.uint8)[ends]
    counts = np.bincount(bucket_ids, minlength=SHARED_OFFSETS + 1)
    *buckets, tail_idx = np.split(
        np.argsort(bucket_ids, kind="stable"), np.cumsum(counts[:-1])
    )
    tail_idx = tail_idx[np.argsort(ends[tail_idx], kind="stable")]
    edge_batches = (
        (starts[bucket], ends[bucket], pieces[bucket])
        for bucket in buckets
        if len(bucket)
    )
    tail_edges = zip(
        *(memoryview(column[tail_idx]) for column in (starts, ends, pieces))
    )

    last_piece = np.full(len(text), model.unknown, np.int32)
    if model.merges:
        _relax_by_merges(last_piece, edge_batches, tail_edges, model)
    else:
        _relax_by_scores(
            last_piece,
            np.where(pos_in_segment == 0, 0.0, -np.inf),
            edge_batches,
            tail_edges,
            model,
        )

    on_path = np.zeros(len(text), bool)
    positions = offsets[1:] - 1
    while len(positions):
        on_path[positions] = True
        positions = positions - model.lengths[last_piece[positions]]
        positions = positions[pos_in_segment[positions] > 0]
    token_ends = np.flatnonzero(on_path)
    return arrays.unflatten_lists(
        last_piece[token_ends], np.searchsorted(token_ends, offsets)
    )


def _find_lattice_edges(
    text: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's start and piece id, shorter pieces first. Out-of-vocabulary characters use byte fallback."""
    padded = text.tobytes() + bytes([SEPARATOR]) * max(model.longest, 8)
    prefix_keys = np.ndarray(len(text), ">u8", padded, strides=1).astype(np.uint64)
    order = SuffixArray(prefix_keys, width=8, depth=model.longest).order
    suffixes = np.ndarray(len(text), f"S{model.longest}", padded, strides=1)
    low = np.searchsorted(suffixes, model.lower_bounds, "left", order)
    counts = np.searchsorted(suffixes, model.upper_bounds, "right", order) - low
    starts = order[arrays.concat_ranges(low, counts)]
    pieces = np.repeat(model.searched, counts)

    char_edges = np.flatnonzero(model.is_character[pieces])
    in_vocab = arrays.span_mask(
        starts[char_edges],
        starts[char_edges] + model.lengths[pieces[char_edges]],
        len(text),
    )
    fallback_starts = np.flatnonzero(~in_vocab & (text != SEPARATOR))
    return np.concatenate([starts, fallback_starts]), np.concatenate(
        [pieces, model.of_byte[text[fallback_starts]]]
    )


def _relax_by_merges(
    last_piece: np.ndarray,
    edge_batches: Iterator[Edges],
    tail_edges: Iterator[tuple],
    model: PieceModel,
) -> None:
    """Fill ``last_piece`` with the final piece of the BPE encoding ending at each position."""
    for starts, ends, pieces in edge_batches:
        is_compatible = model.merges.stay_apart(last_piece[starts], pieces)
        last_piece[ends[is_compatible]] = pieces[is_compatible]
    is_compatible_pair = cache(model.merges.stays_apart)
    last_piece_view = memoryview(last_piece)
    for start, end, piece in tail_edges:
        if is_compatible_pair(last_piece_view[start], piece):
            last_piece_view[end] = piece


def _relax_by_scores(
    last_piece: np.ndarray,
    best_scores: np.ndarray,
    edge_batches: Iterator[Edges],
    tail_edges: Iterator[tuple],
    model: PieceModel,
) -> None:
    """Fill ``last_piece`` and ``best_scores`` with the final piece and score of the best path to each position."""
    for starts, ends, pieces in edge_batches:
        path_scores = best_scores[starts] + model.scores[pieces]
        np.maximum.at(best_scores, ends, path_scores)
        best_edges = np.flatnonzero(path_scores == best_scores[ends])[::-1]
        unique_ends, longest_idx = np.unique(ends[best_edges], return_index=True)
        last_piece[unique_ends] = pieces[best_edges[longest_idx]]
    for start, end, piece in tail_edges:
        if (path_score := best_scores[start] + model.scores[piece]) >= best_scores[end]:
            best_scores[end], last_piece[end] = path_score, piece
