"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index has a
posting list of fingerprints for each (position, byte), and only candidate pairs that share at least
8 - d posting lists are verified.

Each posting list holds about 1/256 of the corpus, so no task scans a full list. Instead, the shuffle
groups fingerprints by their first matching bytes: a cell is the intersection of a few posting lists, and
its task counts matches at the later positions. Fingerprints are deduplicated before indexing, and dense
cells emit a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm import arrays
from playledger.llm.frames import (
    map_batches,
    named_struct,
    temp_column_name,
    sanitize_text,
    with_batch_results,
)
from playledger.llm.words import WordBatch
from playledger.operators.components import find_component_roots
from playledger.operators.joins import join_skewed
from playledger.session import materialize, materialize_with_metrics

SHINGLE_SEED = 42
# At or above this many distinct fingerprints, intersecting three posting lists per cell is cheaper than two.
DEEP_INDEX_FROM = 50_000_000
# Cells with more rows than this are split into chunks, and each pair of chunks is processed separately.
CELL_ROWS = 4096
# Cells with more candidate pairs per member than this are treated as dense: the count filter would prune few pairs.
PAIRS_PER_MEMBER = 32
MEMBERS_PER_BATCH = 50_000

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` with the bits that are set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than
    ``shingle_words`` forms a single shingle. A text that is null or has no words gets fingerprint 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_batch_results(
        docs, fingerprint_fn, [sanitize_text(text_col)], {"fingerprint": "long"}
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance`` (0 to 6). Texts are not
    truncated, and null or empty texts are matched like any other. Duplicate rows are preserved. Rows with
    null ids are matched too, and a component with only null ids has a null ``component_id``. Other columns
    are ignored. Empty input returns no rows.
    """
    groups_df = _assign_groups(docs, shingle_words, max_distance, id_col, text_col)
    return groups_df.select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each ``group_near_duplicates`` group, preserving all columns.

    Null ids sort last. Ties on id are broken by a hash of the text. If both are equal, one of the tied
    rows is kept arbitrarily.
    """
    join_keys = id_key, checksum_key = [temp_column_name(), temp_column_name()]
    canonical_df = _assign_groups(docs, shingle_words, max_distance, id_col, text_col)
    canonical_df = (
        canonical_df.filter("id <=> first.id AND checksum = first.checksum")
        .select("id", "checksum")
        .distinct()
    )
    keyed_df = docs.withColumns(
        {
            id_key: F.struct(F.col(id_col).alias("id")),
            checksum_key: F.xxhash64(text_col),
        }
    )
    canonical_df = canonical_df.select(F.struct("id"), "checksum").toDF(*join_keys)
    return (
        keyed_df.dropDuplicates(join_keys)
        .join(canonical_df, join_keys, "left_semi")
        .drop(*join_keys)
    )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    depth: int = 2,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct near-duplicate fingerprints.

    The edges yield the same connected components as the set of all pairs within ``max_distance``. A cell is
    the intersection of ``depth`` posting lists. ``depth`` and ``cell_rows`` only tune performance.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "The distance must be 0 to 6, so that linked fingerprints share at least two bytes."
        )
    depth = min(depth, 7 - max_distance)
    # At most max_distance bytes differ, so a near-duplicate pair's first matching bytes fall within these positions.
    byte_masks = F.array(
        *map(_byte_mask_struct, combinations(range(max_distance + depth), depth))
    )
    cell_keys = ["mask", "bytes"]
    postings_df = fingerprints.select("fingerprint", F.inline(byte_masks)).withColumn(
        "bytes", F.expr("fingerprint & mask")
    )
    large_cells_df = materialize(
        postings_df.groupBy(*cell_keys)
        .agg(F.ceil(F.count("*") / cell_rows).alias("chunks"))
        .filter("chunks > 1")
    )
    chunk_pairs_df = (
        join_skewed(postings_df, large_cells_df, cell_keys, "left")
        .withColumn("chunk", F.expr("pmod(xxhash64(fingerprint), coalesce(chunks, 1))"))
        .withColumn("partner", F.expr("explode(sequence(0, coalesce(chunks, 1) - 1))"))
        .groupBy(
            *cell_keys,
            "last",
            F.least("chunk", "partner"),
            F.greatest("chunk", "partner"),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )
    search_fn = partial(_search_cells, max_distance=max_distance, depth=depth)
    return map_batches(
        chunk_pairs_df.select("last", "members"), search_fn, "a long, b long"
    )


def _byte_mask_struct(positions: tuple[int, ...]) -> Column:
    """Build a struct with a bit ``mask`` selecting the given byte positions, and the ``last`` position."""
    mask = sum(0xFF << 8 * position for position in positions)
    return named_struct(
        {"mask": F.lit(mask).cast("long"), "last": F.lit(positions[-1])}
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``id``, text ``checksum``, ``fingerprint`` and its group's canonical row (``first``)."""
    input_df = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("checksum"),
        F.col(text_col).alias("text"),
    )
    fingerprints_df = materialize(
        with_fingerprints(input_df, shingle_words).drop("text")
    )
    canonical_row = F.min(F.struct(F.isnull("id"), "id", "checksum")).alias("first")
    distinct_df, metrics = materialize_with_metrics(
        fingerprints_df.groupBy("fingerprint").agg(canonical_row), n=F.count("*")
    )
    edges_df = find_fingerprint_edges(
        distinct_df, max_distance, depth=2 if metrics["n"] < DEEP_INDEX_FROM else 3
    )
    components_df = distinct_df.join(
        find_component_roots(edges_df).toDF("fingerprint", "root"),
        "fingerprint",
        "left",
    )
    components_df = components_df.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    return join_skewed(
        fingerprints_df,
        join_skewed(components_df.drop("first"), canonical_df, ["root"]),
        ["fingerprint"],
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = WordBatch(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)[words.text_of]
    starts = np.flatnonzero(words.remaining() >= lengths)
    shingles = words.phrases(starts, starts + lengths[starts])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", len(starts)
    )
    text_ids = words.text_of[starts]
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts) > np.bincount(text_ids, minlength=len(texts))[:, None]
    )
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]


def _search_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int, depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.bounded_slices(
            arrays.flatten_lists(batch["members"])[1], MEMBERS_PER_BATCH
        ):
            members, offsets = arrays.flatten_lists(batch["members"][row_slice])
            members = members.to_numpy().view("<u8")
            left, right, match_counts, dense_cells = _count_candidate_pairs(
                members, offsets, batch["last"][row_slice].to_numpy()
            )
            is_candidate = depth + match_counts >= 8 - max_distance
            pairs = np.stack(
                [members[left[is_candidate]], members[right[is_candidate]]]
            )
            edges = [pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance]]
            edges += [
                _spanning_forest_edges(
                    members[offsets[cell] : offsets[cell + 1]], max_distance
                )
                for cell in dense_cells
            ]
            yield pa.record_batch(
                list(np.ascontiguousarray(np.hstack(edges)).view(np.int64)), ["a", "b"]
            )


def _count_candidate_pairs(
    members: np.ndarray, offsets: np.ndarray, last_positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count the posting lists shared by member pairs after their cell's last key position.

    Return the left and right member indices, their match counts, and the indices of the skipped dense cells.
    """
    cell_ids = arrays.offsets_to_run_ids(offsets)
    member_idx, position = np.nonzero(np.arange(8) > last_positions[cell_ids, None])
    byte = members.view(np.uint8).reshape(-1, 8)[member_idx, position]
    postings = np.sort(
        (cell_ids[member_idx] << 11 | position << 8 | byte) << 32 | member_idx
    )
    list_offsets = arrays.run_offsets(postings >> 32)
    member_idx = postings & 0xFFFFFFFF
    next_idx = np.arange(1, len(postings) + 1)
    n_pairs = np.repeat(list_offsets[1:], np.diff(list_offsets)) - next_idx
    is_dense = np.bincount(
        cell_ids[member_idx], n_pairs, len(last_positions)
    ) > PAIRS_PER_MEMBER * np.diff(offsets)
    n_pairs[is_dense[cell_ids[member_idx]]] = 0
    pair_keys = (
        np.repeat(member_idx, n_pairs) << 32
        | member_idx[arrays.concat_ranges(next_idx, n_pairs)]
    )
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, match_counts, np.flatnonzero(is_dense)


def _spanning_forest_edges(unvisited: np.ndarray, max_distance: int) -> np.ndarray:
    """Return at most one edge per member of a dense cell, using BFS that compares only against unvisited members."""
    edges = [np.zeros((2, 0), unvisited.dtype)]
    while len(unvisited):
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            is_neighbour = (
                np.bitwise_count(frontier[:64, None] ^ unvisited) <= max_distance
            ).any(axis=0)
            frontier = frontier[64:]
            if is_neighbour.any():
                neighbours = unvisited[is_neighbour]
                unvisited = unvisited[~is_neighbour]
                frontier = np.concatenate([frontier, neighbours])
                edges.append(np.stack([np.full_like(neighbours, root), neighbours]))
    return np.hstack(edges)
