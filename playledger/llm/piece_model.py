"""Load a SentencePiece model file into the arrays used for encoding and decoding."""

from __future__ import annotations

import struct
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa

# Field numbers and enum values of the SentencePiece model format.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP, DUMMY_PREFIX, TRIMS_SPACES = 2, 3, 4
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
SPACE_MARK, UNKNOWN_TEXT = "▁", " ⁇ "

NO_MERGE = np.iinfo(np.int32).max


class PieceModel:
    """A lossless unigram or BPE model, with byte fallback and no normalization.

    Other models, and those with user-defined symbols, are rejected. Pieces are stored as UTF-8 with plain spaces.
    """

    def __init__(self, path: str):
        model = _parse_protobuf(Path(path).read_bytes())
        trainer, normalizer = (
            _parse_protobuf(_last(model, field, b"")) for field in (TRAINER, NORMALIZER)
        )
        pieces = [_parse_protobuf(piece) for piece in model[PIECES]]
        kinds = np.array([_last(piece, PIECE_KIND, NORMAL) for piece in pieces])
        model_type = _last(trainer, MODEL_TYPE, UNIGRAM)
        if (
            model_type not in (UNIGRAM, BPE)
            or not np.isin(kinds, (NORMAL, UNKNOWN, CONTROL, BYTE)).all()
        ):
            raise ValueError(
                f"{path} is no unigram or BPE model without user-defined symbols."
            )
        normalizes_input = _last(normalizer, CHARACTER_MAP, b"") or _last(
            normalizer, TRIMS_SPACES, 1
        )
        if (
            normalizes_input
            or _last(trainer, SPACE_AS_SUFFIX, 0)
            or np.count_nonzero(kinds == BYTE) != 256
        ):
            raise ValueError(f"{path} rewrites its input or lacks byte fallback.")

        surfaces = [
            _piece_surface_bytes(_last(piece, PIECE_TEXT, b""), kind)
            for piece, kind in zip(pieces, kinds)
        ]
        self.surfaces = pa.array(surfaces, pa.binary())
        self.lengths = np.array([len(surface) for surface in surfaces], np.int32)
        self.scores = np.array(
            [
                struct.unpack("<f", _last(piece, PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ]
        )
        self.dummy_prefix = bool(_last(normalizer, DUMMY_PREFIX, 1))
        self.unknown = int(np.argmax(kinds == UNKNOWN))
        self.of_byte = np.array(
            sorted(np.flatnonzero(kinds == BYTE), key=surfaces.__getitem__), np.int32
        )

        ids = {
            surfaces[piece].decode(): int(piece)
            for piece in np.flatnonzero(kinds == NORMAL)
        }
        if not set("".join(ids)) <= ids.keys():
            raise ValueError(
                f"{path} has pieces with characters that are no pieces themselves."
            )
        self.is_character = np.isin(
            np.arange(len(pieces)),
            [piece for text, piece in ids.items() if len(text) == 1],
        )
        self.opens_word = np.isin(
            np.arange(len(pieces)),
            [piece for text, piece in ids.items() if text[0] == " "],
        )
        self.merges = MergeChecker(ids, self.scores) if model_type == BPE else None
        usable_ids = self.merges.reachable if self.merges else ids.values()
        self.searched = np.array(
            sorted(
                usable_ids, key=lambda piece: (len(surfaces[piece]), surfaces[piece])
            ),
            np.int32,
        )

        self.longest = int(self.lengths[self.searched].max())
        self.lower_bounds = np.array(
            [surfaces[piece] for piece in self.searched], f"S{self.longest}"
        )
        self.upper_bounds = np.array(
            [surfaces[piece].ljust(self.longest, b"\xff") for piece in self.searched]
        )
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[:, 0x80:0xC0] = False
        for pair in {
            pair
            for piece in usable_ids
            for pair in zip(surfaces[piece], surfaces[piece][1:])
        }:
            self.may_cut[pair] = False


class MergeChecker:
    """Checks whether two pieces are compatible, meaning BPE encodes their concatenation as that same pair.

    A sequence of pieces is the BPE encoding of its text if and only if all adjacent pairs are compatible (Berglund
    and van der Merwe, "Formalizing BPE Tokenization", 2023), which reduces BPE to a path search.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self._ids = ids
        self._texts = {piece: text for text, piece in ids.items()}
        ranks = np.unique(-scores, return_inverse=True)[1]
        self._rank_of = {text: int(ranks[piece]) for text, piece in ids.items()}
        # For each merge that builds a piece from its characters, store its rank and the first/last symbols before it.
        self._steps = max(map(len, ids))
        self._next_rank = np.full(len(scores) * self._steps, NO_MERGE, np.int32)
        self._first = np.repeat(np.arange(len(scores), dtype=np.int32), self._steps)
        self._last = self._first.copy()
        self.reachable = []
        final_merges = {np.iinfo(np.int64).max: NO_MERGE}
        for text, piece in ids.items():
            history = self._history(text)
            if history[-1][1] != piece:
                continue
            self.reachable.append(piece)
            history_slice = slice(
                piece * self._steps, piece * self._steps + len(history)
            )
            (
                self._next_rank[history_slice],
                self._first[history_slice],
                self._last[history_slice],
            ) = zip(*history)
            for rank, left, right in history[-2:-1]:
                final_merges[left << 32 | right] = rank
        self._pairs, self._pair_ranks = np.array(sorted(final_merges.items())).T.copy()

    def _history(self, text: str) -> list[tuple[int, int, int]]:
        symbols, history = list(text), []
        while True:
            ranks = [
                self._rank_of.get(left + right, NO_MERGE)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_rank = min(ranks, default=NO_MERGE)
            history.append((best_rank, self._ids[symbols[0]], self._ids[symbols[-1]]))
            if best_rank == NO_MERGE:
                return history
            pos = ranks.index(best_rank)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def stays_apart(self, left: int, right: int) -> bool:
        """Return whether a single pair is compatible. Byte and control pieces never merge."""
        if left not in self._texts or right not in self._texts:
            return True
        return self._history(self._texts[left] + self._texts[right])[-1][1:] == (
            left,
            right,
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized ``stays_apart``: replay both sides' merges to see if a cross-boundary merge takes precedence."""
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        unique_pairs = pairs.dictionary.to_numpy()
        left = (unique_pairs >> 32) * self._steps
        right = (unique_pairs & 0xFFFFFFFF) * self._steps
        is_compatible = np.ones(len(unique_pairs), bool)
        pending = np.arange(len(unique_pairs))
        while len(pending):
            boundary_pairs = (
                self._last[left].astype(np.int64) << 32 | self._first[right]
            )
            pair_idx = np.searchsorted(self._pairs, boundary_pairs)
            cross_rank = np.where(
                self._pairs[pair_idx] == boundary_pairs,
                self._pair_ranks[pair_idx],
                NO_MERGE,
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            is_merged = (cross_rank < left_rank) & (cross_rank <= right_rank)
            is_compatible[pending[is_merged]] = False
            active = np.flatnonzero(
                ~is_merged & (np.minimum(left_rank, right_rank) < NO_MERGE)
            )
            left = (left + (left_rank <= right_rank))[active]
            right = (right + (left_rank > right_rank))[active]
            pending = pending[active]
        return is_compatible[pairs.indices.to_numpy()]


def _piece_surface_bytes(text: bytes, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(text[1:-1], 16)])
    return {
        NORMAL: text.replace(SPACE_MARK.encode(), b" "),
        UNKNOWN: UNKNOWN_TEXT.encode(),
        CONTROL: b"",
    }[kind]


def _last(message: dict[int, list], field: int, default):
    return message[field][-1] if message[field] else default


def _parse_protobuf(data: bytes) -> dict[int, list]:
    """Parse a protobuf message into value lists keyed by field number: integers for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while data[pos] >= 0x80:
            value, shift, pos = value | (data[pos] & 0x7F) << shift, shift + 7, pos + 1
        pos += 1
        return value | data[pos - 1] << shift

    while pos < len(data):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field].append(data[pos : pos + size])
            pos += size
    return fields
