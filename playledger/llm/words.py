"""Word tokenization on ASCII whitespace: the space and the control characters from tab to carriage return."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"


def word_count(text: Column) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s{2,}|[\t-\r]", " "))


class WordBatch:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.byte_offsets = arrays.flatten_bytes(texts)
        lookup_table = bytes(byte not in separators for byte in range(256))
        self.in_word = np.frombuffer(self.data.tobytes().translate(lookup_table), bool)
        prev_in_word = np.insert(self.in_word, 0, False)
        next_in_word = np.append(self.in_word, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.byte_offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        self.text_of = arrays.offsets_to_run_ids(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.offsets[1:][self.text_of] - np.arange(len(self))

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        words = arrays.unflatten_bytes(
            self.data[self.in_word], arrays.lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.cast(pa.large_string())

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and each word's offset into it."""
        offsets = arrays.lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        data = np.full(offsets[-1], ord(" "), np.uint8)
        data[is_word_byte] = self.data[self.in_word]
        return data, offsets

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the space-joined words of each half-open span as bytes. Spans must be non-empty."""
        data, offsets = self.spaced()
        spans = map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist())
        return map(data.tobytes().__getitem__, spans)
