"""Quality rules based on within-document repetition, measured with a suffix array."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm import arrays
from playledger.llm.frames import sanitize_text, with_batch_results
from playledger.llm.suffix_array import SuffixArray
from playledger.llm.words import WHITE_SPACE, WordBatch

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_covered_words",
    "longest_repeat",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds. Lengths are in words, and percentages are relative to a document's word count.

    The base rules require at least ``min_words``, with at most ``max_phrase_percent`` covered by repeats of
    ``phrase_words`` or more. Repeats of ``passage_words`` or more may cover at most ``max_passage_percent``,
    and no repeat may be longer than ``max_repeat_words``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_passage_percent: int = 30
    max_repeat_words: int = 200


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each document, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (occurrences of ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words`` and ``n_covered_words``: words covered by repeated phrases and passages
      respectively, including first and overlapping occurrences;
    - ``longest_repeat``: length in words of the longest repeated sequence;
    - ``base_failed`` and ``kept``. A metric exactly at its threshold passes.

    Each row is evaluated independently on its full text, so duplicate rows get identical results. A null
    or empty text gets 0 for every metric and fails. Existing columns with these names are overwritten;
    other columns are preserved, including nulls. Empty input returns no rows.
    """
    metrics_fn = partial(_compute_metrics, rules=rules)
    metrics_df = with_batch_results(
        docs,
        metrics_fn,
        [sanitize_text(text_col)],
        dict.fromkeys(METRIC_COLUMNS, "long"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_phrase_percent * n_words
    )
    passes_coverage = (
        100 * F.col("n_covered_words") <= rules.max_passage_percent * n_words
    )
    passes_rules = (
        ~base_failed
        & passes_coverage
        & (F.col("longest_repeat") <= rules.max_repeat_words)
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> list[np.ndarray]:
    words = WordBatch(texts)
    starts, lengths = find_maximal_repeats(words)

    def count_words_in_repeats(min_length: int) -> np.ndarray:
        mask = lengths >= min_length
        return arrays.run_sums(
            arrays.span_mask(starts[mask], (starts + lengths)[mask], len(words)),
            words.offsets,
        )

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_offsets))

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.text_of[starts], lengths)
    continuation_bytes = count_matching_bytes(words.data & 0xC0 == 0x80)
    return [
        words.counts,
        arrays.run_sums(words.ends - words.starts, words.offsets) - continuation_bytes,
        count_matching_bytes(
            np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
        ),
        _count_duplicate_lines(texts),
        count_words_in_repeats(rules.phrase_words),
        count_words_in_repeats(rules.passage_words),
        longest_repeat,
    ]


def find_maximal_repeats(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence within a text that is not contained in a longer one.

    Suffixes that share a prefix form a longest common prefix (LCP) interval of the suffix array. A suffix's
    deepest interval is given by the larger of its LCPs with its two neighbours, and corresponds to a
    right-maximal repeat. It is also left-maximal unless the suffix one word earlier has a larger LCP.
    """
    word_ids, vocab = words.encoded()
    # Give each text a disjoint range of word ids so common prefixes cannot cross text boundaries.
    suffix_array = SuffixArray(words.text_of * len(vocab) + word_ids)
    lcp = np.append(suffix_array.common_prefixes(), 0)
    max_lcp = np.zeros(len(words) + 1, np.int64)
    max_lcp[suffix_array.order + 1] = np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero((max_lcp[1:] > 0) & (max_lcp[1:] >= max_lcp[:-1]))
    return starts, max_lcp[starts + 1]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = arrays.flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = (
        pc.binary_length(pc.ascii_ltrim(lines, WHITE_SPACE.decode())).to_numpy() > 0
    )
    keys = np.sort(
        (
            arrays.offsets_to_run_ids(offsets) << 32
            | lines.dictionary_encode().indices.to_numpy()
        )[has_word]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))
