"""Suffix array construction by prefix doubling, re-sorting only the suffixes that are still tied.

See Larsson and Sadakane, "Faster Suffix Sorting" (2007).
"""

from __future__ import annotations

import numpy as np

from playledger.llm.arrays import run_offsets


class SuffixArray:
    """Suffix array of a sequence: ``order`` holds the start positions in ascending suffix order.

    ``keys`` are integer sort keys for the first ``width`` symbols of each suffix. If ``depth`` is set,
    the order of suffixes that share a prefix of that length is unspecified.
    """

    def __init__(self, keys: np.ndarray, width: int = 1, depth: float = np.inf):
        size = len(keys)
        self.order = np.arange(size)
        self._ranks = []
        rank = np.zeros(size + 1, np.int32)
        tied = np.arange(size)
        while len(tied):
            sort_order = np.argsort(keys)
            self.order[tied] = starts = self.order[tied][sort_order]
            group_offsets = run_offsets(keys[sort_order])
            group_sizes = np.diff(group_offsets)
            rank[starts] = np.repeat(tied[group_offsets[:-1]] + 1, group_sizes)
            self._ranks.append((width, rank.copy()))
            if width >= depth:
                break
            tied = tied[np.repeat(group_sizes > 1, group_sizes)]
            starts = self.order[tied]
            keys = (
                rank[starts].astype(np.int64) << 32
                | rank[np.minimum(starts + width, size)]
            )
            width *= 2

    def common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor.

        Requires ``width=1`` and no depth limit.
        """
        lcp = np.zeros(len(self.order), np.int64)
        pairs, levels = np.arange(1, len(self.order)), []
        for width, rank in self._ranks:
            pairs = pairs[rank[self.order[pairs - 1]] == rank[self.order[pairs]]]
            levels.append((width, rank, pairs))
        for width, rank, pairs in reversed(levels):
            n_matched = lcp[pairs]
            lcp[pairs] += width * (
                rank[self.order[pairs - 1] + n_matched]
                == rank[self.order[pairs] + n_matched]
            )
        return lcp
