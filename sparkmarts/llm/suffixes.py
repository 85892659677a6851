"""Word-level suffix array over a bounded batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkmarts.llm.arrays import changes, offsets_to_segment_ids
from sparkmarts.llm.words import Words


class SuffixArray:
    """Generalized suffix array over the dictionary-encoded words of multiple texts.

    Each text is terminated by a unique sentinel, so matches never cross text boundaries.

    Attributes:
        symbols: the concatenated word ids and sentinels. A *position* is an index into this array.
        starts: the start position of each text, followed by the total length.
        text_at: the text index for each position.
        order: the suffix array, i.e. positions sorted by their suffixes.
        rank: the inverse suffix array, i.e. the index of each position in ``order``.
    """

    def __init__(self, words: Words) -> None:
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        sentinels = len(self._vocabulary) + np.arange(len(words.counts))
        self.symbols = np.insert(
            encoded.indices.to_numpy(), words.offsets[1:], sentinels
        )
        self.starts = words.offsets + np.arange(len(words.offsets))
        self.text_at = offsets_to_segment_ids(self.starts)
        self.order, self.rank = _sort_suffixes(self.symbols)

    def __len__(self) -> int:
        return len(self.symbols)

    def ranges_of(self, words: pa.Array) -> np.ndarray:
        """Return the range in ``order`` of suffixes starting with each word, as two rows: starts and ends."""
        symbols = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        return np.searchsorted(self.symbols[self.order], [symbols, symbols + 1])

    def common_length(
        self, left: np.ndarray, right: np.ndarray, stop_length: int
    ) -> np.ndarray:
        """Return the longest common prefix length, in words, for each pair of distinct positions.

        Comparison may stop early once a length reaches ``stop_length``.
        """
        lengths = np.zeros(len(left), np.int64)
        active, width = np.arange(len(left)), 8
        while len(active):
            offsets = lengths[active, None] + np.arange(width)
            lhs, rhs = (
                self.symbols.take(side[active, None] + offsets, mode="clip")
                for side in (left, right)
            )
            mismatches = lhs != rhs
            has_mismatch = mismatches.any(axis=1)
            lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active, width = (
                active[~has_mismatch & (lengths[active] < stop_length)],
                2 * width,
            )
        return lengths


class SuffixSearch:
    """Binary search of a suffix array for every suffix of the query texts.

    A phrase's range is found by narrowing the range of its prefix using the ranks of the remaining words. Ranges for
    phrases of 1, 2, 4, ... words are precomputed by doubling, so a match of any length takes a logarithmic number of
    searches, even on highly repetitive text.
    """

    def __init__(self, index: SuffixArray, queries: Words) -> None:
        self._index = index
        # Per-text suffix arrays, each stored at its text's start position.
        self.order_by_text = index.order[
            np.sort(index.text_at << 32 | index.rank) & 0xFFFFFFFF
        ]
        self.query_at = offsets_to_segment_ids(queries.offsets)
        self.lengths = queries.offsets[self.query_at + 1] - np.arange(
            len(self.query_at)
        )
        self._phrases: dict[int, np.ndarray] = {}
        width, ranges = 1, index.ranges_of(queries.values)
        while (has_match := ranges[0] < ranges[1]).any():
            self._phrases[width] = ranges
            active = np.flatnonzero(
                has_match & np.roll(has_match, -width) & (self.lengths >= 2 * width)
            )
            next_ranges = np.zeros_like(ranges)
            depth = np.full(len(active), width)
            next_ranges[:, active] = self._narrow(
                index.order, ranges[:, active], depth, ranges[:, active + width]
            )
            width, ranges = 2 * width, next_ranges

    def anywhere(
        self, suffixes: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query suffix's longest match length, capped at ``max_lengths``, and its range in ``order``."""
        full_ranges = np.tile([[0], [len(self._index)]], len(suffixes))
        return self._longest(self._index.order, full_ranges, suffixes, max_lengths)

    def within(
        self, text_ids: np.ndarray, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query suffix's longest match length in its paired text, and its range in ``order_by_text``."""
        text_ranges = self._index.starts[[text_ids, text_ids + 1]]
        return self._longest(
            self.order_by_text, text_ranges, suffixes, self.lengths[suffixes]
        )

    def _longest(
        self,
        order: np.ndarray,
        ranges: np.ndarray,
        suffixes: np.ndarray,
        max_lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        depth = np.zeros(len(suffixes), np.int64)
        for width, phrase_ranges in reversed(self._phrases.items()):
            idx = np.flatnonzero(depth + width <= max_lengths)
            idx = idx[np.less(*phrase_ranges[:, suffixes[idx] + depth[idx]])]
            narrowed = self._narrow(
                order,
                ranges[:, idx],
                depth[idx],
                phrase_ranges[:, suffixes[idx] + depth[idx]],
            )
            has_match = narrowed[0] < narrowed[1]
            ranges[:, idx[has_match]] = narrowed[:, has_match]
            depth[idx[has_match]] += width
        return depth, ranges

    def _narrow(
        self,
        order: np.ndarray,
        ranges: np.ndarray,
        depth: np.ndarray,
        tail_ranges: np.ndarray,
    ) -> np.ndarray:
        """Narrow ranges of suffixes sharing a ``depth``-word prefix to those whose remainder is in ``tail_ranges``."""
        (low, high), depth, target_ranks = (
            np.tile(ranges, 2),
            np.tile(depth, 2),
            tail_ranges.ravel(),
        )
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below_target = (
                self._index.rank[order[middle] + depth[active]] < target_ranks[active]
            )
            low[active[below_target]] = middle[below_target] + 1
            high[active[~below_target]] = middle[~below_target]
            active = active[low[active] < high[active]]
        return low.reshape(2, -1)


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    order = np.arange(size)
    rank = symbols.astype(np.int64)
    tied, depth = np.arange(size), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank.take(suffixes + depth, mode="clip")
        sort_idx = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_idx]
        is_group_start = changes(keys[sort_idx])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        depth = 2 * depth
    return order, rank
