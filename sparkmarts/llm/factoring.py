"""Relative Lempel-Ziv parsing of the passages in one reference block (Kuruppu, Puglisi and Zobel, SPIRE 2010)."""

import numpy as np

from sparkmarts.llm.arrays import ranges
from sparkmarts.llm.suffixes import SuffixArray


class ReferenceBlock:
    """Indexed passages, each of which may reference passages from documents with a smaller id."""

    def __init__(self, index: SuffixArray, doc_ids: np.ndarray) -> None:
        self._index = index
        # Among suffixes of earlier documents, the longest match is one of the two nearest in suffix array order.
        ids_by_rank = doc_ids[index.text_at[index.order]]
        self._nearest = (
            _previous_smaller(ids_by_rank),
            len(index) - 1 - _previous_smaller(ids_by_rank[::-1])[::-1],
        )

    def long_matches(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of intervals that repeat text from earlier documents.

        A window of ``min_words`` words occurs in an earlier document if and only if it lies within one interval.
        The intervals are the long factors of the greedy parse, plus the matches that cross a factor boundary.
        """
        starts, ends = self.factors()
        is_long = ends - starts >= min_words
        # A match that crosses the end of a factor starts after that factor does, and ends no later than the next.
        min_starts = np.maximum(starts, ends - min_words)[:-1] + 1
        max_starts = np.minimum(ends[:-1] - 1, ends[1:] - min_words)
        crossing_starts = ranges(
            min_starts,
            np.maximum(max_starts - min_starts + 1, 0) * (ends[:-1] == starts[1:]),
        )
        batches = np.array_split(
            crossing_starts, 1 + len(crossing_starts) * min_words // len(self._index)
        )
        crossing_starts = np.concatenate(
            [
                batch[self._match_lengths(batch, min_words) >= min_words]
                for batch in batches
            ]
        )
        return np.append(starts[is_long], crossing_starts), np.append(
            ends[is_long], crossing_starts + min_words
        )

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Greedily parse all passages in lockstep and return the start and end positions of their factors.

        A factor is the longest match with an earlier document at its start position. Unmatched words are skipped.
        """
        lengths = np.zeros(len(self._index), np.int64)
        positions = self._index.starts[:-1]
        passage_ends = self._index.starts[1:] - 1
        while (is_active := positions < passage_ends).any():
            positions = positions[is_active]
            passage_ends = passage_ends[is_active]
            lengths[positions] = self._match_lengths(positions, len(self._index))
            positions = positions + np.maximum(lengths[positions], 1)
        starts = np.flatnonzero(lengths)
        return starts, starts + lengths[starts]

    def _match_lengths(self, positions: np.ndarray, length_cutoff: int) -> np.ndarray:
        lengths = np.zeros(len(positions), np.int64)
        for nearest in self._nearest:
            ranks = nearest[self._index.rank[positions]]
            in_bounds = (ranks >= 0) & (ranks < len(self._index))
            prefix_lengths = self._index.common_length(
                positions[in_bounds], self._index.order[ranks[in_bounds]], length_cutoff
            )
            lengths[in_bounds] = np.maximum(lengths[in_bounds], prefix_lengths)
        return lengths


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each element, or -1 if none, using pointer jumping."""
    previous = np.arange(-1, len(values) - 1)
    pending = np.arange(1, len(values))
    while len(pending):
        pending = pending[values[previous[pending]] >= values[pending]]
        previous[pending] = previous[previous[pending]]
        pending = pending[previous[pending] >= 0]
    return previous
