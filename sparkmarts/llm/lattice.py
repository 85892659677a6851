"""Subword segmentation lattices, with the forward and forward-backward algorithms."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from sparkmarts.llm import arrays


class Vocabulary:
    """A trie of byte-string tokens. It includes every single byte, so any text can be tokenized."""

    def __init__(self, tokens: Iterable[bytes]) -> None:
        self.pieces = sorted({*tokens, *(bytes([code]) for code in range(256))} - {b""})
        prefixes = {
            token[:length] for token in self.pieces for length in range(len(token) + 1)
        }
        # Numbering the nodes by length, then lexicographically, keeps their (parent, byte) keys sorted.
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        self._keys = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] if prefix else -1 for prefix in nodes]
        )
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[token] for token in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the given byte, or 0 (the root) if there is no such child."""
        keys = nodes << 8 | next_bytes
        indices = np.searchsorted(self._keys, keys)
        return indices * (self._keys.take(indices, mode="clip") == keys)


class Lattice:
    """A segmentation graph with a node at every byte boundary of each word and an edge for every matching token."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, offsets = arrays.to_byte_buffer(words)
        word_ids = arrays.offsets_to_segment_ids(offsets)
        remaining_bytes = offsets[word_ids + 1] - np.arange(len(data))
        pos = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        edges = []
        while len(pos):
            nodes = vocabulary.children(nodes, data[pos + length])
            length += 1
            is_token = vocabulary.piece_at[nodes] >= 0
            edges.append(
                np.array(
                    [
                        pos[is_token],
                        pos[is_token] + length,
                        vocabulary.piece_at[nodes[is_token]],
                    ]
                )
            )
            can_extend = (nodes > 0) & (remaining_bytes[pos] > length)
            pos, nodes = pos[can_extend], nodes[can_extend]

        start, end, self._piece = np.hstack(edges)
        self._word = word_ids[start]
        self._start, self._end = start + self._word, end + self._word
        node_offsets = offsets + np.arange(len(offsets))
        self._first = node_offsets[:-1]
        self._last = node_offsets[1:] - 1

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each word's log likelihood under each column of ``log_probabilities`` with the forward algorithm."""
        return self._path_sums(log_probabilities, self._first, self._start, self._end)[
            self._last
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected token counts with the forward-backward algorithm, using ``weights`` as word frequencies."""
        forward = self._path_sums(
            log_probabilities, self._first, self._start, self._end
        )
        backward = self._path_sums(
            log_probabilities, self._last, self._end, self._start
        )
        edge_log_probs = (
            forward[self._start] + log_probabilities[self._piece] + backward[self._end]
        )
        edge_counts = (
            np.exp(edge_log_probs - forward[self._last][self._word])
            * weights[self._word]
        )
        return np.bincount(self._piece, edge_counts, len(log_probabilities))

    def _path_sums(
        self,
        log_weights: np.ndarray,
        origin: np.ndarray,
        src: np.ndarray,
        dst: np.ndarray,
    ) -> np.ndarray:
        """Sum the path weights from each word's ``origin`` to every node in log space, one distance level at a time."""
        sums = np.zeros((self._last[-1] + 1, *log_weights.shape[1:]))
        distance = np.abs(dst - origin[self._word])
        order = np.argsort(distance << 32 | dst)
        for edges in np.split(
            order, np.flatnonzero(arrays.changes(distance[order]))[1:]
        ):
            group_starts = np.flatnonzero(arrays.changes(dst[edges]))
            path_log_weights = sums[src[edges]] + log_weights[self._piece[edges]]
            sums[dst[edges[group_starts]]] = np.logaddexp.reduceat(
                path_log_weights, group_starts
            )
        return sums
