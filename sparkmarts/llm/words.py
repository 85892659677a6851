"""Split a batch of texts into words without creating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sparkmarts.llm.arrays import to_byte_buffer, build_binary_array

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

WORD_CACHE_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order.

    Attributes:
        values: the words, as binary values.
        offsets: the number of words before each text, followed by the total word count.
        data: the concatenated bytes of the texts.
        starts, ends: the byte offsets of each word in ``data``.
    """

    values: pa.Array
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split ``texts`` into words: maximal runs of bytes containing none of the ASCII ``separators``."""
        data, text_offsets = to_byte_buffer(texts)
        in_word = np.frombuffer(
            data.tobytes().translate(
                bytes(code not in separators for code in range(256))
            ),
            bool,
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        idx = np.flatnonzero(in_word[bounds[:-1]])
        starts, ends = bounds[idx], bounds[idx + 1]
        return cls(
            build_binary_array(data, bounds).take(idx),
            np.searchsorted(starts, text_offsets),
            data,
            starts,
            ends,
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def excerpts(self, first: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return the text of each word span from ``first`` (inclusive) to ``stop`` (exclusive)."""
        spans = [
            self.data[start:end].tobytes()
            for start, end in zip(self.starts[first], self.ends[stop - 1])
        ]
        return pa.array(spans, pa.binary()).view(pa.string())


class WordCache:
    """Per-task cache of about ``limit`` bytes for an expensive function that maps words to numeric rows.

    Frequent words tend to appear early, so there is no eviction: once the cache is full, misses are always recomputed.
    """

    def __init__(
        self, compute: Callable[[pa.Array], np.ndarray], limit: int = WORD_CACHE_BYTES
    ) -> None:
        self._compute, self._limit = compute, limit
        self._words = pa.array([], pa.binary())
        self._answers = compute(self._words)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the result rows and the row index for each of ``words``."""
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        results = np.concatenate(
            [self._answers, self._compute(encoded.dictionary[num_cached:])]
        )
        if self._words.nbytes + self._answers.nbytes < self._limit:
            self._words, self._answers = encoded.dictionary, results
        return results, encoded.indices.to_numpy()[num_cached:]
