"""Range and chunking utilities for NumPy and Arrow arrays, used by executor-side code."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size to a few text chunks, unless it is already configured for the session.

    Spark's default is 64 MiB, and both the JVM and each Python worker hold several copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    prefix_sums = np.cumsum(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    prefix_sums,
                    prefix_sums[start] - weights[start] + max_weight,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return slice_by_weight(_byte_lengths(texts) + 1, chunk_bytes)


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    """Apply ``func`` to each chunk of texts and concatenate the results. It must return one value per text."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in text_chunks(texts, chunk_bytes)]
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``batch_bytes`` bytes each, without splitting any group."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        starts = np.flatnonzero(changes(buffered[key].to_numpy()))
        *full_slices, last_slice = slice_by_weight(
            np.add.reduceat(_estimate_row_bytes(buffered), starts), batch_bytes
        )
        for group_slice in full_slices:
            yield buffered[starts[group_slice.start] : starts[group_slice.stop]]
        buffered = buffered[starts[last_slice.start] :]
    if buffered is not None:
        yield buffered


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first value and each value that differs from the previous one."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions within any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def mask_to_intervals(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the half-open intervals where ``mask`` is true."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def build_list_array(
    row_indices: np.ndarray, values: pa.Array, row_count: int
) -> pa.Array:
    """Build an Arrow array with one list per row from values sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.record_batch(fields).to_struct_array()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a contiguous byte buffer and their offsets into it. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_strings(values: pa.Array) -> Iterator[str]:
    """Lazily decode values to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return (
        (value.as_py() or b"").decode(errors="replace")
        for value in values.cast(pa.large_binary())
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing ``data`` at ascending ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    texts = (
        column
        for column in batch.columns
        if column.type in (pa.string(), pa.large_string())
    )
    return sum(map(_byte_lengths, texts), np.full(len(batch), 8 * batch.num_columns))


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
