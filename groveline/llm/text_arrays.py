"""NumPy utilities for text batches: byte buffers, word boundaries and hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TextBuffer(NamedTuple):
    """Texts in a contiguous byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class WordBoundaries(NamedTuple):
    """Word byte ranges in a ``TextBuffer``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` in ``column``, or a single oversized row."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            end = max(
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
                start + 1,
            )
            yield batch[start:end]
            start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def explode_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and position in that list, given the list sizes."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def from_column(column: pa.Array) -> TextBuffer:
    """Return a ``TextBuffer`` view of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return TextBuffer(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def to_column(texts: TextBuffer) -> pa.Array:
    """Convert a ``TextBuffer`` to an Arrow binary column. Inverse of ``from_column``."""
    buffers = [
        None,
        pa.py_buffer(texts.offsets.astype(np.int32)),
        pa.py_buffer(texts.data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts.offsets) - 1, buffers)


def slice_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges into a binary column. The ranges may overlap."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def find_word_boundaries(texts: TextBuffer) -> WordBoundaries:
    """Find the byte range of each word, splitting on ASCII whitespace."""
    data, offsets = texts
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    mid_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~mid_word[:-1])
    return WordBoundaries(
        starts,
        np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def word_column(
    texts: TextBuffer,
    words: WordBoundaries,
    selection: np.ndarray | slice = slice(None),
) -> pa.Array:
    """Return the selected words (all by default) as a binary column."""
    bounds = np.append(np.column_stack([words.starts, words.ends]), len(texts.data))
    words_and_gaps = to_column(TextBuffer(texts.data, bounds))
    return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)[selection])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(_MIX_MULTIPLIERS[0])
    mixed ^= mixed >> 27
    mixed *= np.uint64(_MIX_MULTIPLIERS[1])
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    n_blocks = (ends - starts + 7) >> 3
    range_indices, block_indices = explode_indices(n_blocks)
    block_starts = starts[range_indices] + 8 * block_indices
    remaining_bytes = ends[range_indices] - block_starts
    blocks = (
        sliding_uint64_view(np.pad(data, (0, 8)))[block_starts]
        & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
    )
    blocks += remaining_bytes.view(np.uint64) * np.uint64(_GOLDEN_GAMMA)
    return np.add.reduceat(mix64(blocks), sizes_to_offsets(n_blocks)[:-1])


def hash_windows(hashes: np.ndarray, window_size: int, step: int = 1) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, whose elements are ``step`` apart."""
    current_size = 1
    while current_size < window_size:
        increment = min(current_size, window_size - current_size)
        factor = np.uint64(pow(_GOLDEN_GAMMA, current_size, 1 << 64))
        hashes = hashes[: -increment * step] * factor + hashes[increment * step :]
        current_size += increment
    return mix64(hashes)
