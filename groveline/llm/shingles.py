"""Word n-gram shingling, MinHash LSH banding and exact Jaccard similarity for batches of texts."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from groveline.llm import text_arrays as arrays

_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class Similarity:
    """MinHash LSH settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``n_words``-gram sets reaches ``threshold``.
    ``recall`` is the minimum probability that a pair at the threshold becomes a candidate; the
    probability is higher for more similar pairs. A signature has at most ``max_hashes`` values.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 288
    seed: int = 42

    def __post_init__(self):
        if self.n_words < 1 or not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "n_words must be positive, threshold and recall between 0 and 1"
            )

    def banding(self) -> tuple[int, int]:
        """Return the number of bands and rows per band.

        Uses the most rows per band that still meet ``recall``, to minimise false positives.
        """
        for n_rows in range(self.max_hashes, 0, -1):
            log_miss_prob = math.log1p(-(self.threshold**n_rows))
            if self.max_hashes // n_rows * log_miss_prob <= math.log1p(-self.recall):
                return math.ceil(math.log1p(-self.recall) / log_miss_prob), n_rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def hash_shingles(column: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit n-gram hashes and per-text offsets. Short texts are padded to one n-gram."""
    texts = arrays.from_column(column)
    words = arrays.find_word_boundaries(texts)
    padding = np.maximum(n_words - np.diff(words.offsets), 0)
    hashes = arrays.hash_ranges(texts.data, words.starts, words.ends)
    hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    offsets = words.offsets + arrays.sizes_to_offsets(padding)
    cross_boundary_indices = (offsets[1:-1, None] - np.arange(1, n_words)).ravel()
    shingles = np.delete(arrays.hash_windows(hashes, n_words), cross_boundary_indices)
    return shingles, offsets - (n_words - 1) * np.arange(len(offsets))


def build_shingle_sets(column: pa.Array, n_words: int) -> pa.ListArray:
    """Return the distinct n-gram hashes of each text."""
    shingles, offsets = hash_shingles(column, n_words)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_first[offsets[:-1]] = True
    set_offsets = arrays.sizes_to_offsets(is_first)[offsets].astype(np.int32)
    return pa.ListArray.from_arrays(set_offsets, shingles[is_first].view(np.int64))


def compute_band_hashes(
    shingles: np.ndarray, offsets: np.ndarray, banding: tuple[int, int], seed: int
) -> np.ndarray:
    """Return a matrix with one row per text and one hash per band of its MinHash signature."""
    n_bands, n_rows = banding
    factors = np.random.default_rng(seed).integers(
        1 << 32, size=n_bands * n_rows, dtype=np.uint32
    )
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    min_hashes = [
        np.minimum.reduceat(np.multiply(values, factor, out=permuted), offsets[:-1])
        for factor in factors | 1
    ]
    bands = arrays.mix64(np.arange(n_bands, dtype=np.uint64))[:, None]
    for row in np.reshape(min_hashes, (n_rows, n_bands, -1)):
        bands = arrays.mix64(bands + row)
    return np.ascontiguousarray(bands.T).view(np.int64)


def jaccard_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the Jaccard similarity of every left/right pair using incidence matrix products."""
    sets = pa.concat_arrays([left, right])
    rows = sets.value_parent_indices().to_numpy()
    encoded = sets.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_left = np.searchsorted(rows, len(left))
    # Dictionary codes are assigned in order of appearance, so the left sets have the lowest codes.
    is_shared = np.zeros(len(encoded.dictionary), bool)
    is_shared[codes[n_left:]] = True
    is_shared[codes[:n_left].max() + 1 :] = False
    keep_mask = is_shared[codes]
    rows = rows[keep_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[keep_mask]]

    intersections = np.zeros((len(left), len(right)))
    n_columns = np.count_nonzero(is_shared)
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersections += incidence[: len(left)] @ incidence[len(left) :].T
    sizes = sets.value_lengths().to_numpy()
    return intersections / (
        sizes[: len(left), None] + sizes[len(left) :] - intersections
    )
