"""Deployed model format and inference for boosted oblivious trees.

An oblivious tree uses the same split at every node of a level. Split ``i`` is true if the feature
at ``split_features[i]`` is greater than ``split_borders[i]``, and false for a missing value.
The split results form the bits of the leaf index, and each leaf stores one value per class.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groveline.functions.arrays import (
    classify_vector_lists,
    map_vectors,
    make_slices,
    to_matrix,
    to_vectors,
)
from groveline.operators.scaling import Scaler
from groveline.schema import CLASSES, TREE_SCHEMA

MODEL_BROADCAST_LIMIT_BYTES = 256 << 20

# Process samples and trees in blocks so that leaves and scores stay in the CPU cache.
BLOCK_ROWS = 2500
_BLOCK_TREES = 64
_TREES_PER_CHUNK = 1000
# NumPy gathers rows of eight float32 values several times faster than wider rows.
_ROUGH_WIDTH = 8


@dataclass(frozen=True)
class Ensemble:
    """Trees as arrays: ``positions`` and ``borders`` by (tree, level), ``values`` by (tree, leaf, class)."""

    positions: np.ndarray
    borders: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, trees: pa.Table) -> Self:
        """Build an ensemble from an Arrow table with ``TREE_SCHEMA``. Rows may be in any order."""
        if trees.num_rows == 0:
            return cls(
                np.empty((0, 0), int), np.empty((0, 0)), np.empty((0, 1, len(CLASSES)))
            )
        trees = trees.sort_by("tree_id")
        feature_indices, borders, leaf_values = (
            to_matrix(trees[name].combine_chunks())
            for name in ("split_features", "split_borders", "leaf_values")
        )
        shape = (trees.num_rows, 1 << feature_indices.shape[1], len(CLASSES))
        return cls(feature_indices.astype(int), borders, leaf_values.reshape(shape))

    def to_arrow(self) -> pa.Table:
        """Convert the ensemble to an Arrow table with ``TREE_SCHEMA``."""
        n_trees, n_leaves, n_classes = self.values.shape
        return pa.table(
            {
                "tree_id": np.arange(n_trees),
                "split_features": to_vectors(self.positions.astype(np.int32)),
                "split_borders": to_vectors(self.borders),
                "leaf_values": to_vectors(
                    self.values.reshape(n_trees, n_leaves * n_classes)
                ),
            }
        )

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, key: slice) -> Self:
        return type(self)(self.positions[key], self.borders[key], self.values[key])

    def scores(self, matrix: np.ndarray) -> np.ndarray:
        """Compute each sample's class scores, summed in tree order.

        Trees share most of their splits, so each distinct split is evaluated once.
        """
        all_splits = np.rec.fromarrays(
            [self.positions, self.borders], names="position, border"
        )
        splits, split_indices = np.unique(all_splits, return_inverse=True)
        scores = np.empty((len(matrix), self.values.shape[2]))
        for block in make_slices(len(matrix), BLOCK_ROWS):
            columns = np.ascontiguousarray(matrix[block].T)
            split_results = columns[splits["position"]] > splits["border"][:, None]
            scores[block] = sum_leaf_values(split_results, split_indices, self.values)
        return scores

    def rough_scores(self, matrix: np.ndarray) -> tuple[np.ndarray, float]:
        """Return a float32 approximation of ``scores`` and an error bound for its finite values."""
        padded = np.zeros((*self.values.shape[:2], _ROUGH_WIDTH), np.float32)
        padded[..., : len(CLASSES)] = self.values
        float32_info = np.finfo(np.float32)
        partial_sum_bounds = (
            np.abs(self.values).max(axis=(1, 2)) + float32_info.tiny
        ).cumsum()
        scores = replace(self, values=padded).scores(matrix)
        return scores[:, : len(CLASSES)], float32_info.eps * partial_sum_bounds.sum()


class TreeModel:
    """Builds score and prediction columns from an ensemble that executors access in chunks.

    Expects standardised vectors, unless a scaler has been attached with ``behind``.
    """

    def __init__(
        self,
        load_chunks: Callable[[], Iterable[Ensemble]],
        scaler: Scaler | None = None,
    ):
        self._pieces = load_chunks
        self._scaler = scaler

    @classmethod
    def of(cls, spark: SparkSession, ensemble: Ensemble) -> Self:
        """Create a model by broadcasting an in-memory ensemble."""
        broadcast_ensemble = spark.sparkContext.broadcast(vars(ensemble))
        return cls(lambda: [Ensemble(**broadcast_ensemble.value)])

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        broadcast_limit: int = MODEL_BROADCAST_LIMIT_BYTES,
    ) -> Self:
        """Load a Parquet table of trees. If it is too large to broadcast, tasks stream it."""
        trees_df = spark.read.schema(TREE_SCHEMA).parquet(path)
        if _estimate_size_bytes(trees_df) <= broadcast_limit:
            return cls.of(spark, Ensemble.from_arrow(trees_df.toArrow()))
        return cls(lambda: _iter_ensemble_chunks(path))

    def behind(self, scaler: Scaler) -> Self:
        """Return a copy of the model that standardises raw vectors with ``scaler`` before scoring."""
        return type(self)(self._pieces, scaler)

    def scores(self, vector: Column) -> Column:
        """Compute the class scores for a vector column."""
        return map_vectors(vector, self._score_matrix)

    def predict_lists(self, vectors: Column) -> Column:
        """Predict the class of each vector in an array column. Ties go to the lowest label."""
        return classify_vector_lists(vectors, lambda: self._predict_matrix)

    def with_each_feature_zeroed(
        self, standardised: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield baseline scores, then ablation scores with each feature set to 0 in turn.

        For use in tasks. Only samples with a split border between their value and 0 are rescored.
        """
        baseline = sum(chunk.scores(standardised) for chunk in self._pieces())
        yield baseline
        for feature_index, values in enumerate(standardised.T):
            chunk_borders = [
                chunk.borders[chunk.positions == feature_index]
                for chunk in self._pieces()
            ]
            borders = np.unique(np.concatenate(chunk_borders))
            bin_indices = borders.searchsorted(np.nan_to_num(values, nan=-np.inf))
            bin_changed = bin_indices != borders.searchsorted(0.0)
            ablated, scores = standardised[bin_changed], baseline.copy()
            ablated[:, feature_index] = 0
            scores[bin_changed] = sum(chunk.scores(ablated) for chunk in self._pieces())
            yield scores

    def _predict_matrix(self, matrix: np.ndarray) -> np.ndarray:
        """Predict exact classes, using full precision only where float32 scores are ambiguous."""
        standardised = self._scaler.transform(matrix) if self._scaler else matrix
        scores = error_bound = 0.0
        for chunk in self._pieces():
            chunk_scores, chunk_error_bound = chunk.rough_scores(standardised)
            scores = scores + chunk_scores
            error_bound = error_bound + chunk_error_bound
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        is_ambiguous = ~(
            np.isfinite(scores).all(axis=1) & (best - second_best > 2 * error_bound)
        )
        if is_ambiguous.any():
            scores[is_ambiguous] = self._score_matrix(matrix[is_ambiguous])
        return np.take(CLASSES, scores.argmax(axis=1))

    def _score_matrix(self, matrix: np.ndarray) -> np.ndarray:
        standardised = self._scaler.transform(matrix) if self._scaler else matrix
        return sum(chunk.scores(standardised) for chunk in self._pieces())


def collect_trees(trees_df: DataFrame) -> Ensemble:
    """Collect trees to the driver. Raise ``ValueError`` if they are too large to broadcast."""
    if (size_bytes := _estimate_size_bytes(trees_df)) > MODEL_BROADCAST_LIMIT_BYTES:
        raise ValueError(
            f"trees of {size_bytes} bytes are too large to hold and to broadcast"
        )
    return Ensemble.from_arrow(trees_df.toArrow())


def staged_scores(
    vector: Column, trees_df: DataFrame, tree_counts: Sequence[int]
) -> Column:
    """Concatenate the scores of the first N trees for each N in ``tree_counts`` (must be ascending)."""
    first_trees_df = trees_df.orderBy("tree_id").limit(tree_counts[-1])
    broadcast_ensemble = trees_df.sparkSession.sparkContext.broadcast(
        vars(collect_trees(first_trees_df))
    )

    def score_in_stages(matrix: np.ndarray) -> np.ndarray:
        ensemble = Ensemble(**broadcast_ensemble.value)
        increments = [
            ensemble[start:end].scores(matrix)
            for start, end in pairwise((0, *tree_counts))
        ]
        return np.hstack(np.cumsum(increments, axis=0))

    return map_vectors(vector, score_in_stages)


def sum_leaf_values(
    split_results: np.ndarray, split_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum each sample's leaf values in tree order, returning scores by (sample, class)."""
    scores = np.zeros((split_results.shape[1], values.shape[2]), values.dtype)
    for block in make_slices(len(values), _BLOCK_TREES):
        for leaf_values, leaf_indices in zip(
            values[block], compute_leaf_indices(split_results, split_indices[block])
        ):
            scores += leaf_values.take(leaf_indices, axis=0, mode="clip")
    return scores


def compute_leaf_indices(
    split_results: np.ndarray, split_indices: np.ndarray
) -> np.ndarray:
    """Compute (tree, sample) leaf indices from (split, sample) results and each tree's split indices."""
    n_trees, depth = split_indices.shape
    leaf_indices = np.zeros(
        (n_trees, split_results.shape[1]), np.min_scalar_type((1 << depth) - 1)
    )
    for level in reversed(range(depth)):
        leaf_indices += leaf_indices
        leaf_indices += split_results[split_indices[:, level]].view(np.uint8)
    return leaf_indices


def _estimate_size_bytes(trees_df: DataFrame) -> int:
    return trees_df.agg(F.sum(F.size("leaf_values")) * 8).first()[0] or 0


def _iter_ensemble_chunks(path: str) -> Iterable[Ensemble]:
    from pyarrow import dataset

    for batch in dataset.dataset(path).to_batches(
        batch_size=_TREES_PER_CHUNK, batch_readahead=1
    ):
        yield Ensemble.from_arrow(pa.Table.from_batches([batch]))
