"""Arrow UDFs that apply NumPy functions to vector columns in batches."""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MatrixFunction = Callable[[np.ndarray], np.ndarray]


class MessageClassifier(Protocol):
    """Model interface required by the scoring stage."""

    def predict_lists(self, vectors: Column) -> Column:
        """Predict a class for each standardised vector in a list. Return null for a null list."""


def make_slices(length: int, size: int) -> list[slice]:
    """Return consecutive slices of ``size`` elements covering ``range(length)``."""
    return [slice(start, start + size) for start in range(0, length, size)]


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as matrix rows, replacing nulls and infinities with NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.where(np.isinf(values), np.nan, values).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_vectors(vector: Column, transform_fn: MatrixFunction) -> Column:
    """Transform a vector column by applying a matrix-to-matrix function to each batch."""

    def transform_batch(vectors: pa.Array) -> pa.Array:
        return to_vectors(transform_fn(to_matrix(vectors)))

    # Mark as nondeterministic so that filter pushdown never evaluates the UDF a second time.
    return F.arrow_udf(transform_batch, "array<double>").asNondeterministic()(vector)


def classify_vector_lists(
    vectors: Column, load_model: Callable[[], MatrixFunction]
) -> Column:
    """Predict a list of classes for each list of vectors, loading the model once per task.

    Samples from all messages in a batch are scored together, and the list offsets map predictions
    back to their messages. This avoids exploding and regrouping the messages.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = load_model()
        for batch in batches:
            samples = batch.flatten()
            predictions = predict(to_matrix(samples)) if len(samples) else []
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            offsets = pa.array(np.concatenate([[0], lengths.cumsum()]), pa.int32())
            values = np.asarray(predictions, dtype=np.int64).reshape(len(samples))
            yield pa.ListArray.from_arrays(offsets, values, mask=batch.is_null())

    return F.arrow_udf(predict_batches, "array<bigint>").asNondeterministic()(vectors)
