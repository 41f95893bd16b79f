"""Inference with externally trained models, using each format's native runtime.

The model takes a matrix of standardised features, with NaN for missing values. For each sample it
returns either a label or one score per known class. Its runtime must be installed on the executors.
"""

from collections.abc import Callable
from pathlib import PurePosixPath

import numpy as np
from pyspark.sql import Column, SparkSession

from groveline.functions.arrays import (
    MatrixFunction,
    classify_vector_lists,
    make_slices,
)
from groveline.models.trees import MODEL_BROADCAST_LIMIT_BYTES
from groveline.schema import CLASSES

ModelLoader = Callable[[bytes], MatrixFunction]

# Limit the batch size, because runtimes keep all intermediate results of a call in memory.
_SAMPLES_PER_CALL = 512


def open_onnx(content: bytes) -> MatrixFunction:
    """Load a single-input ONNX graph and return a function that computes its first output."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )
    (model_input,) = session.get_inputs()
    dtype = np.float64 if model_input.type == "tensor(double)" else np.float32
    output_names = [session.get_outputs()[0].name]
    return lambda matrix: session.run(
        output_names, {model_input.name: matrix.astype(dtype)}
    )[0]


def open_catboost(content: bytes) -> MatrixFunction:
    """Load a classifier in CatBoost's binary format and return its prediction function."""
    import catboost

    classifier = catboost.CatBoostClassifier().load_model(blob=content)
    return lambda matrix: classifier.predict(matrix, thread_count=1)


MODEL_LOADERS: dict[str, ModelLoader] = {
    ".onnx": open_onnx,
    ".cbm": open_catboost,
    ".model": open_catboost,
}


class ExternalModel:
    """A model file loaded by ``opener``, which defaults to its suffix's ``MODEL_LOADERS`` entry.

    The file is read once and broadcast. If it exceeds ``broadcast_limit``, tasks read it directly.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        opener: ModelLoader | None = None,
        broadcast_limit: int = MODEL_BROADCAST_LIMIT_BYTES,
    ):
        self._open = opener or MODEL_LOADERS.get(PurePosixPath(path).suffix)
        if self._open is None:
            raise ValueError(
                f"{path}: pass an opener, or a file ending in {', '.join(MODEL_LOADERS)}"
            )
        file_df = spark.read.format("binaryFile").load(path)
        if file_df.select("length").first()[0] <= broadcast_limit:
            broadcast_content = spark.sparkContext.broadcast(
                bytes(file_df.select("content").first()[0])
            )
            self._content = lambda: broadcast_content.value
        else:
            self._content = lambda: _read_file(path)

    def predict_lists(self, vectors: Column) -> Column:
        """Predict the class of each vector in an array column."""
        return classify_vector_lists(vectors, self._open_predictor)

    def _open_predictor(self) -> MatrixFunction:
        run_model = self._open(self._content())

        def predict(matrix: np.ndarray) -> np.ndarray:
            batch_outputs = [
                run_model(matrix[batch])
                for batch in make_slices(len(matrix), _SAMPLES_PER_CALL)
            ]
            output = np.concatenate(batch_outputs).reshape(len(matrix), -1)
            if output.shape[1] not in (1, len(CLASSES)):
                raise ValueError(f"the model gives {output.shape[1]} values per sample")
            return (
                output[:, 0]
                if output.shape[1] == 1
                else np.take(CLASSES, output.argmax(axis=1))
            )

        return predict


def _read_file(path: str) -> bytes:
    from pyarrow import fs

    file_system, location = fs.FileSystem.from_uri(path)
    with file_system.open_input_stream(location) as stream:
        return stream.read()
