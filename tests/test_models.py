"""Tests for classifier training and inference, using reference scores and held-out accuracy."""

import math
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from groveline.functions.values import is_known_class
from groveline.jobs.scoring import score_table
from groveline.models.external import MODEL_LOADERS, ExternalModel
from groveline.models.trees import Ensemble, TreeModel, collect_trees
from groveline.operators.scaling import Scaler
from groveline.plans import learning
from groveline.schema import CLASSES, FEATURES
from groveline.sources.tables import read_table, table_path
from tests.support import (
    compute_accuracy,
    read_labelled_rows,
    majority_class_share,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def labelled(spark, awkward_dir):
    return read_table(spark, awkward_dir, "cover_cells").filter(
        is_known_class("cover_type")
    )


def compute_reference_scores(vector: list, trees: list[dict]) -> list[float]:
    scores = np.zeros(len(CLASSES))
    for tree in trees:
        values = (vector[feature_no] for feature_no in tree["split_features"])
        bits = (
            v is not None and math.inf > v > b
            for v, b in zip(values, tree["split_borders"])
        )
        leaf_index = sum(bit << level for level, bit in enumerate(bits))
        scores += np.reshape(tree["leaf_values"], (-1, len(CLASSES)))[leaf_index]
    return scores.tolist()


@pytest.mark.parametrize("limit", [1 << 30, 0], ids=["broadcast", "read by tasks"])
def test_tree_scores_match_reference_traversal(spark, awkward_dir, limit):
    trees = read_stored_rows(awkward_dir, "model_trees")
    choices = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        0.7,
        -0.2,
        *trees[0]["split_borders"],
    ]
    vectors = np.random.default_rng(1).choice(choices, (12, len(FEATURES))).tolist()
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector ARRAY<DOUBLE>"
    )
    model = TreeModel.read(spark, table_path(awkward_dir, "model_trees"), limit)
    scores = [
        row[0] for row in df.coalesce(2).select(model.scores(F.col("vector"))).collect()
    ]
    assert scores == [compute_reference_scores(vector, trees) for vector in vectors]


def test_only_near_ties_are_rescored_for_exact_predictions(spark, monkeypatch):
    leaf_values = np.zeros((3, 4, len(CLASSES)))
    leaf_values[0, 0, 4] = 50
    leaf_values[0, 1, 1:3] = 1, 1 + 1e-12
    leaf_values[:, 2, 5], leaf_values[0, 2, 0] = (1e5, 1e-3, -1e5), 5e-4
    ensemble = Ensemble(np.tile([0, 1], (3, 1)), np.zeros((3, 2)), leaf_values)
    vectors = [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [1.0, 1.0]]
    model = TreeModel.of(spark, ensemble)
    messages_df = spark.createDataFrame(
        [(vectors,)], "vectors ARRAY<ARRAY<DOUBLE>>"
    ).coalesce(1)
    assert messages_df.select(model.predict_lists("vectors")).first()[0] == [5, 3, 6, 1]

    rescored = []
    monkeypatch.setattr(
        model, "_score_matrix", lambda x: rescored.append(x) or ensemble.scores(x)
    )
    model._predict_matrix(np.array(vectors))
    assert [matrix.tolist() for matrix in rescored] == [vectors[1:]]


def test_collect_trees_raises_above_broadcast_limit(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("groveline.models.trees.MODEL_BROADCAST_LIMIT_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        collect_trees(read_table(spark, awkward_dir, "model_trees"))


def test_forest_beats_majority_baseline_before_and_after_reload(spark, medium_dir):
    rows = learning.forest_save_reload(spark, medium_dir).collect()
    labelled_rows = [row for row in rows if row.y_true in CLASSES]
    assert len(rows) == len(read_stored_rows(medium_dir, "feed_rows"))
    assert all(
        row.y_pred == row.y_pred_reloaded and row.y_pred in CLASSES for row in rows
    )
    assert (
        compute_accuracy(labelled_rows)
        > majority_class_share([row.y_true for row in labelled_rows]) + 0.2
    )


def test_forest_predicts_only_seen_classes_for_edge_case_rows(spark, awkward_dir):
    rows = learning.forest_save_reload(spark, awkward_dir).collect()
    assert len(rows) == len(read_stored_rows(awkward_dir, "feed_rows"))
    assert all(row.y_pred == row.y_pred_reloaded for row in rows)
    assert {row.y_pred for row in rows} <= {
        row["cover_type"] for row in read_labelled_rows(awkward_dir)
    }


def test_rescoring_upserts_predictions_by_row_id(spark, awkward_dir, tmp_path):
    feed_df = read_table(spark, awkward_dir, "feed_rows")
    scoring_args = (
        Scaler.fit(feed_df),
        table_path(awkward_dir, "model_trees"),
        str(tmp_path),
    )
    score_table(
        feed_df.filter("row_id < 600").withColumn("cover_type", F.lit(1)), *scoring_args
    )
    stored_df = score_table(
        feed_df.filter("row_id > 300").withColumn("cover_type", F.lit(2)), *scoring_args
    )
    ids = sorted(row["row_id"] for row in read_stored_rows(awkward_dir, "feed_rows"))
    assert sorted(stored_df.select("row_id", "y_true").collect()) == [
        (i, 1 + (i > 300)) for i in ids
    ]


@pytest.mark.parametrize("limit", [1 << 20, 0], ids=["broadcast", "read by tasks"])
@pytest.mark.parametrize("weights", [np.eye(2, 7, 3), np.array([[4.0], [5.0]])])
def test_external_model_supports_score_or_label_output(spark, tmp_path, weights, limit):
    def load_linear_model(content: bytes):
        return lambda matrix: matrix @ np.frombuffer(content).reshape(2, -1)

    model_path = tmp_path / "linear.weights"
    model_path.write_bytes(weights.tobytes())
    rows = [([[1.0, 0.0], [0.0, 1.0]],), (None,), ([],), ([[0.0, 1.0]],)]
    messages_df = spark.createDataFrame(rows, "vectors ARRAY<ARRAY<DOUBLE>>").coalesce(
        1
    )
    predictions = ExternalModel(
        spark, str(model_path), load_linear_model, limit
    ).predict_lists("vectors")
    assert [row[0] for row in messages_df.select(predictions).collect()] == [
        [4, 5],
        None,
        [],
        [5],
    ]


def test_cbm_files_are_loaded_with_catboost(monkeypatch):
    class FakeClassifier:
        def load_model(self, blob: bytes):
            self.label = int(blob)
            return self

        def predict(self, matrix, thread_count: int):
            return np.full((len(matrix), thread_count), self.label)

    monkeypatch.setitem(
        sys.modules, "catboost", SimpleNamespace(CatBoostClassifier=FakeClassifier)
    )
    assert MODEL_LOADERS[".cbm"](b"5")(np.zeros((2, 54))).tolist() == [[5], [5]]
