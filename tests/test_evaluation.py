"""Tests for feature importance and ranking metrics against brute-force reference results."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from groveline.models.trees import Ensemble
from groveline.plans import learning
from groveline.plans.sql import load_statement
from groveline.schema import CLASSES, FEATURES
from groveline.sources.tables import table_path
from tests.support import assert_same_rows, run_sql

DATA_DIR_FIXTURES = ["small_dir", "awkward_dir", "empty_dir"]


def load_model_and_labelled_feed(
    data_dir: str,
) -> tuple[Ensemble, np.ndarray, np.ndarray]:
    rows = run_sql(load_statement("standardised_feed"), data_dir).to_pylist()
    rows = [row for row in rows if row["y_true"] in CLASSES]
    vectors = [row["normalized_features"] for row in rows]
    matrix = np.array(vectors, float).reshape(-1, len(FEATURES))
    ensemble = Ensemble.from_arrow(pq.read_table(table_path(data_dir, "model_trees")))
    return ensemble, matrix, np.array([row["y_true"] for row in rows], int)


def probabilities(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)


def mean_or_none(values) -> float | None:
    return float(np.mean(values)) if np.size(values) else None


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_feature_importance_matches_brute_force_ablation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ensemble, matrix, labels = load_model_and_labelled_feed(data_dir)
    baseline = ensemble.scores(matrix).argmax(axis=1)
    expected = []
    for feature_no, feature in enumerate([None, *FEATURES], start=-1):
        scores = ensemble.scores(
            np.where(np.arange(len(FEATURES)) == feature_no, 0, matrix)
        )
        correct = scores.argmax(axis=1) + 1 == labels
        changed = scores.argmax(axis=1) != baseline
        losses = -np.log(probabilities(scores)[np.arange(len(labels)), labels - 1])
        counts = len(labels), int(correct.sum()), int(changed.sum())
        expected.append(
            (feature_no, feature, *counts, mean_or_none(correct), mean_or_none(losses))
        )
    assert_same_rows(learning.feature_importance(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_roc_auc_and_average_precision_match_pairwise_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ensemble, matrix, labels = load_model_and_labelled_feed(data_dir)
    expected = []
    for label, probs in zip(CLASSES, probabilities(ensemble.scores(matrix)).T):
        pos, neg = probs[labels == label], probs[labels != label]
        concordance = (np.sign(pos[:, None] - neg) + 1) / 2
        precisions = [
            (pos >= threshold).sum() / (probs >= threshold).sum() for threshold in pos
        ]
        expected.append(
            (
                label,
                len(pos),
                len(neg),
                mean_or_none(concordance),
                mean_or_none(precisions),
            )
        )
    assert_same_rows(learning.class_roc_auc(spark, data_dir).collect(), expected)
