"""End-to-end CLI tests on a synthetic CSV file with custom column names."""

import random
from contextlib import redirect_stdout
from io import StringIO

import pytest

from groveline.cli import main
from groveline.plans.catalog import QUERIES
from groveline.sources.divided import PartitionedTable

EXPECTED_SERIES = [("producer_4", 0, 16, 1.0), ("producer_4", 1, 4, 1.0)]


def run(*args) -> str:
    with redirect_stdout(StringIO()) as stdout:
        main([str(arg) for arg in args])
    return stdout.getvalue()


def series(spark, dashboard_dir) -> list:
    points_df = spark.read.parquet(f"{dashboard_dir}/series")
    return sorted(
        points_df.select("msg_key", "batch_no", "n_samples", "accuracy").collect()
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("workflow")


@pytest.fixture(scope="module")
def cells_csv(folder):
    rng = random.Random(5)
    labels = rng.choices((1, 2, 7), k=200)
    lines = [
        f"{i},{1000 * label},{rng.random()},{label}" for i, label in enumerate(labels)
    ]
    path = folder / "cells.csv"
    path.write_text("\n".join(["Unnamed: 0,Height (m),Soil.pH,Cover_Type", *lines]))
    return path


@pytest.fixture(scope="module")
def model(spark, cells_csv, folder):
    train_args = ("--features-of", cells_csv, "--depth", 2, "--rounds", 3)
    assert "Accuracy: 100.00%" in run("train", cells_csv, folder / "model", *train_args)
    return folder / "model"


def test_predict_scores_rows_offline(spark, cells_csv, model, tmp_path):
    run("predict", cells_csv, model, tmp_path)
    assert "loads/added-" in run("compact", tmp_path)
    predictions_df = PartitionedTable(spark, tmp_path).read()
    assert predictions_df.filter("y_true = y_pred").count() == 200


def test_query_prints_or_writes_results(spark, awkward_dir, tmp_path):
    assert "row_share" in run("query", awkward_dir, "class_histogram")
    run("query", awkward_dir, "confusion_matrix", "--output", tmp_path / "matrix")
    assert spark.read.parquet(str(tmp_path / "matrix")).count() == 7


def test_every_catalog_query_has_docstring():
    assert "end_to_end_job" in QUERIES
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
