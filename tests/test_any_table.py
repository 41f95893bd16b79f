"""Tests for tables with non-standard schemas."""

import json
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from groveline.jobs.any_table import standardise_table
from groveline.plans import live, messaging
from groveline.sources.tables import read_table, table_path
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    finite_or_none,
    read_stored_rows,
)

SCHEMA = (
    "key BIGINT, `Soil.pH` DOUBLE, note STRING, kind BIGINT, msg_key INT, flat DOUBLE"
)
ROWS = [
    {
        "key": i % 5,
        "Soil.pH": (None, math.nan, math.inf, 4.5, -1.0, i / 7)[i % 6],
        "note": "text",
        "kind": (1, None, 2**40, -3)[i % 4],
        "msg_key": i % 3,
        "flat": 2.5,
    }
    for i in range(130)
]


def write(path: Path, rows: list[dict], schema: str = SCHEMA) -> str:
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def compute_expected_samples(
    rows: list[dict], id_col: str, label_col: str, feature_cols: list[str]
) -> list[tuple]:
    matrix = np.array(
        [[finite_or_none(row[name]) for name in feature_cols] for row in rows], float
    )
    stddev = np.nanstd(matrix, axis=0)
    vectors = (matrix - np.nanmean(matrix, axis=0)) / np.where(stddev, stddev, 1)
    sorted_samples = sorted(
        (row[id_col], row[label_col], np.nan_to_num(vector, nan=-math.inf).tolist())
        for row, vector in zip(rows, vectors)
        if row[label_col] is not None
    )
    return [
        (*divmod(position, 32), list(map(finite_or_none, vector)), y_true)
        for position, (_, y_true, vector) in enumerate(sorted_samples)
    ]


def test_infers_features_and_reruns_without_silent_data_loss(spark, tmp_path):
    job_args = (
        write(tmp_path / "table.parquet", ROWS),
        "kind",
        ["key"],
        str(tmp_path / "job"),
    )
    standardise_table(spark, *job_args)
    run = standardise_table(spark, *job_args)
    assert (run.features, run.left_out) == (("Soil.pH", "msg_key", "flat"), ("note",))
    assert run.n_unlabelled == sum(row["kind"] is None for row in ROWS)
    assert list(json.loads(run.topics.raw.read().first().payload)[0]) == [
        *run.features,
        "kind",
    ]
    assert_same_rows(
        run.samples().collect(),
        compute_expected_samples(ROWS, "key", "kind", run.features),
    )

    write(tmp_path / "table.parquet", ROWS + ROWS[:1])
    with pytest.raises(ValueError, match="has changed"):
        standardise_table(spark, *job_args)
    write(tmp_path / "table.parquet", ROWS, SCHEMA.removesuffix(", flat DOUBLE"))
    with pytest.raises(ValueError, match="has no column flat"):
        standardise_table(spark, *job_args)


def test_rejects_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="has no column serial"):
        standardise_table(
            spark, write(tmp_path / "t.parquet", ROWS), "kind", ["serial"], tmp_path
        )


def test_empty_table_returns_no_samples(spark, tmp_path):
    run = standardise_table(
        spark, write(tmp_path / "t.parquet", []), "kind", ["key"], tmp_path
    )
    assert run.samples().collect() == []


def test_line_items_are_standardised_in_order(spark, small_dir):
    feature_cols = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    expected = compute_expected_samples(
        read_stored_rows(small_dir, "lineitem"),
        "l_orderkey",
        "l_linenumber",
        feature_cols,
    )
    assert_same_rows(live.any_table_job(spark, small_dir).collect(), expected)


def test_standard_job_rejects_missing_feature_columns(spark, tmp_path):
    write(
        table_path(tmp_path, "feed_rows"),
        [],
        "row_id BIGINT, producer_id BIGINT, height DOUBLE",
    )
    with pytest.raises(ValueError, match="has no column elevation, aspect"):
        messaging.publish_job(spark, str(tmp_path))


def test_jobs_do_not_modify_session_config(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_table(session, awkward_dir, "cover_cells").count()
    live.stream_class_histogram(session, awkward_dir).collect()
    assert [
        key
        for key in session.conf.getAll.keys() - original_conf
        if key.startswith("spark.sql")
    ] == []
