"""Tests for reading and writing CSV files on disk."""

from collections import Counter

import pytest
from groveline.plans import preparation
from groveline.schema import FEATURES, WIRE_LABEL
from groveline.sources.tables import read_table
from tests.support import (
    finite_or_none,
    read_labelled_rows,
)

HEADER = [*FEATURES, WIRE_LABEL]


@pytest.mark.parametrize("folder", ["small_dir", "empty_dir"])
def test_export_control_totals_match_split(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    split_rows = preparation.stratified_split(spark, data_dir).collect()
    elevations = {
        row["row_id"]: row["elevation"] for row in read_labelled_rows(data_dir)
    }
    expected_sums = Counter()
    for row in split_rows:
        expected_sums[row.split_name, row.cover_type] += (
            finite_or_none(elevations[row.row_id]) or 0
        )
    totals = preparation.export_splits_job(spark, data_dir).collect()
    assert {row[:2]: row.n_rows for row in totals} == Counter(
        row[:0:-1] for row in split_rows
    )
    assert {row[:2]: row.elevation_sum for row in totals} == pytest.approx(
        dict(expected_sums)
    )
