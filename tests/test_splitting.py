"""Tests for splits, folds and shuffles: exact quotas, reproducibility and randomness."""

import math

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from groveline.plans import preparation
from groveline.schema import CLASSES
from groveline.sources.tables import read_table
from tests.support import read_stored_rows

class_sizes = st.dictionaries(
    st.sampled_from(CLASSES), st.integers(1, 10**13), min_size=1
)


def collect_by_id(df, column: str) -> dict:
    return {row["row_id"]: row[column] for row in df.collect()}


def test_shuffle_is_permutation_uncorrelated_with_file_order_and_class(
    spark, medium_dir
):
    rows = sorted(preparation.seeded_shuffle(spark, medium_dir).collect())
    row_numbers = [row.row_no for row in rows]
    assert sorted(row_numbers) == list(
        range(len(read_stored_rows(medium_dir, "cover_cells")))
    )
    for covariate in (range(len(rows)), [row.cover_type == 2 for row in rows]):
        assert abs(np.corrcoef(row_numbers, covariate)[0, 1]) < 4 / math.sqrt(len(rows))
