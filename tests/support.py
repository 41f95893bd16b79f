"""Helpers for building small inputs and comparing results."""

import csv
import json
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groveline.schema import CLASSES, FEATURES
from groveline.sources.tables import TABLE_SCHEMAS, table_path
from groveline.sources.topics import ENVELOPE_SCHEMA, Topic

# DST starts on this date in the test session's time zone: clocks skip from 2:00 to 3:00.
START_TIME = datetime(2025, 3, 9, 1, 0)


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def read_labelled_rows(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_stored_rows(data_dir, "cover_cells")
        if row["cover_type"] in CLASSES
    ]


def get_features_and_label(row) -> tuple:
    """Return a row's features, with None for missing or non-finite values, followed by its label."""
    return *(finite_or_none(row[name]) for name in FEATURES), row["cover_type"]


def read_csv_rows(csv_dir: str, expected_header: list[str]) -> list[tuple]:
    """Read the data rows of a directory's CSV files, asserting that each has the expected header."""
    rows = []
    for file in sorted(Path(csv_dir).glob("*.csv")):
        header, *lines = csv.reader(file.read_text().splitlines())
        assert header == expected_header
        rows += [
            tuple(float(field) if field else None for field in line) for line in lines
        ]
    return rows


def compute_accuracy(predictions: list) -> float:
    return sum(row.y_true == row.y_pred for row in predictions) / len(predictions)


def majority_class_share(labels: list) -> float:
    return max(Counter(labels).values()) / len(labels)


def make_message(
    offset: int, payload, key: str | None = "producer_0", partition=0, minute=0
) -> dict:
    """Build a message, serialising the payload as JSON unless it is bytes or None."""
    if payload is not None and not isinstance(payload, bytes):
        payload = json.dumps(payload).encode()
    return {
        "partition_no": partition,
        "msg_offset": offset,
        "msg_key": key,
        "sent_at": START_TIME + timedelta(minutes=minute),
        "payload": payload,
    }


def send_messages(topic: Topic, name: str, messages: list[dict]) -> None:
    topic.send(make_df(topic.spark, messages, ENVELOPE_SCHEMA).coalesce(1), name)


def finite_or_none(value):
    return value if value is not None and math.isfinite(value) else None


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(left, right), f"{left} != {right}"


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return (0,)
    return 1, round(value, 6) if isinstance(value, float) else value


def _is_close(left, right) -> bool:
    if isinstance(left, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[key], right[key]) for key in left
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return type(left) is type(right) and left == right
