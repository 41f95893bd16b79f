"""Schemas and readers for the input tables in a data directory."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from groveline.schema import (
    CLASS_NAMES,
    CLASSES,
    DELIVERY_SCHEMA,
    FEATURE_SCHEMA,
    LABEL,
    TREE_SCHEMA,
)

TABLE_SCHEMAS = {
    "cover_cells": f"row_id BIGINT, {FEATURE_SCHEMA}, cover_type BIGINT",
    "feed_rows": f"row_id BIGINT, producer_id BIGINT, {FEATURE_SCHEMA}, cover_type BIGINT",
    "csv_lines": "file_name STRING, line_no BIGINT, line STRING",
    "raw_messages": DELIVERY_SCHEMA,
    "processed_messages": DELIVERY_SCHEMA,
    "result_messages": DELIVERY_SCHEMA,
    "producers": "producer_id BIGINT, batch_size INT",
    "cover_classes": "cover_type BIGINT, class_name STRING",
    "model_trees": TREE_SCHEMA,
    "group_commits": (
        "group_name STRING, topic STRING, partition_no INT, next_offset BIGINT, "
        "committed_at TIMESTAMP_NTZ"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, infer: bool = False
) -> DataFrame:
    """Read a table with its declared schema, or with all stored columns if ``infer`` is set.

    A declared column missing from the files is an error, since Spark would read it as nulls.
    """
    inferred_df = spark.read.parquet(table_path(data_dir, name))
    if infer:
        return inferred_df
    declared_df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )
    require_columns(inferred_df, declared_df.columns, table_path(data_dir, name))
    return declared_df


def require_columns(df: DataFrame, columns: Iterable[str], path: str) -> None:
    """Raise ``ValueError`` listing any required columns missing from the table at ``path``."""
    if missing_columns := [name for name in columns if name not in df.columns]:
        raise ValueError(f"{path} has no column {', '.join(missing_columns)}")


def build_default_class_table(spark: SparkSession) -> DataFrame:
    """Build a ``cover_classes`` lookup table from ``CLASS_NAMES``."""
    return spark.createDataFrame(pa.table({LABEL: CLASSES, "class_name": CLASS_NAMES}))
