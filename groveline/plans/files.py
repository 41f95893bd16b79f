"""Queries that validate, ingest, export and publish CSV files."""

from pyspark.sql import DataFrame, SparkSession

from groveline.functions.values import feature_vector
from groveline.jobs.exports import export_feeds
from groveline.jobs.ingest import CsvIngest
from groveline.operators import csv_parsing
from groveline.operators.batching import trace_batches
from groveline.schema import LABEL, LINE_ID_COLUMNS, RAW_TOPIC
from groveline.sources.storage import new_scratch_path
from groveline.sources.tables import read_table, table_path
from groveline.sources.topics import FolderTopic
from groveline.streaming.file_publisher import LineTablePublisher


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column names, roles and types from its full contents."""
    return csv_parsing.infer_columns(read_table(spark, data_dir, "csv_lines"))


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for the expected columns and count its valid lines."""
    return csv_parsing.check_files(read_table(spark, data_dir, "csv_lines"))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with different schemas into one typed table, quarantining invalid lines."""
    ingest = CsvIngest(spark, new_scratch_path(spark, "ingest"))
    ingest.add(read_table(spark, data_dir, "csv_lines"))
    return ingest.rows.read().select(
        *LINE_ID_COLUMNS, feature_vector().alias("features"), LABEL
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each producer's rows as CSV and read them back with the declared schema."""
    exported_df = export_feeds(
        read_table(spark, data_dir, "feed_rows"), new_scratch_path(spark, "feeds")
    )
    return exported_df.select("producer_id", feature_vector().alias("features"), LABEL)


def csv_stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incoming files as batches keyed by file name and return the published messages."""
    work_dir = new_scratch_path(spark, "file-publisher")
    topic = FolderTopic(spark, f"{work_dir}/{RAW_TOPIC}")
    LineTablePublisher(
        table_path(data_dir, "csv_lines"), topic, f"{work_dir}/publisher"
    ).drain()
    return trace_batches(topic.read(), "line_no").drop("partition_no")
