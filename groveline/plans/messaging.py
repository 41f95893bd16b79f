"""Queries that publish to topics and analyze their message history."""

from pyspark.sql import DataFrame, SparkSession

from groveline.functions.payloads import PROCESSED, RAW, RESULT
from groveline.jobs.audit import TopicAudit
from groveline.jobs.publishing import publish_feed
from groveline.operators import batching, messages, metrics, traffic
from groveline.schema import (
    LABEL,
    MESSAGE_ID_COLUMNS,
    PROCESSED_TOPIC,
    RAW_TOPIC,
    RESULT_TOPIC,
)
from groveline.sources.storage import new_scratch_path
from groveline.sources.tables import read_table
from groveline.sources.topics import FolderTopic

TOPIC_TABLES = {
    RAW_TOPIC: "raw_messages",
    PROCESSED_TOPIC: "processed_messages",
    RESULT_TOPIC: "result_messages",
}


def batch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each producer row a batch and position, so samples can be traced to source rows."""
    ids_df = read_table(spark, data_dir, "feed_rows").select("row_id", "producer_id")
    producers_df = read_table(spark, data_dir, "producers")
    return batching.assign_batches(ids_df, "producer_id", ["row_id"], producers_df)


def publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all producer rows as keyed JSON batches and list the published messages."""
    topic = FolderTopic(spark, f"{new_scratch_path(spark, 'publish')}/{RAW_TOPIC}")
    publish_feed(spark, data_dir, topic)
    return batching.trace_batches(topic.read(), "row_id")


def unpack_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw topic's messages into labelled rows."""
    samples_df = messages.explode_vectors(
        read_table(spark, data_dir, "raw_messages"), RAW
    )
    return samples_df.withColumnRenamed("y_true", LABEL)


def unpack_processed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the processed topic's messages into one feature vector and label per sample."""
    return messages.explode_vectors(
        read_table(spark, data_dir, "processed_messages"), PROCESSED
    )


def unpack_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the result topic's messages into one row per prediction, with class names."""
    results_df = messages.decode_valid_messages(
        read_table(spark, data_dir, "result_messages"), RESULT
    )
    samples_df = messages.samples(results_df, RESULT, *MESSAGE_ID_COLUMNS, "msg_key")
    predictions_df = samples_df.select(
        *MESSAGE_ID_COLUMNS, "row_idx", "msg_key", "y_true", "y_pred"
    )
    return metrics.with_pair_names(
        predictions_df, read_table(spark, data_dir, "cover_classes")
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages from all three topics, with the rejection reason."""
    audit = TopicAudit(spark, new_scratch_path(spark, "audit"))
    audit.run(_read_topic_tables(spark, data_dir))
    return audit.set_aside.read().drop("payload")


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, deliveries and samples by topic and processing outcome."""
    return traffic.count_outcomes(
        traffic.classify_topic_messages(_read_topic_tables(spark, data_dir))
    )


def strict_decode_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where strict-mode decoding would fail in each partition, and the resulting backlog."""
    topic_dfs = _read_topic_tables(spark, data_dir, (RAW_TOPIC, PROCESSED_TOPIC))
    return traffic.find_strict_mode_failures(traffic.classify_topic_messages(topic_dfs))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw batches that were republished at a new offset and are therefore double-counted."""
    return traffic.find_resent_messages(
        read_table(spark, data_dir, "raw_messages"), RAW
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how keys distribute messages and bytes across each topic's partitions."""
    return traffic.compute_partition_load(
        traffic.union_topics(_read_topic_tables(spark, data_dir))
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resume offsets and lag of each consumer group."""
    deliveries_df = traffic.union_topics(_read_topic_tables(spark, data_dir))
    return traffic.compute_consumer_lag(
        read_table(spark, data_dir, "group_commits"), deliveries_df
    )


def _read_topic_tables(
    spark: SparkSession, data_dir: str, topics: tuple[str, ...] = tuple(TOPIC_TABLES)
) -> dict[str, DataFrame]:
    return {topic: read_table(spark, data_dir, TOPIC_TABLES[topic]) for topic in topics}
