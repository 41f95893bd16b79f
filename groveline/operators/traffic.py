"""Topic history audits: invalid messages, resends, partition load and consumer lag."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groveline.functions.payloads import (
    ERROR_STATUSES,
    TOPIC_FORMATS,
    WELL_FORMED,
    MessageFormat,
)
from groveline.operators.distribution import join_lookup
from groveline.operators.messages import decode, decode_valid_messages
from groveline.operators.metrics import n_samples
from groveline.schema import MESSAGE_ID_COLUMNS
from groveline.session import get_shuffle_parallelism
from groveline.sources.storage import materialize_as_parquet, checkpoint_rows

PARTITION_KEYS = ("topic", "partition_no")
GROUP_PARTITION_KEYS = ("group_name", *PARTITION_KEYS)
OUTCOME_COUNT_SCHEMA = "topic STRING, status STRING, n_messages BIGINT, n_deliveries BIGINT, n_samples BIGINT"


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the topics into one DataFrame, adding a ``topic`` column."""
    topic_dfs = (
        df.select(F.lit(name).alias("topic"), "*") for name, df in topics.items()
    )
    return reduce(DataFrame.unionByName, topic_dfs)


def classify_topic_messages(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return each message's ``status``, ``n_samples``, ``n_deliveries`` and, if invalid, payload.

    Deliveries are validated before aggregation, so well-formed payloads are never shuffled.
    """

    def classify_topic(name: str) -> DataFrame:
        return decode(topics[name], TOPIC_FORMATS[name]).select(
            *MESSAGE_ID_COLUMNS,
            "msg_key",
            "status",
            n_samples().alias("n_samples"),
            F.when(F.col("status") != WELL_FORMED, F.col("payload")).alias("payload"),
        )

    classified_df = union_topics({name: classify_topic(name) for name in topics})
    return classified_df.groupBy(*classified_df.columns).agg(
        F.count("*").alias("n_deliveries")
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count messages, deliveries and samples per topic and status (``OUTCOME_COUNT_SCHEMA``)."""
    return outcomes.groupBy("topic", "status").agg(
        F.count("*").alias("n_messages"),
        F.sum("n_deliveries").alias("n_deliveries"),
        F.zeroifnull(F.sum("n_samples")).alias("n_samples"),
    )


def find_strict_mode_failures(outcomes: DataFrame) -> DataFrame:
    """Find the first error in each topic partition and count the passed and blocked messages."""
    outcomes = checkpoint_rows(
        outcomes.select(*PARTITION_KEYS, "msg_offset", "status", "n_samples")
    )
    first_errors = (
        outcomes.filter(F.col("status").isin(*ERROR_STATUSES))
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.min("msg_offset").alias("stop_offset"),
            F.min_by("status", "msg_offset").alias("reason"),
        )
    )
    is_blocked = F.coalesce(F.col("msg_offset") >= F.col("stop_offset"), F.lit(False))
    has_passed = ~is_blocked & (F.col("status") == WELL_FORMED)
    return (
        join_lookup(
            outcomes, first_errors, PARTITION_KEYS, salt_by="msg_offset", how="left"
        )
        .groupBy(*PARTITION_KEYS, "stop_offset", "reason")
        .agg(
            F.count_if(has_passed).alias("n_passed"),
            F.sum(F.when(has_passed, F.col("n_samples")).otherwise(0)).alias(
                "n_samples"
            ),
            F.count_if(is_blocked).alias("n_blocked"),
        )
    )


def find_resent_messages(
    deliveries: DataFrame, message_format: MessageFormat
) -> DataFrame:
    """Find well-formed messages that duplicate an earlier message's key and payload.

    Each result includes the original's partition and offset. Payloads are compared by SHA-256,
    and only duplicates are decoded. The join key is salted to avoid skew, since a producer stuck
    in a loop can fill much of a topic with one payload.
    """
    n_salts = get_shuffle_parallelism(deliveries.sparkSession)
    fingerprints = checkpoint_rows(
        deliveries.select(
            F.struct("msg_key", F.unhex(F.sha2("payload", 256))).alias("content"),
            F.pmod(F.hash(*MESSAGE_ID_COLUMNS), F.lit(n_salts)).alias("salt"),
            F.struct("sent_at", *MESSAGE_ID_COLUMNS).alias("sent"),
        )
    )
    originals = (
        fingerprints.groupBy("content", "salt")
        .agg(F.min("sent").alias("original"))
        .withColumn("original", F.min("original").over(Window.partitionBy("content")))
    )
    duplicate_ids = (
        fingerprints.join(originals, ["content", "salt"])
        .filter("sent != original")
        .selectExpr(
            "sent.partition_no",
            "sent.msg_offset",
            "original.partition_no AS original_partition_no",
            "original.msg_offset AS original_offset",
        )
    )
    # Materialise the IDs so Spark knows their size and, if they are small, can broadcast them
    # instead of shuffling payloads.
    resent_df = deliveries.join(
        materialize_as_parquet(duplicate_ids.distinct()), list(MESSAGE_ID_COLUMNS)
    )
    return decode_valid_messages(resent_df, message_format).select(
        *MESSAGE_ID_COLUMNS,
        "msg_key",
        "original_partition_no",
        "original_offset",
        n_samples().alias("n_samples"),
    )


def compute_partition_load(deliveries: DataFrame) -> DataFrame:
    """Count deliveries, messages and payload bytes per topic, partition and key."""
    payload_size = F.coalesce(F.length("payload"), F.lit(0)).alias("size")
    key_stats = (
        deliveries.groupBy(*PARTITION_KEYS, "msg_key", "msg_offset", payload_size)
        .count()
        .groupBy(*PARTITION_KEYS, "msg_key")
        .agg(
            F.sum("count").alias("n_deliveries"),
            F.count("*").alias("n_messages"),
            F.sum("size").alias("payload_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    key_stats = checkpoint_rows(key_stats)
    partition_totals = key_stats.groupBy(*PARTITION_KEYS).agg(
        F.sum("n_messages").alias("total")
    )
    return key_stats.join(partition_totals, list(PARTITION_KEYS)).selectExpr(
        *key_stats.columns, "n_messages / total AS partition_share"
    )


def get_resume_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed offset per consumer group and partition as ``resume_offset``.

    The latest commit is used even if it rewinds to an earlier offset.
    """
    latest_commit = F.max(F.struct("committed_at", "next_offset"))
    return commits.groupBy(*GROUP_PARTITION_KEYS).agg(
        latest_commit["next_offset"].alias("resume_offset")
    )


def compute_consumer_lag(commits: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute each consumer group's resume offset and lag for every partition of its topics.

    Messages are counted once per range between consecutive resume offsets, rather than per group.
    """
    group_offsets = checkpoint_rows(get_resume_offsets(commits))
    range_bounds = group_offsets.groupBy(*PARTITION_KEYS).agg(
        F.collect_set("resume_offset").alias("marks")
    )
    messages = deliveries.select(*PARTITION_KEYS, "msg_offset", "sent_at").distinct()
    range_start = F.array_max(
        F.filter("marks", lambda offset: offset <= F.col("msg_offset"))
    )
    offset_ranges = checkpoint_rows(
        join_lookup(
            messages, range_bounds, PARTITION_KEYS, salt_by="msg_offset", how="left"
        )
        .groupBy(*PARTITION_KEYS, range_start.alias("resume_offset"))
        .agg(F.count("*").alias("n_messages"), F.min("sent_at").alias("oldest"))
    )
    group_partitions = (
        group_offsets.select("group_name", "topic")
        .distinct()
        .join(offset_ranges.select(*PARTITION_KEYS).distinct(), "topic")
        .join(group_offsets, list(GROUP_PARTITION_KEYS), "full")
    )
    # Sort consumer groups together with the offset ranges so one running sum gives every lag.
    pending_window = f"PARTITION BY {', '.join(PARTITION_KEYS)} ORDER BY resume_offset DESC NULLS LAST"
    lag_df = group_partitions.unionByName(
        offset_ranges, allowMissingColumns=True
    ).selectExpr(
        *GROUP_PARTITION_KEYS,
        "resume_offset",
        f"coalesce(sum(n_messages) OVER ({pending_window}), 0) AS n_pending",
        f"min(oldest) OVER ({pending_window}) AS oldest_pending_at",
    )
    return lag_df.filter("group_name IS NOT NULL")
