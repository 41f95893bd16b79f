"""Validate topic histories against their message formats."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groveline.functions.payloads import WELL_FORMED
from groveline.operators.traffic import (
    OUTCOME_COUNT_SCHEMA,
    count_outcomes,
    classify_topic_messages,
)
from groveline.schema import MESSAGE_ID_COLUMNS
from groveline.session import run_concurrently
from groveline.sources.outputs import SnapshotTable
from groveline.sources.storage import checkpoint_rows

QUARANTINE_SCHEMA = (
    "topic STRING, partition_no INT, msg_offset BIGINT, msg_key STRING, reason STRING, "
    "payload_bytes BIGINT, n_deliveries BIGINT, payload BINARY"
)


class TopicAudit:
    """Audit tables: ``set_aside`` for quarantined payloads and reasons, ``counts`` for outcomes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.set_aside = SnapshotTable(spark, f"{path}/set_aside", QUARANTINE_SCHEMA)
        self.counts = SnapshotTable(spark, f"{path}/counts", OUTCOME_COUNT_SCHEMA)

    def run(self, topics: Mapping[str, DataFrame]) -> None:
        """Validate the messages of the given topics, overwriting any previous audit results."""
        outcomes_df = checkpoint_rows(classify_topic_messages(topics))
        quarantined_df = outcomes_df.filter(F.col("status") != WELL_FORMED).selectExpr(
            "topic",
            *MESSAGE_ID_COLUMNS,
            "msg_key",
            "status AS reason",
            "bigint(length(payload)) AS payload_bytes",
            "n_deliveries",
            "payload",
        )
        run_concurrently(
            self.spark,
            lambda: self.set_aside.replace(quarantined_df.hint("rebalance")),
            lambda: self.counts.replace(count_outcomes(outcomes_df)),
        )
