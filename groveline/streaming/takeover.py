"""Resume consuming the result topic from a stopped consumer group's committed offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveline.functions.payloads import RESULT
from groveline.operators.messages import well_formed
from groveline.operators.metrics import score_messages
from groveline.operators.traffic import get_resume_offsets
from groveline.schema import RESULT_TOPIC
from groveline.sources.outputs import AppendTable, SnapshotTable
from groveline.sources.topics import Topic
from groveline.streaming.consumer import MessageConsumer

METRICS_GROUP = "ml-results"
METRICS_SCHEMA = "partition_no INT, msg_offset BIGINT, msg_key STRING, n_samples BIGINT, accuracy DOUBLE"
OFFSET_SCHEMA = "partition_no INT, next_offset BIGINT"
MAX_PARTITIONS = 10_000


class ResumingMetricsConsumer(MessageConsumer):
    """Appends per-message ``metrics``, starting from a consumer group's committed offsets.

    Committed messages are not reread, and partitions without a commit start from the earliest
    offset. Start offsets are persisted on first use, so later commits don't affect them.
    ``positions`` tracks the progress of the written output as consumer-group-style offsets.
    """

    def __init__(
        self,
        source: Topic,
        commits: DataFrame,
        folder: str,
        group: str = METRICS_GROUP,
        topic: str = RESULT_TOPIC,
        **options,
    ):
        super().__init__(source, RESULT, folder, **options)
        self.metrics = AppendTable(self.spark, f"{folder}/metrics", METRICS_SCHEMA)
        self.positions = SnapshotTable(self.spark, f"{folder}/positions", OFFSET_SCHEMA)
        self.starts = SnapshotTable(self.spark, f"{folder}/starts", OFFSET_SCHEMA)
        group_commits = commits.filter(
            (F.col("group_name") == group) & (F.col("topic") == topic)
        )
        start_offsets = get_resume_offsets(group_commits).selectExpr(
            "partition_no", "resume_offset AS next_offset"
        )
        self.starts.replace(start_offsets, step=0)

    def _deliveries(self, max_per_trigger: int | None) -> DataFrame:
        start_offsets = self.starts.read().dropna().take(MAX_PARTITIONS + 1)
        if len(start_offsets) > MAX_PARTITIONS:
            raise ValueError(
                f"the group has commits for over {MAX_PARTITIONS} partitions"
            )
        return self.source.read_stream_from(dict(start_offsets), max_per_trigger)

    def _transform(self, decoded: DataFrame) -> DataFrame:
        return score_messages(decoded)

    def _store(self, messages: DataFrame, batch_id: int) -> None:
        self.metrics.append(well_formed(messages), batch_id)
        next_offsets = messages.selectExpr(
            "source_partition AS partition_no", "source_offset + 1 AS next_offset"
        )
        self.positions.merge(
            next_offsets.union(self.starts.read()), _get_max_offsets, batch_id
        )


def _get_max_offsets(positions: DataFrame) -> DataFrame:
    return positions.groupBy("partition_no").agg(
        F.max("next_offset").alias("next_offset")
    )
