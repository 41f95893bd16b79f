"""Incrementally maintain per-producer running totals, handling out-of-order messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveline.functions.payloads import RESULT
from groveline.operators.distribution import join_lookup
from groveline.operators.messages import well_formed
from groveline.operators.metrics import score_messages
from groveline.operators.ordering import with_running_sums
from groveline.schema import MESSAGE_ID_COLUMNS
from groveline.sources.divided import PartitionedTable
from groveline.sources.outputs import SnapshotTable
from groveline.sources.storage import checkpoint_rows
from groveline.sources.topics import Topic
from groveline.streaming.consumer import MessageConsumer

# The points table is partitioned by key bucket, topic partition and offset range.
KEY_BUCKETS = 8
RANGE_BITS = 22
# A table partition is compacted once this many steps have appended to it.
MAX_LOADS_PER_PARTITION = 32

_BUCKET_EXPR = f"pmod(xxhash64(msg_key), {KEY_BUCKETS})"
_PARTITION_EXPR = f"concat_ws('_', {_BUCKET_EXPR}, partition_no, shiftright(msg_offset, {RANGE_BITS}))"
_MESSAGE_COLUMNS = (*MESSAGE_ID_COLUMNS, "msg_key", "n_samples", "n_correct")
# Maps each running total column to its per-message increment.
_INCREMENT_EXPRS = {
    "num_messages": "1",
    "num_processed": "n_samples",
    "num_correct": "n_correct",
}
_TOTALS_SCHEMA = ", ".join(f"{name} BIGINT" for name in _INCREMENT_EXPRS)
_POINT_SCHEMA = (
    "partition_no INT, msg_offset BIGINT, msg_key STRING, n_samples BIGINT, n_correct BIGINT, "
    + _TOTALS_SCHEMA
)
_KEY_STATE_SCHEMA = f"msg_key STRING, last STRUCT<partition_no INT, msg_offset BIGINT>, {_TOTALS_SCHEMA}"


class ProducerSeries(MessageConsumer):
    """Maintains per-key sequence numbers and running sample counts, by partition and offset.

    ``heads`` holds each key's totals and latest position, which is enough to process in-order
    messages. Only a late message causes points to be read and rewritten, and only in the table
    partitions of its key's bucket at or after its position. State is kept in tables rather than
    in a per-key state store, where a hot key would overload a single task.
    """

    def __init__(self, source: Topic, folder: str, **options):
        super().__init__(source, RESULT, folder, **options)
        self.heads = SnapshotTable(self.spark, f"{folder}/heads", _KEY_STATE_SCHEMA)
        self.points = PartitionedTable(
            self.spark, f"{folder}/points", _POINT_SCHEMA, _PARTITION_EXPR
        )

    def current(self) -> DataFrame:
        """Return the series as of the last completed step."""
        return self.points.read().selectExpr(
            *MESSAGE_ID_COLUMNS,
            "msg_key",
            "num_messages - 1 AS key_seq",
            "num_processed",
            "num_correct / num_processed AS overall_accuracy",
        )

    def _transform(self, decoded_df: DataFrame) -> DataFrame:
        return score_messages(decoded_df)

    def _store(self, messages_df: DataFrame, step: int) -> None:
        if self.points.has_step(step):
            return
        incoming_df = well_formed(messages_df).select(*_MESSAGE_COLUMNS)
        state_updates_df = _with_increments(incoming_df).withColumn(
            "last", F.struct(*MESSAGE_ID_COLUMNS)
        )
        self.heads.merge(
            state_updates_df.select("msg_key", "last", *_INCREMENT_EXPRS),
            _merge_key_states,
            step,
        )

        # The affected rows are a suffix of each key's series, so their starting total is the
        # key's updated total minus the suffix total.
        stale_df = self._overtaken(incoming_df, step)
        affected_df = (
            incoming_df
            if stale_df is None
            else checkpoint_rows(incoming_df.union(stale_df))
        )
        increments_df = _with_increments(affected_df)
        suffix_totals = {f"tail_{name}": name for name in _INCREMENT_EXPRS}
        running_sums_df = with_running_sums(
            increments_df,
            list(_INCREMENT_EXPRS),
            MESSAGE_ID_COLUMNS,
            ["msg_key"],
            suffix_totals,
        )
        state_df = self.heads.read(step).select(
            "msg_key", F.struct(*_INCREMENT_EXPRS).alias("head")
        )
        points_df = join_lookup(
            running_sums_df, state_df, ["msg_key"], salt_by="msg_offset"
        ).selectExpr(
            *_MESSAGE_COLUMNS,
            *(
                f"head.{name} - tail_{name} + {name} AS {name}"
                for name in _INCREMENT_EXPRS
            ),
        )
        self.points.add(
            points_df, step, replacing=() if stale_df is None else MESSAGE_ID_COLUMNS
        )
        self.points.compact(MAX_LOADS_PER_PARTITION)

    def _overtaken(self, incoming_df: DataFrame, step: int) -> DataFrame | None:
        """Return stored messages that follow a late message of their key, or None if none is late."""
        if step == 0:
            return None
        min_positions_df = incoming_df.groupBy("msg_key").agg(
            F.min(F.struct(*MESSAGE_ID_COLUMNS)).alias("first")
        )
        previous_state_df = self.heads.read(step - 1).selectExpr(
            "msg_key AS known_key", "last"
        )
        late_keys_df = min_positions_df.join(
            previous_state_df,
            F.expr("msg_key <=> known_key AND first < last"),
            "left_semi",
        )
        min_position_by_bucket = dict(
            late_keys_df.groupBy(F.expr(_BUCKET_EXPR)).agg(F.min("first")).collect()
        )
        if not min_position_by_bucket:
            return None

        def is_affected_partition(partition: str) -> bool:
            bucket, *range_position = map(int, partition.split("_"))
            min_position = min_position_by_bucket.get(bucket)
            return min_position is not None and range_position >= [
                min_position[0],
                min_position[1] >> RANGE_BITS,
            ]

        history_df = self.points.read(
            list(filter(is_affected_partition, self.points.parts()))
        )
        late_key_history_df = join_lookup(
            history_df, late_keys_df, ["msg_key"], salt_by="msg_offset"
        )
        return late_key_history_df.filter(
            F.struct(*MESSAGE_ID_COLUMNS) > F.col("first")
        ).select(*_MESSAGE_COLUMNS)


def _with_increments(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumns(
        {name: F.expr(expr) for name, expr in _INCREMENT_EXPRS.items()}
    )


def _merge_key_states(heads: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _INCREMENT_EXPRS)
    return heads.groupBy("msg_key").agg(F.max("last").alias("last"), *sum_exprs)
