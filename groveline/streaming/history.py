"""Store every prediction from the result topic in a date-partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveline.functions.payloads import RESULT
from groveline.operators.messages import samples, well_formed
from groveline.schema import MESSAGE_ID_COLUMNS
from groveline.sources.divided import PartitionedTable, compute_file_stats
from groveline.sources.topics import Topic
from groveline.streaming.consumer import MessageConsumer

HISTORY_SCHEMA = (
    "partition_no INT, msg_offset BIGINT, row_idx INT, msg_key STRING, y_true BIGINT, "
    "y_pred BIGINT, sent_on DATE"
)


class PredictionHistory(MessageConsumer):
    """Appends each micro-batch's samples to ``table``, partitioned by send date even when late.

    Each micro-batch writes a small file per date, so call ``table.compact()`` periodically.
    """

    # Each task covers only a few dates. Keeping a writer open for each avoids sorting by date.
    sql_defaults = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

    def __init__(self, source: Topic, folder: str, **options):
        super().__init__(source, RESULT, folder, **options)
        self.table = PartitionedTable(
            self.spark, f"{folder}/history", HISTORY_SCHEMA, "sent_on"
        )

    def current(self) -> DataFrame:
        """Return daily counts of messages, samples and correct predictions, with file statistics."""
        history = self.table.read()
        daily_counts = history.groupBy("sent_on").agg(
            F.expr("count_if(row_idx = 0) AS n_messages"),
            F.expr("count(*) AS n_samples"),
            F.expr("count_if(y_pred = y_true) AS n_correct"),
        )
        return daily_counts.join(compute_file_stats(history, "sent_on"), "sent_on")

    def _store(self, messages: DataFrame, batch_id: int) -> None:
        results = well_formed(messages).withColumn(
            "sent_on", F.col("sent_at").cast("date")
        )
        self.table.add(
            samples(results, RESULT, *MESSAGE_ID_COLUMNS, "msg_key", "sent_on"),
            batch_id,
        )
