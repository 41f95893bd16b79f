"""Archive a topic to a replayable table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from groveline.sources.storage import Folder
from groveline.sources.topics import ENVELOPE_SCHEMA, MESSAGE_FILE_OPTIONS, Topic
from groveline.streaming.consumer import TopicConsumer


class TopicArchive(TopicConsumer):
    """Writes deduplicated raw messages to a Parquet table partitioned by ``sent_on``.

    The state store tracks archived message IDs, and the file sink's commit log hides files from
    failed micro-batches. Replay the archive with ``FolderTopic(spark, archive.table.path)``.
    """

    def __init__(self, source: Topic, folder: str, **options):
        super().__init__(source, folder, **options)
        self.table = Folder(self.spark, f"{folder}/messages")

    def read(self) -> DataFrame:
        """Return the archived messages."""
        self.table.create()
        return self.spark.read.schema(f"{ENVELOPE_SCHEMA}, sent_on DATE").parquet(
            self.table.path
        )

    def _writer(self, max_per_trigger: int | None) -> DataStreamWriter:
        messages = self._once(self._deliveries(max_per_trigger))
        writer = messages.withColumn(
            "sent_on", F.col("sent_at").cast("date")
        ).writeStream
        partitioned_writer = writer.format("parquet").partitionBy("sent_on")
        return partitioned_writer.options(path=self.table.path, **MESSAGE_FILE_OPTIONS)
