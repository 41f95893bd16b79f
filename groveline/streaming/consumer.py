"""Base classes for streaming consumers, with checkpointing and message deduplication."""

import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping
from functools import cached_property
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from groveline.functions.payloads import ERROR_STATUSES, MessageFormat
from groveline.operators.messages import (
    decode,
    deduplicate_messages,
    deduplicate_within_watermark,
)
from groveline.schema import DELIVERY_SCHEMA, MESSAGE_ID_COLUMNS
from groveline.session import defaulting, get_sql_defaults, run_concurrently
from groveline.sources.outputs import AppendTable, VersionedFolder
from groveline.sources.storage import Folder
from groveline.sources.topics import Topic

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = f"{DELIVERY_SCHEMA}, status STRING"

MicroBatchHandler = Callable[[DataFrame, int], None]

_QUERY_START_LOCK = Lock()


class BadMessageError(ValueError):
    """Raised when a consumer in strict mode encounters an undecodable or malformed message."""


class Consumer(ABC):
    """A streaming query that stores its checkpoint, state and output tables in one directory.

    The directory acts as a consumer group: a new one starts from the earliest offset,
    and an existing one resumes from its last checkpoint.
    """

    # Spark SQL defaults for this consumer type, applied on top of the library-wide defaults.
    sql_defaults: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._query: StreamingQuery | None = None

    def start(
        self, interval: str = "1 second", max_per_trigger: int | None = None
    ) -> StreamingQuery:
        """Start processing micro-batches at the given trigger interval until the query is stopped.

        Stopping aborts any in-flight micro-batch, which is reprocessed on the next start.
        """
        return self._start(max_per_trigger, processingTime=interval)

    def drain(self, max_per_trigger: int | None = None) -> Self:
        """Process all available input, then stop. Source and sink errors are propagated."""
        query = self._start(max_per_trigger, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def step_name(self, batch_id: int) -> str:
        """Return a micro-batch output name unique to this consumer and stable across restarts."""
        return f"{self._identity}-{batch_id:010d}"

    @abstractmethod
    def _writer(self, max_per_trigger: int | None) -> DataStreamWriter:
        """Build the streaming query from source to sink."""

    def _start(self, max_per_trigger: int | None, **trigger) -> StreamingQuery:
        writer = self._writer(max_per_trigger).trigger(**trigger)
        self._query = None
        # A query copies the SQL config on start, so the session config can be restored afterwards.
        with _QUERY_START_LOCK, defaulting(
            self.spark, get_sql_defaults(self.spark) | self.sql_defaults
        ):
            self._query = writer.start(
                checkpointLocation=self.folder.child("checkpoint")
            )
        return self._query

    def _step_by_step(
        self, stream: DataFrame, handler: MicroBatchHandler
    ) -> DataStreamWriter:
        """Return a writer that calls ``handler`` with each micro-batch's DataFrame and ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                handler(batch_df, batch_id)
            except Exception:
                if self._query is None or self._query.isActive:
                    raise
                # After the query stops, Spark matches the error message against a regex that
                # overflows the stack on a cancelled job's long traceback.
                raise InterruptedError(f"stopped during step {batch_id}") from None

        return stream.writeStream.foreachBatch(process_batch)

    @cached_property
    def _identity(self) -> str:
        if not self.folder.names("identity-"):
            self.folder.write_text(f"identity-{uuid.uuid4().hex}", "")
        return self.folder.names("identity-")[0].removeprefix("identity-")


class TopicConsumer(Consumer):
    """A consumer that deduplicates a topic's messages by ID.

    By default, IDs are kept in state indefinitely, so duplicates are dropped however late they
    arrive. If redelivery delay is bounded, set ``remember_for`` (e.g. ``"7 days"``) to limit state.
    """

    def __init__(self, source: Topic, folder: str, remember_for: str | None = None):
        super().__init__(source.spark, folder)
        self.source = source
        self.remember_for = remember_for

    def _deliveries(self, max_per_trigger: int | None) -> DataFrame:
        """Return the input stream."""
        return self.source.read_stream(max_per_trigger)

    def _once(self, deliveries: DataFrame) -> DataFrame:
        return (
            deduplicate_within_watermark(deliveries, self.remember_for)
            if self.remember_for
            else deduplicate_messages(deliveries)
        )


class MessageConsumer(TopicConsumer):
    """Deduplicates and decodes a topic's messages, passing each micro-batch to ``_store``.

    All messages are counted by status, and bad ones are quarantined with their raw payload. In
    ``strict`` mode, a bad message instead fails the query before its micro-batch writes any output.
    ``after_step`` is called with the micro-batch ID once the output has been written.
    """

    # Whether ``_transform`` greatly reduces message size. If so, deduplication runs after it to
    # avoid shuffling feature vectors.
    condenses = False

    def __init__(
        self,
        source: Topic,
        message_format: MessageFormat,
        folder: str,
        strict: bool = False,
        after_step: Callable[[int], None] | None = None,
        remember_for: str | None = None,
    ):
        super().__init__(source, folder, remember_for)
        self.message_format = message_format
        self.strict = strict
        self.after_step = after_step
        self.quarantine = AppendTable(
            self.spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )
        self._outcomes = VersionedFolder(self.spark, f"{folder}/outcomes")

    def outcomes(self) -> DataFrame:
        """Return the number of messages processed so far for each ``status``."""
        counts = list(self._counts_so_far().items())
        return self.spark.createDataFrame(counts, "status STRING, n_messages BIGINT")

    def _transform(self, decoded: DataFrame) -> DataFrame:
        """Apply a stateless transformation to decoded messages. Only bad ones retain a payload."""
        return decoded

    @abstractmethod
    def _store(self, messages: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's output. The same micro-batch may be retried after a failure."""

    def _writer(self, max_per_trigger: int | None) -> DataStreamWriter:
        deliveries = self._deliveries(max_per_trigger)
        if self.condenses:
            messages = self._once(self._handle(deliveries))
        else:
            messages = self._handle(self._once(deliveries))
        return self._step_by_step(messages, self._run_step)

    def _handle(self, deliveries: DataFrame) -> DataFrame:
        decoded = decode(deliveries, self.message_format)
        bad_payload = F.when(F.col("status").isin(*ERROR_STATUSES), F.col("payload"))
        return self._transform(decoded.withColumn("payload", bad_payload))

    def _run_step(self, messages: DataFrame, batch_id: int) -> None:
        messages.persist()
        try:
            counts = dict(messages.groupBy("status").count().collect())
            log.info("%s, step %d: %s", type(self).__name__, batch_id, counts)
            writes = [
                lambda: self._store(messages, batch_id),
                lambda: self._count(counts, batch_id),
            ]
            if counts.keys() & ERROR_STATUSES:
                bad_messages = messages.filter(F.col("status").isin(*ERROR_STATUSES))
                if self.strict:
                    raise BadMessageError(_describe_first_bad_message(bad_messages))
                writes.append(
                    lambda: self.quarantine.append(
                        bad_messages.hint("rebalance"), batch_id
                    )
                )
            run_concurrently(messages.sparkSession, *writes)
        finally:
            messages.unpersist()
        if self.after_step:
            self.after_step(batch_id)

    def _count(self, counts: dict[str, int], batch_id: int) -> None:
        if self._outcomes.latest() != batch_id:
            totals = self._counts_so_far() + Counter(counts)
            with self._outcomes.replacing(batch_id) as path:
                Folder(self.spark, path).write_text("counts.json", json.dumps(totals))

    def _counts_so_far(self) -> Counter:
        if self._outcomes.latest() is None:
            return Counter()
        latest = Folder(self.spark, self._outcomes.location())
        return Counter(json.loads(latest.read_text("counts.json")))


def _describe_first_bad_message(bad_messages: DataFrame) -> str:
    first = bad_messages.agg(F.min(F.struct(*MESSAGE_ID_COLUMNS, "status"))).first()[0]
    return f"{first.status} message in partition {first.partition_no} at offset {first.msg_offset}"
