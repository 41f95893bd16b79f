"""Keyed, partitioned, replayable topics backed by Kafka or a directory of Parquet files.

Both backends return rows of ``ENVELOPE_SCHEMA``. A message is assigned its ID (``partition_no``,
``msg_offset``) when it is first published and retains it across topics. Consumers deduplicate
by ID, which turns at-least-once delivery into exactly-once results.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import suppress
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groveline.operators.ordering import with_row_number
from groveline.schema import DELIVERY_SCHEMA, HEADERS_TYPE, TOPIC_PARTITIONS
from groveline.session import (
    CODEGEN_METHOD_LIMIT_CONF,
    defaulting,
    get_shuffle_parallelism,
)
from groveline.sources.storage import Folder, checkpoint_rows

ENVELOPE_SCHEMA = f"{DELIVERY_SCHEMA}, headers {HEADERS_TYPE}"
ENVELOPE_COLUMNS = (
    "partition_no",
    "msg_offset",
    "msg_key",
    "sent_at",
    "payload",
    "headers",
)

# Up to this many keys, offsets are assigned with a broadcast join to avoid shuffling payloads.
MAX_BROADCAST_KEYS = 200_000
# Default micro-batch size per task: bytes on disk for folder topics, messages for Kafka.
MICRO_BATCH_BYTES_PER_TASK = 16 << 20
MICRO_BATCH_MESSAGES_PER_TASK = 10_000
DEFAULT_MESSAGES_PER_FILE = 100_000
# Payloads compress about 20x. Small row groups let even a single-file micro-batch use many tasks.
MESSAGE_FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": 2 << 20}
_PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.compression.type": "zstd"}
_FILE_SIZE_MARKER_PREFIX = "_messages-per-file-"
# Sentinel for a partition's earliest offset in the Kafka connector's startingOffsets option.
_EARLIEST_OFFSET = -2


class OffsetAllocator:
    """Allocates non-overlapping offset ranges so message IDs are unique across publish calls."""

    def __init__(self, spark: SparkSession, path: str, first_offset: int = 0):
        self.folder = Folder(spark, path)
        self.first_offset = first_offset

    def reserve(self, name: str, count: int) -> int:
        """Reserve ``count`` offsets and return the first. Idempotent for a given ``name``."""
        if not self.folder.has(f"publication-{name}"):
            self._note(f"publication-{name}", self._claim(count))
        return self._noted(f"publication-{name}")

    def _claim(self, count: int) -> int:
        while True:
            ranges = self.folder.names("range-")
            start = self._noted(ranges[-1]) if ranges else self.first_offset
            with suppress(FileExistsError):
                self._note(f"range-{start:020d}", start + max(count, 1))
                return start

    def _note(self, entry: str, offset: int) -> None:
        with self.folder.creating(entry) as path:
            Folder(self.folder.spark, path).write_text("offset", str(offset))

    def _noted(self, entry: str) -> int:
        return int(self.folder.read_text(f"{entry}/offset"))


class Topic(ABC):
    """Topic interface shared by producers and consumers."""

    def __init__(
        self, spark: SparkSession, ledger: OffsetAllocator | None, partitions: int
    ):
        self.spark = spark
        self.ledger = ledger
        self.partitions = partitions

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all deliveries so far as a batch DataFrame."""

    @abstractmethod
    def read_stream(self, max_per_trigger: int | None = None) -> DataFrame:
        """Stream from the earliest offset, with up to ``max_per_trigger`` messages per micro-batch.

        If no limit is given, a backlog is still split into micro-batches sized for the cluster, so
        that progress is checkpointed incrementally.
        """

    @abstractmethod
    def read_stream_from(
        self, start_offsets: Mapping[int, int], max_per_trigger: int | None = None
    ) -> DataFrame:
        """Like ``read_stream``, but skip messages before each partition's start offset.

        ``start_offsets`` are offsets as committed by consumer groups, and may differ from message
        IDs. Each row includes its source position as ``source_partition`` and ``source_offset``.
        """

    @abstractmethod
    def send(self, messages: DataFrame, name: str) -> None:
        """Append messages that already have IDs. ``name`` must be stable across retries."""

    def publish(
        self, batches: DataFrame, source_df: DataFrame, name: str | None = None
    ) -> None:
        """Append new messages with columns ``msg_key``, ``batch_no``, ``payload`` and ``headers``.

        ``batch_no`` is a zero-based sequence number per key, and is also added as a header if not
        already present. Each key maps to one partition, and its offsets increase with ``batch_no``.

        Each key is allocated one offset per row in ``source_df``, the rows the messages were built
        from. This leaves gaps, but avoids recomputing or caching payloads just to count them.
        """
        if self.ledger is None:
            raise ValueError("publishing to this topic needs a ledger folder")
        name = name or uuid.uuid4().hex
        partition_cols = {
            "partition_no": F.pmod(F.hash("msg_key"), F.lit(self.partitions))
        }
        key_counts = checkpoint_rows(
            source_df.groupBy("msg_key").count().withColumns(partition_cols)
        )
        n_keys, n_offsets = key_counts.agg(
            F.count("*"), F.zeroifnull(F.sum("count"))
        ).first()
        if n_keys <= MAX_BROADCAST_KEYS:
            numbered_df = _assign_relative_offsets(
                batches.withColumns(partition_cols), key_counts
            )
        else:
            order_by = ["msg_key", "batch_no"]
            numbered_df = with_row_number(
                batches.withColumns(partition_cols), "place", order_by, ["partition_no"]
            )
        envelope = {
            "msg_offset": F.col("place") + self.ledger.reserve(name, n_offsets),
            "sent_at": _as_utc(F.current_timestamp()),
            "headers": with_headers(
                batch_no=F.expr("coalesce(headers.batch_no, batch_no)")
            ),
        }
        with defaulting(batches.sparkSession, CODEGEN_METHOD_LIMIT_CONF):
            self.send(numbered_df.withColumns(envelope), name)


class FolderTopic(Topic):
    """A directory-backed topic where each ``send`` atomically adds a segment of Parquet files.

    Any Parquet file or directory of deliveries can be read as a topic. Micro-batches read whole
    files, so no file may exceed the per-trigger message limit. ``messages_per_file`` caps the file
    size. It is persisted with the topic and applies to later producers unless they override it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = TOPIC_PARTITIONS,
        messages_per_file: int | None = None,
    ):
        self.folder = Folder(spark, path)
        self._messages_per_file = messages_per_file
        super().__init__(
            spark, OffsetAllocator(spark, self.folder.child("_offsets")), partitions
        )
        if messages_per_file is not None:
            self._note_file_size(messages_per_file)

    def read(self) -> DataFrame:
        self.folder.create()
        reader = self.spark.read.schema(ENVELOPE_SCHEMA)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def read_stream(self, max_per_trigger: int | None = None) -> DataFrame:
        max_files = self._files_within(max_per_trigger) if max_per_trigger else None
        max_bytes = MICRO_BATCH_BYTES_PER_TASK * get_shuffle_parallelism(self.spark)
        return self.folder.watch("parquet", ENVELOPE_SCHEMA, max_files, max_bytes)

    def read_stream_from(
        self, start_offsets: Mapping[int, int], max_per_trigger: int | None = None
    ) -> DataFrame:
        # Literal predicates are pushed down to the scan, which skips row groups below the offsets.
        predicates = (
            f"(partition_no != {partition} OR msg_offset >= {offset})"
            for partition, offset in start_offsets.items()
        )
        filtered_df = self.read_stream(max_per_trigger).filter(
            " AND ".join(["true", *predicates])
        )
        return filtered_df.selectExpr(
            "*", "partition_no source_partition", "msg_offset source_offset"
        )

    def send(self, messages: DataFrame, name: str) -> None:
        if not self.folder.has(f"segment-{name}"):
            stored_limit = min(self._file_sizes(), default=DEFAULT_MESSAGES_PER_FILE)
            self._note_file_size(max_records := self._messages_per_file or stored_limit)
            writer = messages.select(*ENVELOPE_COLUMNS).write.options(
                **MESSAGE_FILE_OPTIONS
            )
            with self.folder.creating(f"segment-{name}") as path:
                writer.option("maxRecordsPerFile", max_records).parquet(path)

    def _file_sizes(self) -> list[int]:
        markers = self.folder.names(_FILE_SIZE_MARKER_PREFIX)
        return [
            int(marker.removeprefix(_FILE_SIZE_MARKER_PREFIX)) for marker in markers
        ]

    def _note_file_size(self, size: int) -> None:
        if size < 1:
            raise ValueError("a file must hold at least one message")
        Folder(
            self.spark, self.folder.child(f"{_FILE_SIZE_MARKER_PREFIX}{size}")
        ).create()

    def _files_within(self, limit: int) -> int:
        """Convert a message limit to a file limit, counting rows if files were written externally."""
        max_per_file = max(self._file_sizes(), default=None)
        if max_per_file is None:
            row_counts = self.read().groupBy("_metadata.file_path").count()
            max_per_file = (
                row_counts.agg(F.max("count")).first()[0] or DEFAULT_MESSAGES_PER_FILE
            )
        if max_per_file > limit:
            raise ValueError(
                f"{limit} messages per step cannot be kept to: a file of {self.folder.path} "
                f"may hold {max_per_file}; give a new topic's address ?messages_per_file={limit}"
            )
        return limit // max_per_file


class KafkaTopic(Topic):
    """A Kafka-backed topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Message IDs are stored in two headers. Messages from external producers lack them and fall back
    to the Kafka partition and offset. ``options`` are passed to the connector, for example
    ``kafka.group.id`` or security settings. To start from specific offsets, ``partitions`` must
    match the topic's partition count on the broker.

    Each task sends a key's messages in order, but a key may span multiple tasks. Consumers that
    need ordering across tasks must sort by the ``msg_offset`` header.
    """

    # High enough to avoid colliding with Kafka offsets, which identify externally produced messages.
    FIRST_OFFSET = 1 << 62

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        ledger_path: str | None = None,
        options: dict[str, str] | None = None,
        partitions: int = TOPIC_PARTITIONS,
    ):
        allocator = (
            OffsetAllocator(spark, ledger_path, self.FIRST_OFFSET)
            if ledger_path
            else None
        )
        super().__init__(spark, allocator, partitions)
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read(self) -> DataFrame:
        return self._load(self.spark.read, {}).select(*ENVELOPE_COLUMNS)

    def read_stream(self, max_per_trigger: int | None = None) -> DataFrame:
        return self.read_stream_from({}, max_per_trigger).select(*ENVELOPE_COLUMNS)

    def read_stream_from(
        self, start_offsets: Mapping[int, int], max_per_trigger: int | None = None
    ) -> DataFrame:
        limit = (
            max_per_trigger
            or MICRO_BATCH_MESSAGES_PER_TASK * get_shuffle_parallelism(self.spark)
        )
        options = {"maxOffsetsPerTrigger": limit}
        if start_offsets:
            offsets = {
                partition: start_offsets.get(partition, _EARLIEST_OFFSET)
                for partition in range(self.partitions)
            }
            options["startingOffsets"] = json.dumps({self.name: offsets})
        return self._load(self.spark.readStream, options)

    def send(self, messages: DataFrame, name: str) -> None:
        headers = with_headers(
            partition_no=F.col("partition_no"), msg_offset=F.col("msg_offset")
        )
        records = messages.sortWithinPartitions("msg_key", "msg_offset").select(
            F.col("msg_key").cast("binary").alias("key"),
            F.col("payload").alias("value"),
            F.map_entries(headers)
            .cast("ARRAY<STRUCT<key STRING, value BINARY>>")
            .alias("headers"),
        )
        options = {"topic": self.name, **_PRODUCER_OPTIONS, **self.options}
        records.write.format("kafka").options(**options).mode("append").save()

    def _load(self, reader, read_options: dict[str, object]) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": True,
            "minPartitions": get_shuffle_parallelism(self.spark),
            **read_options,
            **self.options,
        }
        # Kafka allows duplicate header keys but Spark maps don't, so keep the first occurrence.
        headers = "filter(headers, (entry, at) -> array_position(headers.key, entry.key) = at + 1)"
        records = reader.format("kafka").options(**options).load()
        headers_map = F.expr(f"CAST(map_from_entries({headers}) AS {HEADERS_TYPE})")
        return records.withColumn("headers", headers_map).select(
            F.expr(
                "coalesce(try_cast(headers.partition_no AS INT), partition) AS partition_no"
            ),
            F.expr(
                "coalesce(try_cast(headers.msg_offset AS BIGINT), `offset`) AS msg_offset"
            ),
            F.col("key").cast("string").alias("msg_key"),
            _as_utc(F.col("timestamp")).alias("sent_at"),
            F.col("value").alias("payload"),
            "headers",
            F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"),
        )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at a filesystem path or at ``kafka://host:port/topic``.

    Options are given as a query string, e.g. ``?partitions=3&name=value``. Paths also accept
    ``messages_per_file``, and Kafka URIs accept a ``ledger`` directory and any connector options.
    """
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    parts = urlsplit(location)
    if parts.scheme != "kafka":
        return FolderTopic(
            spark, location, **{name: int(value) for name, value in options.items()}
        )
    ledger_path = options.pop("ledger", None)
    partitions = options.pop("partitions", TOPIC_PARTITIONS)
    return KafkaTopic(
        spark,
        parts.netloc,
        parts.path.strip("/"),
        ledger_path,
        options,
        int(partitions),
    )


def _assign_relative_offsets(batches: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Add ``place``, the relative offset within a partition, reserving ``count`` offsets per key."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("partition_no").orderBy("msg_key")
    )
    start_offsets = key_counts.select(
        F.col("msg_key").alias("start_key"),
        (cumulative_count - F.col("count")).alias("start"),
    )
    joined = batches.join(
        F.broadcast(start_offsets), F.col("msg_key").eqNullSafe(F.col("start_key"))
    )
    return joined.withColumn("place", F.col("start") + F.col("batch_no"))


def with_headers(**values: Column) -> Column:
    """Return the ``headers`` map with the given entries added or replaced."""
    new_headers = F.create_map(
        *(c for k, v in values.items() for c in (F.lit(k), v.cast("string")))
    )
    other_headers = F.map_filter("headers", lambda name, _: ~name.isin(*values))
    return F.coalesce(F.map_concat(other_headers, new_headers), new_headers)


def _as_utc(timestamp: Column) -> Column:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` in UTC, regardless of the session time zone."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(timestamp)
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
