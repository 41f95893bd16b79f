"""Tests for ``KafkaTopic`` using a fake with the Kafka connector's options and record schema.

No broker is required, and the server names are placeholders.
"""

import json

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader
from groveline.sources.tables import TABLE_SCHEMAS
from groveline.sources.topics import FolderTopic, KafkaTopic, open_topic
from groveline.streaming.takeover import ResumingMetricsConsumer
from tests.support import START_TIME, send_messages, make_df, make_message

RECORD_SCHEMA = (
    "key BINARY, value BINARY, headers ARRAY<STRUCT<key STRING, value BINARY>>, "
    "partition INT, offset BIGINT, timestamp TIMESTAMP"
)


class FakeKafkaConnector:
    """In-memory connector that serves written records to readers and captures the last options."""

    def __init__(self, spark):
        self.spark = spark
        self.records = []
        self.settings = {}
        self.outgoing = None

    def options(self, **settings):
        self.settings = settings
        return self

    def mode(self, mode: str):
        assert mode == "append"
        return self

    def save(self) -> None:
        for record in self.outgoing.toArrow().to_pylist():
            self.append(**record)

    def append(self, **record) -> None:
        broker_metadata = {
            "partition": 1,
            "offset": len(self.records),
            "timestamp": START_TIME,
        }
        self.records.append(broker_metadata | record)

    def load(self):
        return make_df(self.spark, self.records, RECORD_SCHEMA)


@pytest.fixture
def connector(spark, monkeypatch) -> FakeKafkaConnector:
    fake_connector = FakeKafkaConnector(spark)

    def fake_format(reader_or_writer, source: str) -> FakeKafkaConnector:
        assert source == "kafka"
        fake_connector.outgoing = getattr(reader_or_writer, "_df", None)
        return fake_connector

    for io_class in (DataFrameReader, DataFrameWriter, DataStreamReader):
        monkeypatch.setattr(io_class, "format", fake_format)
    return fake_connector


def test_open_topic_parses_servers_topic_and_options_from_uri(
    spark, connector, tmp_path
):
    open_topic(
        spark, "kafka://one:9092,two:9092/raw_data?kafka.group.id=audit"
    ).read_stream(500)
    assert connector.settings.items() >= {
        ("kafka.bootstrap.servers", "one:9092,two:9092"),
        ("subscribe", "raw_data"),
        ("kafka.group.id", "audit"),
        ("startingOffsets", "earliest"),
        ("maxOffsetsPerTrigger", 500),
    }
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)


def test_duplicate_send_preserves_message_id_and_key(spark, connector):
    topic = KafkaTopic(spark, "broker:9092", "ml_results")
    for _ in range(2):
        send_messages(
            topic,
            "step",
            [make_message(2**40, b"{}", "é", partition=2), make_message(3, None, None)],
        )
    assert connector.settings.items() >= {
        ("topic", "ml_results"),
        ("kafka.acks", "all"),
    }
    delivered = topic.read().drop("sent_at", "headers").collect()
    assert delivered == [(0, 3, None, None), (2, 2**40, "é", b"{}")] * 2


def test_external_records_use_broker_partition_offset_and_timestamp(spark, connector):
    connector.append(key=b"producer_1", value=b"[]", headers=None)
    connector.append(
        value=b"[]", headers=[{"key": "hop", "value": v} for v in (b"a", b"b")]
    )
    first, second = (
        KafkaTopic(spark, "broker:9092", "raw_data").read().toArrow().to_pylist()
    )
    assert first == make_message(0, b"[]", "producer_1", partition=1) | {
        "headers": None
    }
    assert (second["msg_offset"], second["headers"]) == (1, [("hop", "a")])


def test_messages_are_sent_in_offset_order_per_key(spark, connector):
    topic = KafkaTopic(spark, "broker:9092", "raw_data")
    send_messages(topic, "step", [make_message(offset, b"[]") for offset in (2, 0, 1)])
    assert [row.msg_offset for row in topic.read().collect()] == [0, 1, 2]


def test_resuming_consumer_seeks_to_committed_broker_offsets(
    spark, connector, tmp_path, monkeypatch
):
    topic = KafkaTopic(spark, "broker:9092", "ml_results")
    body = {"y_pred": [1], "y_true": [1]}
    send_messages(
        topic,
        "step",
        [make_message(topic.FIRST_OFFSET + i, body, partition=2) for i in range(5)],
    )
    connector.load().write.parquet(str(tmp_path / "log"))

    def load_from_starting_offsets():
        start_offset = json.loads(connector.settings["startingOffsets"])["ml_results"][
            "1"
        ]
        records_df = spark.readStream.schema(RECORD_SCHEMA).parquet(
            str(tmp_path / "log")
        )
        return records_df.filter(f"`offset` >= {start_offset}")

    monkeypatch.setattr(connector, "load", load_from_starting_offsets)
    commit = dict(
        group_name="ml-results", topic="ml_results", partition_no=1, next_offset=3
    )
    commits_df = make_df(
        spark, [commit | {"committed_at": START_TIME}], TABLE_SCHEMAS["group_commits"]
    )
    consumer = ResumingMetricsConsumer(
        topic, commits_df, str(tmp_path / "state")
    ).drain()

    starting_offsets = json.loads(connector.settings["startingOffsets"])
    assert starting_offsets == {"ml_results": {"0": -2, "1": 3, "2": -2}}
    processed_offsets = sorted(
        row.msg_offset for row in consumer.metrics.read().collect()
    )
    assert processed_offsets == [topic.FIRST_OFFSET + 3, topic.FIRST_OFFSET + 4]
    assert consumer.positions.read().collect() == [(1, 5)]
