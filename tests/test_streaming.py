"""Tests for streaming consumers under restarts, replays, late messages and failures."""

import json
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from groveline.operators.messages import contents
from groveline.operators.scaling import Scaler
from groveline.plans.sql import load_statement
from groveline.sources.outputs import SnapshotTable
from groveline.sources.tables import read_table, build_default_class_table, table_path
from groveline.sources.topics import FolderTopic
from groveline.streaming.archive import TopicArchive
from groveline.streaming.dashboard import Dashboard
from groveline.streaming.history import PredictionHistory
from groveline.streaming.producer_series import RANGE_BITS, ProducerSeries
from groveline.streaming.takeover import ResumingMetricsConsumer
from tests.support import (
    assert_matches_sql,
    send_messages,
    make_message,
    run_sql,
    read_stored_rows,
)


class TopicReplay:
    """Replays a recorded topic as two overlapping batches of unordered messages."""

    def __init__(self, spark, data_dir: str, tmp_path, monkeypatch):
        self.spark = spark
        self.data_dir = data_dir
        self.monkeypatch = monkeypatch
        self.topic = FolderTopic(spark, str(tmp_path / "topic"))
        self.folder = str(tmp_path / "consumer")

    def table(self, name: str):
        return read_table(self.spark, self.data_dir, name)

    def parts(self, table_name: str) -> tuple[list[dict], list[dict]]:
        deliveries = read_stored_rows(self.data_dir, table_name)
        midpoint = len(deliveries) // 2
        return deliveries[: midpoint + 5], deliveries[midpoint:]

    def survive(self, make_consumer, table_name: str = "result_messages"):
        """Consume both batches with an injected failure and return the recovered consumer.

        The second micro-batch fails once, just after its first snapshot table write.
        """
        early_batch, late_batch = self.parts(table_name)
        send_messages(self.topic, "early", early_batch)
        make_consumer().drain()
        send_messages(self.topic, "late", late_batch)
        original_replace = SnapshotTable.replace

        def replace_and_fail(*args, **kwargs):
            original_replace(*args, **kwargs)
            raise OSError("power cut")

        failing_consumer = make_consumer()
        with self.monkeypatch.context() as patch:
            patch.setattr(SnapshotTable, "replace", replace_and_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                failing_consumer.drain()
        return make_consumer().drain().drain()

    def expect(self, actual_df, statement_name: str) -> None:
        assert_matches_sql(actual_df, load_statement(statement_name), self.data_dir)

    def outcomes(self, topic: str) -> dict[str, int]:
        rows = run_sql(load_statement("outcome_counts"), self.data_dir).to_pylist()
        return {
            row["status"]: row["n_messages"] for row in rows if row["topic"] == topic
        }


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path, monkeypatch) -> TopicReplay:
    return TopicReplay(spark, awkward_dir, tmp_path, monkeypatch)


@pytest.fixture(scope="module")
def scaler(spark) -> Scaler:
    return Scaler.fit(spark.range(2).selectExpr("id * 4 AS height"), ["height"])


def test_dashboard_recovers_from_failure(arrivals):
    classes_df = arrivals.table("cover_classes")
    dashboard = arrivals.survive(
        lambda: Dashboard(arrivals.topic, classes_df, arrivals.folder)
    )
    arrivals.expect(dashboard.chart_points(), "chart_points")
    arrivals.expect(dashboard.confusion.read(), "named_confusion_cells")
    arrivals.expect(dashboard.histogram.read(), "true_label_histogram")
    assert dict(dashboard.outcomes().collect()) == arrivals.outcomes("ml_results")


def test_late_messages_are_merged_into_series_in_order(arrivals):
    series = arrivals.survive(lambda: ProducerSeries(arrivals.topic, arrivals.folder))
    arrivals.expect(series.current(), "cumulative_totals_per_producer")


def test_in_order_messages_do_not_rewrite_points(arrivals):
    for offset, y_pred in enumerate(([1, 2], [1, 1])):
        body = {"y_pred": y_pred, "y_true": [1, 1]}
        send_messages(
            arrivals.topic, str(offset), [make_message(offset, body, key=None)]
        )
        series = ProducerSeries(arrivals.topic, arrivals.folder).drain()
    assert series.points.read().count() == 2
    assert [row[3:] for row in sorted(series.current().collect())] == [
        (0, 2, 0.5),
        (1, 4, 0.75),
    ]


def test_late_message_reads_only_affected_partition(arrivals):
    body = {"y_pred": [1], "y_true": [1]}
    range_size = 1 << RANGE_BITS
    offsets_and_keys = [
        (0, "a"),
        (1, "c"),
        (range_size + 5, "a"),
        (range_size + 6, "c"),
    ]
    send_messages(
        arrivals.topic,
        "early",
        [make_message(offset, body, key) for offset, key in offsets_and_keys],
    )
    series = ProducerSeries(arrivals.topic, arrivals.folder).drain()
    files = dict(
        series.points.read().select("msg_offset", "_metadata.file_path").collect()
    )
    assert len(set(files.values())) == 4
    unaffected_files = [
        Path(files[offset].removeprefix("file:")) for offset in (0, 1, range_size + 6)
    ]
    original_contents = {file: file.read_bytes() for file in unaffected_files}
    for file in unaffected_files:
        file.write_bytes(b"made unreadable for the test")

    send_messages(arrivals.topic, "late", [make_message(range_size + 2, body, "a")])
    series.drain()
    for file, content in original_contents.items():
        file.write_bytes(content)
    seq_by_offset = dict(series.current().select("msg_offset", "key_seq").collect())
    assert seq_by_offset == {
        0: 0,
        range_size + 2: 1,
        range_size + 5: 2,
        1: 0,
        range_size + 6: 1,
    }


def test_history_compacts_by_day_and_deduplicates_messages(arrivals):
    body = {"y_pred": [1, 2], "y_true": [1, 9]}
    next_day = 24 * 60
    history = PredictionHistory(arrivals.topic, arrivals.folder)
    send_messages(
        arrivals.topic,
        "early",
        [make_message(0, body), make_message(1, body, minute=next_day)],
    )
    assert history.drain().table.compact() == ["2025-03-09", "2025-03-10"]
    send_messages(
        arrivals.topic,
        "late",
        [make_message(1, body, minute=next_day), make_message(2, body)],
    )
    assert [row.n_files for row in sorted(history.drain().current().collect())] == [
        2,
        1,
    ]
    assert history.table.compact() == ["2025-03-09"]
    assert [row[1:5] for row in sorted(history.current().collect())] == [
        (2, 4, 2, 1),
        (1, 2, 1, 1),
    ]


def test_read_stream_rejects_unenforceable_message_limit(spark, arrivals):
    recorded_topic = FolderTopic(spark, table_path(arrivals.data_dir, "raw_messages"))
    assert recorded_topic.read_stream(60).isStreaming
    for topic in (recorded_topic, arrivals.topic):
        with pytest.raises(ValueError, match="59 messages per step cannot be kept"):
            topic.read_stream(59)


def test_resuming_consumer_recovers_from_failure_and_reaches_end_offsets(arrivals):
    commits_df = arrivals.table("group_commits")
    consumer = arrivals.survive(
        lambda: ResumingMetricsConsumer(arrivals.topic, commits_df, arrivals.folder)
    )
    arrivals.expect(consumer.metrics.read().drop("step"), "scores_after_commits")
    end_offsets_sql = "SELECT partition_no, max(msg_offset) + 1 next_offset FROM result_messages GROUP BY 1"
    assert_matches_sql(consumer.positions.read(), end_offsets_sql, arrivals.data_dir)


def test_archive_deduplicates_messages_and_can_be_replayed(spark, arrivals):
    for name, batch in zip(("early", "late"), arrivals.parts("raw_messages")):
        send_messages(arrivals.topic, name, batch)
        archive = TopicArchive(arrivals.topic, arrivals.folder).drain()
    archive_copy = TopicArchive(
        FolderTopic(spark, archive.table.path), f"{arrivals.folder}-copy"
    ).drain()
    for stored_df in (archive.read(), archive_copy.read()):
        messages_df = stored_df.drop("headers", "sent_on")
        assert_matches_sql(
            messages_df, "SELECT DISTINCT * FROM raw_messages", arrivals.data_dir
        )


def test_micro_batch_respects_message_limit(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), messages_per_file=2)
    send_messages(
        topic,
        "all",
        [make_message(offset, {"y_pred": [1], "y_true": [1]}) for offset in range(6)],
    )
    dashboard = Dashboard(
        topic, build_default_class_table(spark), str(tmp_path / "state")
    ).drain(5)
    assert sorted(dashboard.series.read().groupBy("step").count().collect()) == [
        (0, 4),
        (1, 2),
    ]
    assert dashboard.histogram.read(0).collect() == [(1, "Spruce/Fir", 4)]
