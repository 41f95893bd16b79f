"""Tests for published messages against reference batches built in Python."""

import json
from itertools import batched, groupby
from operator import itemgetter

import pytest
from groveline.plans import files, messaging
from groveline.plans.sql import load_statement
from groveline.schema import FEATURES, WIRE_LABEL
from groveline.sources import topics
from groveline.sources.tables import read_table
from groveline.sources.topics import FolderTopic
from groveline.streaming.file_publisher import CsvFolderPublisher
from tests.awkward_data import make_empty_tables, write_tables
from tests.support import (
    get_features_and_label,
    make_message,
    run_sql,
    read_stored_rows,
)

DATA_DIR_FIXTURES = ["small_dir", "awkward_dir", "empty_dir"]


def build_expected_batches(rows: list[tuple], batch_sizes: dict) -> list[tuple]:
    """Batch (key, position, values) rows by key, in position order.

    Return (key, batch number, size, first position, last position, records) for each batch.
    """
    batches = []
    for key, key_rows in groupby(sorted(rows, key=itemgetter(0, 1)), itemgetter(0)):
        for batch_no, batch in enumerate(batched(key_rows, batch_sizes.get(key, 32))):
            records = [
                dict(zip((*FEATURES, WIRE_LABEL), values)) for _, _, values in batch
            ]
            batches.append(
                (key, batch_no, len(batch), batch[0][1], batch[-1][1], records)
            )
    return batches


def read_heights(topic: FolderTopic) -> list[tuple]:
    """Return each message's key and height values, ordered by key and offset."""
    messages = topic.read().orderBy("msg_key", "msg_offset").collect()
    return [
        (row.msg_key, [r["height"] for r in json.loads(row.payload)])
        for row in messages
    ]


def write_heights(path, values) -> str:
    path.write_text(
        "".join([",height,Cover_Type\n", *(f"0,{value},1\n" for value in values)])
    )
    return str(path)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_feed_is_published_with_per_producer_batch_sizes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    batch_sizes = {
        f"producer_{row['producer_id']}": row["batch_size"]
        for row in read_stored_rows(data_dir, "producers")
        if (row["batch_size"] or 0) > 0
    }
    rows = [
        (f"producer_{row['producer_id']}", row["row_id"], get_features_and_label(row))
        for row in read_stored_rows(data_dir, "feed_rows")
    ]
    published = sorted(messaging.publish_job(spark, data_dir).collect())
    assert [
        (*row[:5], json.loads(row.payload)) for row in published
    ] == build_expected_batches(rows, batch_sizes)
    partition_by_key = {row.msg_key: row.partition_no for row in published}
    assert all(
        row.partition_no == partition_by_key[row.msg_key] in (0, 1, 2)
        for row in published
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_well_formed_lines_are_published_per_file(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [
        (row["file_name"], row["line_no"], (*row["features"], row["cover_type"]))
        for row in run_sql(load_statement("well_formed_csv_rows"), data_dir).to_pylist()
    ]
    published = sorted(files.csv_stream_publish(spark, data_dir).collect())
    assert [
        (*row[:5], json.loads(row.payload)) for row in published
    ] == build_expected_batches(rows, {})


def test_watched_files_are_published_once_across_restarts(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, values in {"b.csv": [0, "tall", *range(1, 33)], "a.csv": [7]}.items():
        write_heights(input_dir / name, values)
        publisher = CsvFolderPublisher(
            str(input_dir), topic, str(tmp_path / "state"), ["height"]
        )
        publisher.drain()
    assert read_heights(topic) == [
        ("a.csv", [7]),
        ("b.csv", list(range(32))),
        ("b.csv", [32]),
    ]
    quarantined = publisher.quarantine.read().collect()
    assert [row[:3] for row in quarantined] == [("b.csv", 3, "bad_number")]


@pytest.mark.parametrize("max_files", [None, 1], ids=["one step", "two steps"])
def test_watched_files_with_same_basename_are_published_separately(
    spark, tmp_path, max_files
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    input_dir = tmp_path / "in box"
    for day, values in {"mon": [1, 2], "tue +1%": [3]}.items():
        (input_dir / day).mkdir(parents=True)
        write_heights(input_dir / day / "feed.csv", values)
    CsvFolderPublisher(
        str(input_dir), topic, str(tmp_path / "state"), ["height"]
    ).drain(max_files)
    assert read_heights(topic) == [("mon/feed.csv", [1, 2]), ("tue +1%/feed.csv", [3])]


def write_feed(folder, ids_by_producer: dict[int, range | list]) -> str:
    rows = [
        {
            "row_id": row_id,
            "producer_id": producer_id,
            "elevation": row_id,
            "cover_type": 1,
        }
        for producer_id, ids in ids_by_producer.items()
        for row_id in ids
    ]
    producers = [{"producer_id": 0, "batch_size": 2}]
    return write_tables(
        make_empty_tables() | {"feed_rows": rows, "producers": producers}, folder
    )


def test_publish_temporarily_lowers_codegen_method_limit(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    key = "spark.sql.codegen.hugeMethodLimit"
    limits = []
    monkeypatch.setattr(
        FolderTopic, "send", lambda *_: limits.append(session.conf.get(key))
    )
    batches_df = session.sql(
        "SELECT 'a' msg_key, 0 batch_no, binary('[]') payload, map('', '') headers"
    )
    FolderTopic(session, str(tmp_path)).publish(batches_df, batches_df)
    assert limits == ["8000"]
    assert session.conf.get(key, None) is None
