"""Tests for output tables under reruns, replays and failures."""

import tempfile

import pytest

from groveline.sources import outputs
from groveline.sources.divided import PartitionedTable
from groveline.sources.outputs import (
    MAX_RETAINED_VERSIONS,
    AppendTable,
    SnapshotTable,
    VersionedFolder,
)
from groveline.sources.storage import Folder, new_scratch_path
from groveline.sources.topics import OffsetAllocator

SCHEMA = "key STRING, value INT"


def test_upsert_updates_existing_keys_and_ignores_replayed_steps(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    steps = [
        (0, [("a", 1), ("b", 1), (None, 1)]),
        (1, [(None, 2), ("b", None)]),
        (1, [("a", 9)]),
    ]
    for step, rows in steps:
        table.upsert(spark.createDataFrame(rows, SCHEMA), ["key"], step)
    assert sorted(table.read().collect(), key=str) == [("a", 1), ("b", None), (None, 2)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(spark.createDataFrame([("a", 1)], SCHEMA), step=0)
    failing_df = spark.range(8).selectExpr(
        "'b' key", "if(id < 7, 1, raise_error('no disk')) value"
    )
    with pytest.raises(Exception, match="no disk"):
        table.append(failing_df, step=1)
    assert table.read().collect() == [("a", 1, 0)]


@pytest.mark.parametrize("can_remove", [True, False])
def test_long_running_writer_compacts_its_own_step_folders(
    spark, tmp_path, monkeypatch, can_remove
):
    monkeypatch.setattr(outputs, "FOLDER_SIZES", (1, 2, 4))
    if not can_remove:
        monkeypatch.setattr(Folder, "release", lambda folder, names: None)
    earlier_run, table = (AppendTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    for writer, step in [
        (earlier_run, 0),
        *((table, step) for step in (1, 2, 3, 4, 5, 6, 7, 2)),
    ]:
        writer.append(
            spark.range(0, 1, 1, 1).selectExpr("'a' key", f"{step} value"), step
        )
    assert sorted(row.value for row in earlier_run.read().collect()) == list(range(8))
    assert len(list(tmp_path.glob("step=*"))) == (4 if can_remove else 8)


def test_compaction_preserves_steps_from_other_writers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "FOLDER_SIZES", (1, 2))
    writers = [AppendTable(spark, str(tmp_path), SCHEMA) for _ in range(2)]
    for step in range(3):
        writers[step % 2].append(
            spark.range(1).selectExpr("'a' key", f"{step} value"), step
        )
    assert sorted(row.value for row in writers[0].read().collect()) == [0, 1, 2]


def test_upsert_rewrites_only_affected_partition(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id BIGINT, value INT", "id % 4")
    table.add(spark.range(40).selectExpr("id", "0 AS value"), replacing=["id"])
    old_files = set(table.read().inputFiles())
    table.add(spark.range(6, 7).selectExpr("id", "1 AS value"), replacing=["id"])
    assert {
        file.split("/")[-2] for file in old_files ^ set(table.read().inputFiles())
    } == {"part=2"}
    assert sorted(table.read().collect()) == [(i, int(i == 6)) for i in range(40)]


def test_compaction_preserves_rows_even_if_interrupted(spark, tmp_path, monkeypatch):
    first_run, second_run = (
        PartitionedTable(spark, tmp_path, "id BIGINT", "id % 2") for _ in range(2)
    )
    for table, step in [(first_run, 0), (second_run, 1), (second_run, 1)]:
        table.add(spark.range(4), step)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "write_text", None)
        second_run.compact()
    assert second_run.read().count() == 8

    pre_compaction_df = second_run.read()
    assert (second_run.compact(), second_run.compact()) == (["0", "1"], [])
    assert pre_compaction_df.count() == 8
    assert len(second_run.release()) == 1 == len(list(tmp_path.glob("loads/added-*")))
    reopened = PartitionedTable(spark, tmp_path)
    assert sorted(row.id for row in reopened.read().collect()) == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert len(reopened.read().inputFiles()) == 2


def test_retention_removes_only_versions_from_current_run(spark, tmp_path):
    def write_versions(versioned_folder: VersionedFolder, count: int) -> None:
        for _ in range(count):
            with versioned_folder.replacing() as path:
                Folder(spark, path).write_text("content", "")

    write_versions(VersionedFolder(spark, str(tmp_path)), 2)
    write_versions(VersionedFolder(spark, str(tmp_path)), MAX_RETAINED_VERSIONS + 3)
    retained_versions = sorted(int(entry.name[1:]) for entry in tmp_path.glob("v*"))
    assert retained_versions == [0, 1, *range(5, 5 + MAX_RETAINED_VERSIONS)]


def test_concurrent_create_rejects_second_commit(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), folder.creating("entry") as slow_writer_path:
        Folder(spark, slow_writer_path).write_text("writer", "slow")
        with folder.creating("entry") as fast_writer_path:
            Folder(spark, fast_writer_path).write_text("writer", "fast")
    assert folder.read_text("entry/writer") == "fast"


def test_offset_reservations_are_disjoint_and_idempotent(spark, tmp_path):
    requests = [("a", 5), ("b", 2), ("a", 5), ("c", 1)]
    start_offsets = [
        OffsetAllocator(spark, str(tmp_path)).reserve(*request) for request in requests
    ]
    assert start_offsets == [0, 5, 0, 7]


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    assert new_scratch_path(spark, "test").startswith(root)
