"""A partitioned table with per-partition append, upsert and compaction."""

import json
import uuid
from collections import deque
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groveline.functions.values import quoted
from groveline.session import run_concurrently
from groveline.sources.outputs import MAX_RETAINED_VERSIONS, VersionedFolder
from groveline.sources.storage import Folder

# A compacted partition has one file, plus at most one more per MIN_FILE_BYTES of data.
MIN_FILE_BYTES = 64 << 20
_MANIFEST_FILE = "listing.json"
_MAX_CONCURRENT_MERGES = 64


@dataclass
class _Manifest:
    """Metadata for one table version, mapping each partition to the loads containing its files."""

    schema: dict
    divide_by: str
    parts: dict[str, list[str]] = field(default_factory=dict)
    last_step: int = -1


class PartitionedTable:
    """A Parquet table partitioned by the SQL expression ``partition_expr``.

    Each write adds a *load* (a folder with one subfolder per partition), then commits a manifest
    of the active loads. Readers use the manifest, so they see each row exactly once even if a
    write fails. An existing table can be opened by path alone and keeps its original schema and
    partitioning. If two writers run concurrently, the second to commit fails. Streaming writers
    pass their micro-batch ID as ``step`` to make writes idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_expr: str | None = None,
    ):
        self.spark = spark
        self._listings = VersionedFolder(spark, f"{path}/listings")
        self._loads = Folder(spark, f"{path}/loads")
        # Unreferenced loads per recent commit. Deletion is deferred to protect in-flight readers.
        self._retired: deque[list[str]] = deque()
        if schema is not None and self._listings.latest() is None:
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._commit(_Manifest(struct_type.jsonValue(), partition_expr), after=-1)

    def parts(self) -> list[str]:
        """Return the sorted names of the non-empty partitions."""
        return sorted(self._current()[1].parts)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        manifest = self._current()[1]
        return self._rows(
            manifest, manifest.parts if partitions is None else partitions
        )

    def has_step(self, step: int) -> bool:
        """Return whether the given micro-batch has been committed."""
        return step <= self._current()[1].last_step

    def add(
        self, df: DataFrame, step: int | None = None, replacing: Sequence[str] = ()
    ) -> None:
        """Append rows, or upsert them if ``replacing`` specifies key columns.

        The key must determine the row's partition. An upsert rewrites only the partitions that
        receive new rows.
        """
        version, manifest = self._current()
        if step is not None:
            if step <= manifest.last_step:
                return
            manifest.last_step = step
        new_loads = self._write(
            self._divided(df, manifest).hint("rebalance", "part"), "added"
        )
        if replacing and (
            affected_partitions := new_loads.keys() & manifest.parts.keys()
        ):
            updates_df = self._rows(
                _Manifest(manifest.schema, manifest.divide_by, new_loads),
                affected_partitions,
            )
            unchanged_df = self._rows(manifest, affected_partitions).join(
                updates_df, list(replacing), "left_anti"
            )
            rewritten_loads = self._write(
                self._divided(unchanged_df, manifest).hint("rebalance", "part"), "kept"
            )
            manifest.parts |= {
                partition: rewritten_loads.get(partition, [])
                for partition in affected_partitions
            }
        for partition, loads in new_loads.items():
            manifest.parts.setdefault(partition, []).extend(loads)
        self._commit(manifest, version)

    def compact(self, min_loads: int = 1) -> list[str]:
        """Compact partitions with new files since their last compaction and return their names.

        Partitions with fewer than ``min_loads`` loads are skipped.
        """
        version, manifest = self._current()
        eligible_partitions = pending = [
            partition
            for partition, loads in manifest.parts.items()
            if len(loads) >= min_loads and not loads[-1].startswith("merged")
        ]
        # Small files are mostly overhead, so the output may shrink enough to need another pass.
        while pending:
            manifest.parts |= self._merge(manifest, pending)
            pending = [
                partition
                for partition in pending
                if _needs_compaction(self._sizes(manifest, partition))
            ]
        if eligible_partitions:
            self._commit(manifest, version)
        return sorted(eligible_partitions)

    def release(self) -> list[str]:
        """Delete this run's unreferenced loads now; return the paths of those from other runs."""
        manifest = self._current()[1]
        self._loads.release(self._unused(manifest))
        return [self._loads.child(name) for name in self._unused(manifest)]

    def _current(self) -> tuple[int, _Manifest]:
        version = self._listings.latest()
        manifest_json = Folder(self.spark, self._listings.location(version)).read_text(
            _MANIFEST_FILE
        )
        return version, _Manifest(**json.loads(manifest_json))

    def _commit(self, manifest: _Manifest, after: int) -> None:
        with self._listings.replacing(after + 1) as path:
            Folder(self.spark, path).write_text(
                _MANIFEST_FILE, json.dumps(asdict(manifest))
            )
            if self._listings.latest() not in (None, after):
                raise FileExistsError(
                    f"{self._listings.folder.path} has changed meanwhile"
                )
        self._retired.append(self._unused(manifest))
        if len(self._retired) == MAX_RETAINED_VERSIONS:
            self._loads.release(self._retired.popleft())

    def _unused(self, manifest: _Manifest) -> list[str]:
        active_loads = {load for loads in manifest.parts.values() for load in loads}
        return [name for name in self._loads.names("[a-z]") if name not in active_loads]

    def _rows(self, manifest: _Manifest, partitions: Collection[str]) -> DataFrame:
        folders = [
            f"{load}/part={partition}"
            for partition in partitions
            for load in manifest.parts[partition]
        ]
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*map(self._loads.child, folders))

    def _sizes(self, manifest: _Manifest, partition: str) -> list[int]:
        folders = (f"{load}/part={partition}" for load in manifest.parts[partition])
        return [
            size for folder in folders for size in self._loads.sizes(f"{folder}/part-")
        ]

    def _merge(
        self, manifest: _Manifest, partitions: Collection[str]
    ) -> dict[str, list[str]]:
        """Rewrite the partitions into a new load, coalescing their files.

        A file can hold 100 million rows, too many to sort in the task that writes it. Each
        partition is written separately so that its rows need neither a shuffle nor a sort.
        """

        def compact_partition(partition: str, path: str) -> None:
            n_files = 1 + int(
                sum(self._sizes(manifest, partition)) / (1.5 * MIN_FILE_BYTES)
            )
            self._rows(manifest, [partition]).coalesce(n_files).write.parquet(
                f"{path}/part={partition}"
            )

        load = f"merged-{uuid.uuid4().hex}"
        max_workers = min(
            self.spark.sparkContext.defaultParallelism, _MAX_CONCURRENT_MERGES
        )
        with self._loads.creating(load) as path:
            run_concurrently(
                self.spark,
                *(
                    partial(compact_partition, partition, path)
                    for partition in partitions
                ),
                at_once=max_workers,
            )
        return {partition: [load] for partition in partitions}

    @staticmethod
    def _divided(df: DataFrame, manifest: _Manifest) -> DataFrame:
        typed_df = df.to(StructType.fromJson(manifest.schema).toNullable())
        return typed_df.selectExpr(
            f"string({manifest.divide_by}) AS part", *map(quoted, typed_df.columns)
        )

    def _write(self, df: DataFrame, prefix: str) -> dict[str, list[str]]:
        load = f"{prefix}-{uuid.uuid4().hex}"
        with self._loads.creating(load) as path:
            df.write.partitionBy("part").parquet(path)
        return {
            name.removeprefix("part="): [load]
            for name in self._loads.names(f"{load}/part=")
        }


def _needs_compaction(file_sizes: Sequence[int]) -> bool:
    return len(file_sizes) > 1 + sum(file_sizes) / MIN_FILE_BYTES


def compute_file_stats(df: DataFrame, group_expr: str) -> DataFrame:
    """Compute ``n_files`` and ``n_bytes`` per ``group_expr`` value for a file-backed DataFrame."""
    files_df = df.selectExpr(
        group_expr, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy(files_df.columns[0]).agg(
        F.count("*").alias("n_files"), F.sum("file_size").alias("n_bytes")
    )
