"""Outputs that support atomic overwrites and appends with concurrent readers.

Each write goes to a hidden staging folder that is then renamed into place. A failed run therefore
leaves the previous output intact, and a replayed micro-batch is skipped because its ID (``step``)
is already committed.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groveline.functions.values import quoted
from groveline.sources.storage import Folder

# A long-running job retains this many of its own versions for in-flight readers.
MAX_RETAINED_VERSIONS = 10
# AppendTable compaction tiers, in batches per folder. A row is written at most once per tier.
FOLDER_SIZES = (1, 64, 4096)


class VersionedFolder:
    """A folder of versions ``v0000000000``, ``v0000000001``, ... where the highest is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def latest(self) -> int | None:
        """Return the latest version number, or None if no version exists."""
        names = [name for name in self.folder.names("v") if name[1:].isdigit()]
        return int(names[-1][1:]) if names else None

    def location(self, version: int | None = None) -> str:
        """Return the path of a version, defaulting to the latest."""
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"nothing has been saved under {self.folder.path}")
        return self.folder.child(self._name(version))

    @contextmanager
    def replacing(self, version: int | None = None) -> Iterator[str]:
        """Yield a staging path and commit it as the new version on success."""
        if version is None:
            latest = self.latest()
            version = 0 if latest is None else latest + 1
        with self.folder.creating(self._name(version)) as path:
            yield path
        self.folder.prune(MAX_RETAINED_VERSIONS)

    @staticmethod
    def _name(version: int) -> str:
        return f"v{version:010d}"


class SnapshotTable(VersionedFolder):
    """A Parquet table written as full snapshots. Streams use the micro-batch ID as the version."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path)
        self.schema = schema

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. The result is empty before the first write."""
        version = self.latest() if version is None else version
        paths = [] if version is None else [self.location(version)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, df: DataFrame, step: int | None = None) -> None:
        """Overwrite the table with ``df``, unless ``step`` has already been committed."""
        if step is not None and self.has_step(step):
            return
        with self.replacing(step) as path:
            df.write.parquet(path)

    def has_step(self, step: int) -> bool:
        """Return whether a snapshot exists for the given micro-batch."""
        return self.folder.has(self._name(step))

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        step: int | None = None,
    ) -> None:
        """Union ``df`` with the same columns of the table, apply ``merge_fn`` and overwrite."""
        if self.latest() is not None:
            df = df.unionByName(self.read().select(*df.columns))
        self.replace(merge_fn(df), step)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], step: int | None = None
    ) -> None:
        """Insert rows with new keys and update existing ones. Key matching is null-safe."""
        if self.latest() is not None:
            value_columns = [name for name in df.columns if name not in keys]
            df = (
                df.withColumn("_is_new", F.lit(True))
                .unionByName(self.read().withColumn("_is_new", F.lit(False)))
                .groupBy(*keys)
                .agg(*(F.max_by(name, "_is_new").alias(name) for name in value_columns))
                .select(*df.columns)
            )
        self.replace(df, step)


class AppendTable:
    """A Parquet table partitioned by batch ID (``step``), with each batch appended atomically.

    To limit the partition count in long runs, an append periodically compacts this run's recent
    partitions into the new one and deletes them. An empty marker file in the compacted partition
    records the range of batches it covers.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        # This run's partitions eligible for compaction: (first step, last step, batch count).
        self._recent: list[tuple[int, int, int]] = []

    def read(self) -> DataFrame:
        """Read all rows, each with the ``step`` that appended or last compacted it."""
        self.folder.create()
        df = self.spark.read.schema(f"{self.schema}, step BIGINT").parquet(
            self.folder.path
        )
        if not (compacted_ranges := self._merges()):
            return df
        listed_steps = {
            int(file.split("/")[-2].removeprefix("step=")) for file in df.inputFiles()
        }
        compacted_ranges = [
            steps for steps in compacted_ranges if steps.stop in listed_steps
        ]
        stale_steps = [
            step
            for step in listed_steps
            if any(step in steps for steps in compacted_ranges)
        ]
        return df.filter(~F.col("step").isin(stale_steps))

    def append(self, df: DataFrame, step: int) -> None:
        """Append ``df``, unless ``step`` has already been committed."""
        if self.folder.has(f"step={step}") or any(
            step in steps for steps in self._merges()
        ):
            return
        df = df.select(*map(quoted, StructType.fromDDL(self.schema).names))
        # A compacted partition covers a contiguous range, so it must not span another run's steps.
        if self._recent and self._recent[-1][1] != step - 1:
            self._recent = []
        n_steps = 1 + sum(size for *_, size in self._recent)
        tier_size = max(size for size in FOLDER_SIZES if n_steps % size == 0)
        to_compact = [
            partition for partition in self._recent if partition[-1] < tier_size
        ]
        first_step = to_compact[0][0] if to_compact else step
        folder_names = [f"step={last_step}" for _, last_step, _ in to_compact]
        with self.folder.creating(f"step={step}") as path:
            if to_compact:
                source_paths = map(self.folder.child, folder_names)
                existing_df = self.spark.read.schema(self.schema).parquet(*source_paths)
                df.union(existing_df).hint("rebalance").write.parquet(path)
                Folder(self.spark, path).write_text(f"_steps-{first_step}-{step}", "")
            else:
                df.write.parquet(path)
        self.folder.release(folder_names)
        self._recent = [
            partition for partition in self._recent if partition not in to_compact
        ]
        if tier_size < FOLDER_SIZES[-1]:
            self._recent.append((first_step, step, tier_size))

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append a new batch containing only the rows whose keys are not already in the table."""
        steps = [int(name.removeprefix("step=")) for name in self.folder.names("step=")]
        if steps:
            df = df.join(self.read(), list(keys), "left_anti")
        self.append(df, max(steps, default=-1) + 1)

    def _merges(self) -> list[range]:
        """Return the range of earlier steps merged into each compacted partition."""
        markers = self.folder.names("step=*/_steps-")
        return [range(*map(int, marker.split("-")[1:])) for marker in markers]
