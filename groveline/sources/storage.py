"""Utilities for Hadoop-compatible file systems and the cluster's shared scratch folder."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from groveline.session import is_local

_LOCAL_ROOT_SETTING = "spark.groveline.localScratchDir"


class Folder:
    """A folder on Hadoop-compatible storage. Requires atomic renames, as checkpoints do."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())
        self._created: list[str] = []

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI."""
        return self._fs.makeQualified(self._at()).toString()

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named entry exists in this folder."""
        return self._fs.exists(self._at(name))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries matching the glob prefix."""
        statuses = self._fs.globStatus(self._at(f"{prefix}*")) or []
        return sorted(status.getPath().getName() for status in statuses)

    def sizes(self, prefix: str) -> list[int]:
        """Return the size in bytes of each file matching the glob prefix."""
        return [
            status.getLen()
            for status in self._fs.globStatus(self._at(f"{prefix}*")) or []
        ]

    def create(self) -> None:
        """Create the folder if its path does not exist."""
        if not self._fs.exists(self._at()):
            self._fs.mkdirs(self._at())

    def watch(
        self,
        file_format: str,
        schema: str,
        max_files: int | None = None,
        max_bytes: int | None = None,
    ) -> DataFrame:
        """Stream existing and new files recursively. The path may also be a single file.

        Each micro-batch reads whole files, up to ``max_files`` if set, otherwise ``max_bytes``.
        """
        self.create()
        reader = self.spark.readStream.format(file_format).schema(schema)
        # The default maxFileAge would skip files more than a week older than the newest file.
        reader.options(recursiveFileLookup=True, maxFileAge="36500d")
        if max_files:
            reader.option("maxFilesPerTrigger", max_files)
        elif max_bytes:
            reader.option("maxBytesPerTrigger", max_bytes)
        # The streaming file source accepts a single file only as a glob pattern.
        parent, separator, name = self.path.rpartition("/")
        is_file = self._fs.getFileStatus(self._at()).isFile()
        return reader.load(f"{parent}{separator}{{{name}}}" if is_file else self.path)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def creating(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and atomically rename it to ``name`` on success.

        If two writers race for the same name, the second gets ``FileExistsError``.
        """
        staging_name = f"_pending-{uuid.uuid4().hex}"
        yield self.child(staging_name)
        if self.has(name):
            raise FileExistsError(self.child(name))
        if not self._fs.rename(self._at(staging_name), self._at(name)):
            raise OSError(f"cannot rename {self.child(staging_name)} to {name}")
        # If another writer created the target first, the rename moved the staging path inside it.
        if self.has(f"{name}/{staging_name}"):
            raise FileExistsError(self.child(name))
        self._created.append(name)

    def prune(self, keep_last: int) -> None:
        """Delete the entries created by this instance, except the most recent ``keep_last``."""
        self.release(self._created[: max(len(self._created) - keep_last, 0)])

    def release(self, names: Iterable[str]) -> None:
        """Delete the named entries, skipping any that this instance did not create."""
        for name in set(names).intersection(self._created):
            self._fs.delete(self._at(name), True)
            self._created.remove(name)

    def _at(self, name: str | None = None):
        return self._hadoop_path(self.child(name) if name else self.path)


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Count the row groups in the Parquet file at ``uri`` (e.g. from ``DataFrame.inputFiles``)."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(uri)
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return reader.readFooter(spark._jsc.hadoopConfiguration(), path).getBlocks().size()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``.

    Where that is unset, only a session on a single machine gets a temporary folder instead.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get(_LOCAL_ROOT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    root = tempfile.mkdtemp(prefix="groveline-")
    spark.conf.set(_LOCAL_ROOT_SETTING, root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back to truncate its lineage.

    Unlike ``checkpoint_rows``, this gives scans column pruning and size statistics. The files are
    deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    folder = Folder(spark, path)
    folder._fs.deleteOnExit(folder._at())
    return spark.read.schema(df.schema).parquet(path)
