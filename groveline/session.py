"""Spark session configuration and concurrent execution of independent Spark actions."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Whole-stage codegen for wide rows exceeds the JVM's 8000-byte method limit for JIT compilation.
CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SQL_DEFAULTS = {
    **CODEGEN_METHOD_LIMIT_CONF,
    # JSON payloads compress 20x, so even a small compressed input is enough work for one task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A payload can be 0.5 MB, and the reader holds each batch of payloads in a single array.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Streaming state holds the ID of every message seen, so keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Tuned for short runs in local mode.
LOCAL_DEFAULTS = {
    # Whole-stage codegen emits one large method for 54 features, which runs several times slower
    # for the tens of seconds that JIT compilation takes. Small methods compile almost immediately.
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.codegen.hugeMethodLimit": "2500",
    # Hadoop's local file system has its own checksums, and spawns fewer subprocesses this way.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# Settings that must be applied before the session starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share generated classes across micro-batches and streams to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Unix domain sockets avoid a TCP delayed ACK of about 40 ms per Python task. Local mode only:
# socket paths must be short, and temporary directory paths on clusters are often too long.
LOCAL_LINUX_STARTUP_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("groveline")
    if master:
        builder = builder.master(master)
        if _is_local_master(master) and sys.platform == "linux":
            builder = builder.config(map=LOCAL_LINUX_STARTUP_DEFAULTS)
    spark = builder.config(map=STARTUP_DEFAULTS | (settings or {})).getOrCreate()
    _set_if_unset(spark, get_sql_defaults(spark))
    return spark


def get_sql_defaults(spark: SparkSession) -> dict[str, str]:
    """Return this library's default SQL settings for the given session."""
    if not is_local(spark):
        return SQL_DEFAULTS
    cores = spark.sparkContext.defaultParallelism
    return SQL_DEFAULTS | LOCAL_DEFAULTS | {"spark.sql.shuffle.partitions": str(cores)}


@contextmanager
def defaulting(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, unsetting them again on exit."""
    applied_keys = _set_if_unset(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_if_unset(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return _is_local_master(spark.sparkContext.master)


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent actions concurrently and return their results, propagating any failure.

    ``at_once`` limits concurrency; by default, all actions run at the same time.
    """
    with ThreadPoolExecutor(max_workers=at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
