"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest. New data is aggregated to one row per
digest, checked against the index with a sort-merge anti-join, and appended. Only the new digests
are shuffled; the index is never shuffled, regardless of its size. Everything runs in Spark SQL.
"""

import hashlib
from contextlib import closing
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groveline.functions.values import literal
from groveline.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    select_rows_by_key,
    text_digest,
)
from groveline.llm.staging import materialise
from groveline.session import get_shuffle_parallelism
from groveline.sources.storage import Folder, new_scratch_path

_BUCKET_COUNT_FILE = "_bucket_count"


class DigestIndex:
    """Persistent mapping from each text's ``digest`` to the ``keep_id`` of its retained document.

    Opens the existing index at ``path``, or creates an empty one. ``n_buckets`` applies only to a
    new index and should be chosen for its expected final size. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        folder = Folder(spark, path)
        if not folder.has(_BUCKET_COUNT_FILE):
            folder.write_text(
                _BUCKET_COUNT_FILE, str(n_buckets or get_shuffle_parallelism(spark))
            )
        self.spark = spark
        self.n_buckets = int(folder.read_text(_BUCKET_COUNT_FILE))
        self._table = (
            f"digest_index_{hashlib.sha256(folder.uri.encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS "
            f"LOCATION {literal(folder.uri)}"
        )
        spark.catalog.refreshTable(self._table)

    def entries(self) -> DataFrame:
        """Return the current index entries with a sort-merge join hint."""
        return self.spark.table(self._table).hint("merge")

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return the entries whose digest is not in the index."""
        return entries.join(self.entries(), "digest", "left_anti")

    def add(self, entries: DataFrame) -> None:
        """Append entries not yet indexed. Digests must be distinct. Safe to retry on failure."""
        bucketed_entries = self.unseen(entries).repartition(self.n_buckets, "digest")
        bucketed_entries.select("digest", "keep_id").write.insertInto(self._table)

    def compacted(self, path: str, n_buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new path with one file per bucket, optionally rebucketing it."""
        new_index = DigestIndex(self.spark, path, n_buckets or self.n_buckets)
        new_index.add(self.entries())
        return new_index

    def close(self) -> None:
        """Drop the table from the session catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table}")


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, n_loads: int = 1
) -> DataFrame:
    """Add the documents to ``index`` (or a new index) and flag which rows to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with this text), ``kept`` and
    ``digest``. Texts are compared after collapsing runs of whitespace. Documents already in the
    index take precedence; among new duplicates, the smallest id is kept. Rerunning on the same
    data is therefore idempotent. A backfill can be split into ``n_loads`` batches of ascending id
    ranges, each checked against the earlier batches, with the same result as a single load.

    Null and empty texts are equal, and texts are hashed without truncation. Null ids have the
    lowest priority, and exactly one row is kept in a tie. Empty input produces empty output. Other
    columns are ignored.
    """
    return _flag_duplicates(docs, index, n_loads).drop(*KEY_COLUMNS)


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, n_loads: int = 1
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` flags as kept, with all their columns."""
    return select_rows_by_key(
        docs, _flag_duplicates(docs, index, n_loads).filter("kept")
    )


def _flag_duplicates(
    docs: DataFrame, index: DigestIndex | None, n_loads: int
) -> DataFrame:
    if index is None:
        spark = docs.sparkSession
        with closing(
            DigestIndex(spark, new_scratch_path(spark, "digest-index"))
        ) as new_index:
            return _flag_duplicates(docs, new_index, n_loads)
    row_id = F.monotonically_increasing_id().alias("serial")
    rows = materialise(
        docs.select("doc_id", *key_columns(), text_digest().alias("digest"), row_id)
    )
    for batch in _loads(rows, n_loads):
        index.add(
            materialise(batch.groupBy("digest").agg(F.min("doc_id").alias("keep_id")))
        )

    digest_stats = rows.groupBy("digest").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(*KEY_COLUMNS, "serial")).serial.alias("first"),
    )
    groups = materialise(materialise(digest_stats).join(index.entries(), "digest"))
    is_kept = F.expr("doc_id <=> keep_id AND serial <=> first").alias("kept")
    return rows.join(groups, "digest").select(
        *KEY_COLUMNS, "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def _loads(rows: DataFrame, n_loads: int) -> list[DataFrame]:
    """Split the rows into similarly sized batches by ascending id range."""
    quantiles = [i / n_loads for i in range(1, n_loads)]
    bounds = (
        rows.agg(F.percentile_approx("id", quantiles)).first()[0] if quantiles else None
    )
    if not bounds:
        return [rows]
    inner_ranges = [f"id > {low} AND id <= {high}" for low, high in pairwise(bounds)]
    return [
        rows.filter(cond)
        for cond in (f"id <= {bounds[0]}", *inner_ranges, f"id > {bounds[-1]}")
    ]
