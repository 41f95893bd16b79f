"""Shared definitions of tokenisation, text equality and document keys for all operators.

Null text is treated as empty. A word is a run of characters other than ASCII whitespace. Ids may
be duplicated or null: a document's key is its id plus a hash of its text, and null ids sort last.
Input rows are packed into a single struct so that the caller's column names cannot collide with
an operator's internal columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groveline.llm.staging import materialise
from groveline.operators.distribution import repartition_if_needed
from groveline.sources.tables import table_path

KEY_COLUMNS = ["id", "variant"]
# This many keys, with a few numeric columns each, produce a hash table of about 50 MB.
MAX_HASHED_KEYS_PER_TASK = 1 << 19
_MAX_ID = (1 << 63) - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if it is one small file."""
    return repartition_if_needed(spark.read.parquet(table_path(data_dir, "documents")))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def sort_id() -> Column:
    """Return ``doc_id`` as a long, with nulls replaced by the maximum value so they sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space."""
    # Skip single spaces, which need no replacement, to avoid one regex match per word.
    return F.regexp_replace(text, r"\s{2,}|[\t-\r]", " ")


def words(text: Column) -> Column:
    """Split text on whitespace into an array of words."""
    return F.array_remove(F.split(normalise_whitespace(text), " "), "")


def text_digest() -> Column:
    """Return the binary SHA-256 of whitespace-normalised text, used to detect exact duplicates."""
    return F.unhex(F.sha2(normalise_whitespace(text_or_empty()), 256))


def key_columns(*extra_cols: str) -> list[Column]:
    """Build the ``KEY_COLUMNS`` expressions, including any ``extra_cols`` in the hash."""
    return [
        sort_id().alias("id"),
        F.xxhash64(text_or_empty(), *extra_cols).alias("variant"),
    ]


def to_keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each row's key, with all its original columns packed into the ``row`` struct."""
    return docs.select(*key_columns(*extra_cols), F.struct("*").alias("row"))


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Return each row's key, with its UTF-8 encoded text as ``content``."""
    return docs.select(*key_columns(), text_or_empty().cast("binary").alias("content"))


def deduplicate_by_key(texts: DataFrame) -> DataFrame:
    """Deduplicate rows by key. This sorts all texts, so skip it if the ids are already unique."""
    ids_are_unique = texts.groupBy("id").count().filter("count > 1").isEmpty()
    return texts if ids_are_unique else texts.dropDuplicates(KEY_COLUMNS)


def fetch_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate ``texts`` by key, then join them to ``keys`` using ``join_texts``."""
    return join_texts(deduplicate_by_key(texts), keys)


def join_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Join ``texts`` to ``keys`` on the document key, without deduplicating.

    ``keys`` should hold distinct keys and at most a few numeric columns. A shuffle hash join
    avoids sorting the texts, unless there are too many keys per task to fit in a hash table.
    """
    keys = materialise(keys)
    n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if keys.count() <= n_partitions * MAX_HASHED_KEYS_PER_TASK:
        keys = keys.hint("shuffle_hash")
    return texts.join(keys, KEY_COLUMNS)


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each key. ``keys`` must be distinct."""
    return fetch_texts(to_keyed_rows(docs), keys.select(*KEY_COLUMNS)).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
