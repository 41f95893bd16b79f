"""Deduplicate, decode and explode messages into samples, in batch or streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveline.functions.payloads import WELL_FORMED, MessageFormat
from groveline.functions.values import array_of, finite_or_null_sql
from groveline.schema import MESSAGE_ID_COLUMNS


def deduplicate_messages(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate deliveries by message ID.

    Shuffling by message ID also rebalances hot keys and topics with few partitions.
    """
    return deliveries_df.dropDuplicates(list(MESSAGE_ID_COLUMNS))


def deduplicate_within_watermark(
    deliveries_df: DataFrame, watermark_delay: str
) -> DataFrame:
    """Deduplicate a stream by message ID, expiring each ID ``watermark_delay`` after its arrival.

    The watermark uses processing time rather than event time, so late messages are never dropped.
    """
    timestamped_df = deliveries_df.withColumn("_arrived_at", F.current_timestamp())
    watermarked_df = timestamped_df.withWatermark("_arrived_at", watermark_delay)
    return watermarked_df.dropDuplicatesWithinWatermark(list(MESSAGE_ID_COLUMNS)).drop(
        "_arrived_at"
    )


def decode(messages_df: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Add ``status`` and the format's two array columns, which are null for malformed payloads."""
    # Use a generator so the payload is parsed once. With a projection, predicate pushdown would
    # copy the parse expression into every downstream filter.
    return messages_df.select("*", F.inline(F.array(message_format.decode("payload"))))


def contents(deliveries_df: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Return the ID, key and both arrays of every delivery, without filtering or deduplication."""
    decoded_df = decode(deliveries_df, message_format)
    return decoded_df.select(
        *MESSAGE_ID_COLUMNS, "msg_key", message_format.items, "y_true"
    )


def well_formed(decoded_df: DataFrame) -> DataFrame:
    """Keep only well-formed messages and drop the ``status`` column."""
    return decoded_df.filter(F.col("status") == WELL_FORMED).drop("status")


def decode_valid_messages(
    deliveries_df: DataFrame, message_format: MessageFormat
) -> DataFrame:
    """Return deduplicated, well-formed messages with the payload replaced by its two arrays."""
    return well_formed(
        decode(deduplicate_messages(deliveries_df), message_format)
    ).drop("payload")


def samples(
    messages_df: DataFrame, message_format: MessageFormat, *keep_cols: str
) -> DataFrame:
    """Explode to one row per sample with ``keep_cols``, ``row_idx``, the format's item and ``y_true``.

    A message with null arrays produces one row of nulls, so it can still be counted.
    """
    items = F.posexplode_outer(message_format.items).alias(
        "row_idx", message_format.items
    )
    return messages_df.select(*keep_cols, items, "y_true").withColumn(
        "y_true", F.col("y_true")[F.col("row_idx")]
    )


def explode_vectors(
    deliveries_df: DataFrame, message_format: MessageFormat
) -> DataFrame:
    """Explode a topic of feature vectors to one row per sample, with null for missing values."""
    vector_col = message_format.items
    messages_df = decode_valid_messages(deliveries_df, message_format)
    samples_df = samples(messages_df, message_format, *MESSAGE_ID_COLUMNS, "msg_key")
    feature_indices = range(len(message_format.features))
    vector = array_of(finite_or_null_sql(f"{vector_col}[{i}]") for i in feature_indices)
    return samples_df.select(
        *MESSAGE_ID_COLUMNS, "row_idx", "msg_key", vector.alias(vector_col), "y_true"
    )
