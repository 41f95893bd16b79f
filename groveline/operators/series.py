"""Per-message and cumulative metric series over result messages."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groveline.functions.payloads import RESULT
from groveline.operators.distribution import repartition_if_needed
from groveline.operators.messages import decode, deduplicate_messages, well_formed
from groveline.operators.metrics import confusion_counts, score_messages
from groveline.operators.ordering import (
    with_row_number,
    with_running_sums,
    with_running_vector_sums,
)
from groveline.schema import MESSAGE_ID_COLUMNS
from groveline.sources.storage import checkpoint_rows

SEND_ORDER_COLUMNS = ("sent_at", *MESSAGE_ID_COLUMNS)
DAILY_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of the daily quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_message_scores(deliveries: DataFrame) -> DataFrame:
    """Apply ``score_messages`` to every well-formed message in a result topic.

    Messages are deduplicated after scoring, so counts are shuffled instead of payloads.
    """
    return deduplicate_messages(
        score_messages(
            well_formed(decode(repartition_if_needed(deliveries), RESULT)).drop(
                "payload"
            )
        )
    )


def with_key_sequence(scores: DataFrame) -> DataFrame:
    """Add ``key_seq``, the message's sequence number within its key, in publish order."""
    return with_row_number(
        scores, "key_seq", order=MESSAGE_ID_COLUMNS, group=["msg_key"]
    )


def with_running_totals(scores: DataFrame) -> DataFrame:
    """Add ``seq`` and cumulative ``num_processed`` and ``num_correct`` in global send order."""
    increments = {
        "seq": F.lit(1),
        "num_processed": scores.n_samples,
        "num_correct": scores.n_correct,
    }
    summed_df = with_running_sums(
        scores.withColumns(increments), list(increments), SEND_ORDER_COLUMNS
    )
    return summed_df.withColumn("seq", F.col("seq") - 1)


def compute_running_confusion(results: DataFrame) -> DataFrame:
    """Return the cumulative confusion matrix after each message as row-major ``cell_counts``."""
    # Prepend a 1 so that the first element of the running sum is the message count.
    counts = F.array_prepend(confusion_counts(), 1).alias("counts")
    message_counts = checkpoint_rows(results.select(*SEND_ORDER_COLUMNS, counts))
    return with_running_vector_sums(
        message_counts, "counts", SEND_ORDER_COLUMNS
    ).selectExpr(
        "counts[0] - 1 AS seq",
        *MESSAGE_ID_COLUMNS,
        "slice(counts, 2, size(counts)) AS cell_counts",
    )


def compute_running_histogram(results: DataFrame) -> DataFrame:
    """Return the cumulative sample count per true label after each message.

    Each label appears from its first message onward. The n messages are split into blocks of
    about sqrt(n). Each later block is seeded with a row holding the label's preceding total, so
    no window partition covers more than one block of one label.
    """
    messages = checkpoint_rows(results.select(*SEND_ORDER_COLUMNS, "y_true"))
    last_seq = messages.count() - 1
    block_size = math.isqrt(last_seq + 1) + 1
    increments = checkpoint_rows(
        with_row_number(messages, "seq", SEND_ORDER_COLUMNS).selectExpr(
            "seq",
            f"seq div {block_size} AS block",
            "inline(transform(array_distinct(y_true), label -> struct("
            "label AS y_true, bigint(size(y_true) - size(array_remove(y_true, label))) AS added)))",
        )
    )

    label_window = Window.partitionBy("y_true").orderBy("block")
    seed_rows = (
        increments.groupBy("y_true", "block")
        .agg(F.sum("added").alias("added"))
        .select(
            "y_true",
            "block",
            F.sum("added").over(label_window).alias("added"),
            F.lead("block", 1, last_seq // block_size)
            .over(label_window)
            .alias("until"),
        )
        .filter("until > block")
        .selectExpr("y_true", "added", "explode(sequence(block + 1, until)) AS block")
        .withColumn("seq", F.col("block") * block_size)
    )

    # The default frame includes ties, so a seed row and an increment with the same seq are summed.
    block_window = Window.partitionBy("y_true", "block").orderBy("seq")
    block_end = F.least((F.col("block") + 1) * block_size - 1, F.lit(last_seq))
    return (
        increments.unionByName(seed_rows)
        .select(
            "seq",
            "y_true",
            F.sum("added").over(block_window).alias("n_samples"),
            F.coalesce(F.lead("seq").over(block_window) - 1, block_end).alias("until"),
        )
        .filter("until >= seq")
        .selectExpr("explode(sequence(seq, until)) AS seq", "y_true", "n_samples")
    )


def get_least_accurate_messages(scores: DataFrame, n_messages: int = 5) -> DataFrame:
    """Return the least accurate messages per key, with their rank in ``place``.

    On ties, messages with more samples rank first. Spark also applies the limit before the
    shuffle, so each task shuffles only a few rows even for a hot key.
    """
    rank_window = Window.partitionBy("msg_key").orderBy(
        "accuracy", F.desc("n_samples"), *MESSAGE_ID_COLUMNS
    )
    ranked_df = scores.withColumn("place", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("place") <= n_messages)


def compute_daily_accuracy_quantiles(scores: DataFrame) -> DataFrame:
    """Compute approximate ``DAILY_QUANTILES`` of message accuracy per send date."""
    quantiles = F.percentile_approx(
        "accuracy", list(DAILY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return scores.groupBy(F.col("sent_at").cast("date").alias("sent_on")).agg(
        F.count("*").alias("n_messages"),
        *(quantiles[i].alias(name) for i, name in enumerate(DAILY_QUANTILES)),
    )
