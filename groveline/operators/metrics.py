"""Classification metrics.

Samples are aggregated once into ``n_samples`` per (``y_true``, ``y_pred``) pair. Every report
derives from these pair counts, which are additive across partitions and micro-batches.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveline.functions.arrays import to_vectors
from groveline.functions.payloads import RESULT
from groveline.functions.values import array_of, is_known_class
from groveline.operators.messages import samples
from groveline.schema import CLASSES, LABEL

PAIR_SCHEMA = "y_true BIGINT, y_pred BIGINT, n_samples BIGINT"
SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def n_samples() -> Column:
    """Count the samples in a decoded result message."""
    return F.array_size("y_true").cast("bigint")


def n_correct() -> Column:
    """Count the correct predictions in a decoded result message."""
    correct_labels = F.filter("y_true", lambda label, i: label == F.col("y_pred")[i])
    return F.array_size(correct_labels).cast("bigint")


def confusion_counts() -> Column:
    """Compute a decoded result message's confusion matrix over known classes, in row-major order."""

    def count(y_true: pa.Array, y_pred: pa.Array) -> pa.Array:
        true_idx, pred_idx = (
            labels.flatten().to_numpy() - CLASSES[0] for labels in (y_true, y_pred)
        )
        is_known = (np.minimum(true_idx, pred_idx) >= 0) & (
            np.maximum(true_idx, pred_idx) < len(CLASSES)
        )
        message_idx = y_true.value_parent_indices().to_numpy()
        shape = (len(y_true), len(CLASSES), len(CLASSES))
        flat_idx = np.ravel_multi_index(
            (message_idx[is_known], true_idx[is_known], pred_idx[is_known]), shape
        )
        return to_vectors(
            np.bincount(flat_idx, minlength=math.prod(shape)).reshape(len(y_true), -1)
        )

    return F.arrow_udf(count, "array<bigint>").asNondeterministic()("y_true", "y_pred")


def score_messages(results_df: DataFrame) -> DataFrame:
    """Replace the label arrays with ``n_samples``, ``n_correct``, ``accuracy`` and ``f1_micro``.

    With one label per sample, every misclassification is one false positive and one false
    negative, so micro-averaged F1 equals accuracy.
    """
    counts_df = results_df.withColumns(
        {"n_samples": n_samples(), "n_correct": n_correct()}
    )
    correct_ratio = F.col("n_correct") / F.col("n_samples")
    return counts_df.withColumns(
        {"accuracy": correct_ratio, "f1_micro": correct_ratio}
    ).drop("y_true", "y_pred")


def count_pairs(predictions_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count (``y_true``, ``y_pred``) pairs in a DataFrame with one row per sample."""
    return predictions_df.groupBy(*group_cols, "y_true", "y_pred").agg(
        F.count("*").alias("n_samples")
    )


def count_message_pairs(
    results_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count (``y_true``, ``y_pred``) pairs in decoded result messages."""
    return count_pairs(samples(results_df, RESULT, *group_cols), group_cols)


def sum_pair_counts(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum partial pair counts into one row per group and label pair."""
    return pairs.groupBy(*group_cols, "y_true", "y_pred").agg(
        F.sum("n_samples").alias("n_samples")
    )


def with_class_name(
    df: DataFrame, classes: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add the class name of ``label_col`` as ``output_col``, or null for an unknown class.

    The broadcast lookup contains at most one row per known class.
    """
    names_df = classes.filter(is_known_class(LABEL)).selectExpr(
        f"{LABEL} {label_col}", f"class_name {output_col}"
    )
    return df.join(F.broadcast(names_df), label_col, "left").select(
        *df.columns, output_col
    )


def with_pair_names(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``true_name`` and ``pred_name``."""
    named_df = with_class_name(df, classes, "y_true", "true_name")
    return with_class_name(named_df, classes, "y_pred", "pred_name")


def histogram(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Count the samples per observed true label and add the class name."""
    counts_df = pairs.groupBy("y_true").agg(F.sum("n_samples").alias("n_samples"))
    named_df = with_class_name(counts_df, classes, "y_true", "class_name")
    return named_df.select("y_true", "class_name", "n_samples")


def build_zero_matrices(groups_df: DataFrame) -> DataFrame:
    """Expand each input row to one row per confusion matrix cell, with ``n_samples`` set to 0."""
    cells = array_of(
        f"struct({true_label}L AS y_true, {pred_label}L AS y_pred, 0L AS n_samples)"
        for true_label in CLASSES
        for pred_label in CLASSES
    )
    return groups_df.select("*", F.inline(cells))


def build_confusion_matrix(
    pairs: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build each group's confusion matrix over known classes, one row per cell, including zeros."""
    single_row_df = pairs.sparkSession.range(0, 1, numPartitions=1).select()
    groups_df = pairs.select(*group_cols).distinct() if group_cols else single_row_df
    zeros_df = build_zero_matrices(groups_df)
    known_df = pairs.filter(is_known_class("y_true") & is_known_class("y_pred")).select(
        *zeros_df.columns
    )
    return sum_pair_counts(known_df.union(zeros_df), group_cols)


def named_confusion(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Build the overall confusion matrix with the true and predicted class names."""
    matrix_df = with_pair_names(build_confusion_matrix(pairs), classes)
    return matrix_df.select("y_true", "y_pred", "true_name", "pred_name", "n_samples")


def pivot_confusion_matrix(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pivot the confusion matrix to a named row per true class and a column per predicted class."""
    pred_counts = [
        F.expr(f"sum(if(y_pred = {c}, n_samples, 0)) AS pred_{c}") for c in CLASSES
    ]
    matrix = build_confusion_matrix(pairs).groupBy("y_true")
    matrix = matrix.agg(*pred_counts, F.sum("n_samples").alias("n_samples"))
    named_df = with_class_name(matrix, classes, "y_true", "class_name")
    return named_df.select("y_true", "class_name", *matrix.columns[1:])


def accuracy(predictions_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and a formatted report line, per group and overall."""
    grouped = (
        predictions_df.rollup(*group_cols) if group_cols else predictions_df.groupBy()
    )
    counts_df = grouped.agg(
        F.expr("count(*) n_rows"), F.expr("count_if(y_true = y_pred) n_correct")
    )
    # Round half up with integer arithmetic, because floating-point error can hide exact ties.
    basis_points_sql = "((20000 * n_correct + n_rows) div (2 * n_rows))"
    report_line_sql = f"format_string('Accuracy: %d.%02d%%', {basis_points_sql} div 100, {basis_points_sql} % 100)"
    return counts_df.selectExpr(
        "*",
        "try_divide(n_correct, n_rows) AS accuracy",
        f"if(n_rows > 0, {report_line_sql}, NULL) AS report_line",
    )


def classification_report(pairs: DataFrame) -> DataFrame:
    """Report precision, recall, F1 and support per label, plus accuracy, macro and weighted averages."""
    support = F.sum("support")

    def build_row(name: Column, agg_fn: Callable[[str], Column]) -> Column:
        scores = (agg_fn(score_col).alias(score_col) for score_col in SCORE_COLUMNS)
        return F.struct(name.alias("row_name"), *scores, support.alias("support"))

    def weighted_mean(score_col: str) -> Column:
        return F.try_divide(F.sum(F.col(score_col) * F.col("support")), support)

    label_row = build_row(F.col("label").cast("string"), F.avg)
    summary_rows = F.array(
        build_row(F.lit("accuracy"), lambda _: F.try_divide(F.sum("hits"), support)),
        build_row(F.lit("macro avg"), F.avg),
        build_row(F.lit("weighted avg"), weighted_mean),
    )
    rows = F.when(F.grouping("label") == 1, summary_rows).otherwise(F.array(label_row))
    return (
        compute_label_metrics(pairs)
        .rollup("label")
        .agg(rows.alias("rows"))
        .select(F.inline("rows"))
    )


def compute_label_metrics(
    pairs: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``support``, ``predicted``, ``hits`` and ``SCORE_COLUMNS`` per true or predicted label.

    Each pair is exploded into one row for its true label and one for its predicted label.
    ``extra_aggs`` can use ``as_true`` to distinguish the two.
    """
    structs_sql = "struct(y_true AS label, true AS as_true), struct(y_pred AS label, false AS as_true)"
    return (
        pairs.selectExpr("*", f"inline(array({structs_sql}))")
        .groupBy(*group_cols, "label")
        .agg(
            F.expr("sum(if(as_true, n_samples, 0)) AS support"),
            F.expr("sum(if(as_true, 0, n_samples)) AS predicted"),
            F.expr("sum(if(as_true AND y_true = y_pred, n_samples, 0)) AS hits"),
            *extra_aggs,
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(hits, predicted), 0) AS precision_score",
            "coalesce(try_divide(hits, support), 0) AS recall_score",
            "2 * hits / (predicted + support) AS f1_score",
        )
    )


def compute_producer_metrics(results_df: DataFrame) -> DataFrame:
    """Compute accuracy, macro F1 and the most frequent misclassification per message key."""
    pairs = (
        samples(results_df, RESULT, "msg_key")
        .groupBy("msg_key", "y_true", "y_pred")
        .agg(
            F.count("*").alias("n_samples"),
            F.expr("count_if(row_idx = 0) AS n_messages"),
        )
    )
    error_sql = "struct(-n_samples AS rarity, y_true, y_pred)"
    label_metrics_df = compute_label_metrics(
        pairs,
        ["msg_key"],
        F.expr("sum(if(as_true, n_messages, 0)) AS n_messages"),
        F.expr(f"min({error_sql}) FILTER (WHERE y_true != y_pred) AS mistake"),
    )
    top_error = F.min("mistake")
    return label_metrics_df.groupBy("msg_key").agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("support").alias("n_samples"),
        (F.sum("hits") / F.sum("support")).alias("accuracy"),
        F.avg("f1_score").alias("f1_macro"),
        top_error["y_true"].alias("mistake_true"),
        top_error["y_pred"].alias("mistake_pred"),
        F.coalesce(-top_error["rarity"], F.lit(0)).alias("mistake_count"),
    )
