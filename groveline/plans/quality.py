"""Model quality and drift metrics computed from recorded topic messages."""

from pyspark.sql import DataFrame, SparkSession

from groveline.functions.payloads import RESULT
from groveline.models.evaluation import quality_by_tree_count
from groveline.operators import drift, metrics, series
from groveline.operators.messages import decode_valid_messages
from groveline.schema import MESSAGE_ID_COLUMNS
from groveline.sources.storage import checkpoint_rows
from groveline.sources.tables import read_table


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label precision, recall, F1 and support for all scored samples, with averages."""
    return metrics.classification_report(
        metrics.count_message_pairs(_read_valid_results(spark, data_dir))
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix by class name: true classes as rows, predicted as columns."""
    pair_counts_df = metrics.count_message_pairs(_read_valid_results(spark, data_dir))
    return metrics.pivot_confusion_matrix(
        pair_counts_df, read_table(spark, data_dir, "cover_classes")
    )


def producer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1 and the most frequent misclassification for each producer."""
    return metrics.compute_producer_metrics(_read_valid_results(spark, data_dir))


def message_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and micro F1 for each message, with a per-producer sequence number."""
    scores_df = series.with_key_sequence(
        checkpoint_rows(_load_message_scores(spark, data_dir).drop("sent_at"))
    )
    return scores_df.select(
        *MESSAGE_ID_COLUMNS,
        "msg_key",
        "key_seq",
        "n_samples",
        "n_correct",
        "accuracy",
        "f1_micro",
    )


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative sample count and accuracy after each message."""
    counts_df = _load_message_scores(spark, data_dir).select(
        *series.SEND_ORDER_COLUMNS, "n_samples", "n_correct"
    )
    return series.with_running_totals(checkpoint_rows(counts_df)).selectExpr(
        "seq",
        *MESSAGE_ID_COLUMNS,
        "n_samples",
        "num_processed",
        "num_correct",
        "num_correct / num_processed AS overall_accuracy",
        "num_correct / num_processed AS overall_f1_micro",
    )


def running_class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative histogram of true labels after each message."""
    return series.compute_running_histogram(_read_valid_results(spark, data_dir))


def running_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative confusion matrix after each message."""
    return series.compute_running_confusion(_read_valid_results(spark, data_dir))


def worst_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five messages with the lowest accuracy for each producer."""
    least_accurate_df = series.get_least_accurate_messages(
        _load_message_scores(spark, data_dir)
    )
    return least_accurate_df.select(
        "msg_key", "place", *MESSAGE_ID_COLUMNS, "sent_at", "n_samples", "accuracy"
    )


def message_accuracy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily lower, middle and upper quantiles of message accuracy."""
    return series.compute_daily_accuracy_quantiles(
        _load_message_scores(spark, data_dir)
    )


def class_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each producer's true and predicted class distributions with the training data."""
    return drift.compare_class_distributions(
        _read_valid_results(spark, data_dir), read_table(spark, data_dir, "cover_cells")
    )


def feature_shift_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift per producer. Without drift, standardised means are near 0."""
    return drift.compute_feature_drift(
        read_table(spark, data_dir, "processed_messages")
    )


def staged_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model's loss and accuracy on live samples after every 200 trees."""
    processed_df = read_table(spark, data_dir, "processed_messages")
    return quality_by_tree_count(
        processed_df, read_table(spark, data_dir, "model_trees")
    )


def _read_valid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_valid_messages(read_table(spark, data_dir, "result_messages"), RESULT)


def _load_message_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.compute_message_scores(read_table(spark, data_dir, "result_messages"))
