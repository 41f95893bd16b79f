"""Queries that run each streaming consumer on a recorded topic until it has caught up."""

from pyspark.sql import DataFrame, SparkSession

from groveline.functions.payloads import PROCESSED, RESULT
from groveline.jobs import serving
from groveline.jobs.any_table import standardise_table
from groveline.operators.messages import contents, decode, samples
from groveline.operators.scaling import Scaler
from groveline.schema import MESSAGE_ID_COLUMNS, PROCESSED_TOPIC, RESULT_TOPIC
from groveline.sources.storage import new_scratch_path
from groveline.sources.tables import read_table, table_path
from groveline.sources.topics import FolderTopic
from groveline.streaming import monitors
from groveline.streaming.archive import TopicArchive
from groveline.streaming.producer_series import ProducerSeries
from groveline.streaming.stages import FusedScoring
from groveline.streaming.takeover import ResumingMetricsConsumer


def scale_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scaling stage and return every sample in the published messages."""
    work_dir = new_scratch_path(spark, "scaling")
    source = table_path(data_dir, "raw_messages")
    target = f"{work_dir}/{PROCESSED_TOPIC}"
    stage = serving.scaling_stage(
        spark, data_dir, source, target, f"{work_dir}/stage"
    ).drain()
    samples_df = samples(
        decode(stage.target.read(), PROCESSED),
        PROCESSED,
        *MESSAGE_ID_COLUMNS,
        "msg_key",
    )
    return samples_df.select(
        *MESSAGE_ID_COLUMNS, "row_idx", "msg_key", "normalized_features", "y_true"
    )


def any_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise ``lineitem``, a table with a different schema, using line number as the label."""
    path = table_path(data_dir, "lineitem")
    id_cols = ["l_orderkey", "l_partkey", "l_suppkey"]
    run = standardise_table(
        spark, path, "l_linenumber", id_cols, new_scratch_path(spark, "table")
    )
    return run.samples()


def score_stream_job(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run the scoring stage, by default with the deployed model, and return its output."""
    work_dir = new_scratch_path(spark, "scoring")
    model_path = model_path or table_path(data_dir, "model_trees")
    source = table_path(data_dir, "processed_messages")
    target = f"{work_dir}/{RESULT_TOPIC}"
    stage = serving.scoring_stage(
        spark, model_path, source, target, f"{work_dir}/stage"
    ).drain()
    return contents(stage.target.read(), RESULT)


def dashboard_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics stage and return all data points for the dashboard charts."""
    classes = read_table(spark, data_dir, "cover_classes")
    source = table_path(data_dir, "result_messages")
    work_dir = new_scratch_path(spark, "dashboard")
    return (
        serving.metrics_stage(spark, source, work_dir, classes).drain().chart_points()
    )


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed through the producers and all three stages and return per-batch metrics."""
    dashboard = serving.run_live_system(
        spark, data_dir, new_scratch_path(spark, "live")
    )
    return dashboard.series.read().selectExpr(
        "msg_key",
        "batch_no",
        "n_samples AS n_rows",
        "n_correct",
        "accuracy",
        "f1_micro",
    )


def stream_fused_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and score raw messages in one query and count samples per true/predicted label pair."""
    scaler, model = serving.deployed_model(spark, data_dir)
    source = _open_recorded_topic(spark, data_dir, "raw")
    return (
        FusedScoring(scaler, model, source, new_scratch_path(spark, "fused"))
        .drain()
        .pairs.read()
    )


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the metrics consumer group's committed offsets and return the new metrics."""
    commits = read_table(spark, data_dir, "group_commits")
    source = _open_recorded_topic(spark, data_dir, "result")
    consumer = ResumingMetricsConsumer(
        source, commits, new_scratch_path(spark, "takeover")
    )
    return consumer.drain().metrics.read().drop("step")


def stream_class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a streaming histogram of true labels, with class names."""
    classes = read_table(spark, data_dir, "cover_classes")
    source = _open_recorded_topic(spark, data_dir, "result")
    monitor = monitors.ClassHistogram(
        source, classes, new_scratch_path(spark, "histogram")
    )
    return monitor.drain().current()


def stream_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a streaming confusion matrix over all producers, with zero counts and class names."""
    classes = read_table(spark, data_dir, "cover_classes")
    source = _open_recorded_topic(spark, data_dir, "result")
    monitor = monitors.ConfusionMatrix(
        source, classes, new_scratch_path(spark, "matrix")
    )
    return monitor.drain().current()


def stream_confusion_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a streaming confusion matrix per producer, including zero counts."""
    source = _open_recorded_topic(spark, data_dir, "result")
    return (
        monitors.ConfusionByProducer(source, new_scratch_path(spark, "confusion"))
        .drain()
        .current()
    )


def stream_producer_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one status row per producer with its totals and its latest message's accuracy."""
    source = _open_recorded_topic(spark, data_dir, "result")
    return (
        monitors.ProducerStatus(source, new_scratch_path(spark, "status"))
        .drain()
        .current()
    )


def stream_hourly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming hourly accuracy by send time, including late messages."""
    source = _open_recorded_topic(spark, data_dir, "result")
    return (
        monitors.HourlyAccuracy(source, new_scratch_path(spark, "hourly"))
        .drain()
        .current()
    )


def stream_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running statistics of the raw features alongside their training means."""
    scaler = Scaler.fit(read_table(spark, data_dir, "cover_cells"))
    source = _open_recorded_topic(spark, data_dir, "raw")
    monitor = monitors.FeatureStatistics(
        source, scaler, new_scratch_path(spark, "features")
    )
    return monitor.drain().current()


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's series of cumulative sample counts and overall accuracy."""
    source = _open_recorded_topic(spark, data_dir, "result")
    return ProducerSeries(source, new_scratch_path(spark, "series")).drain().current()


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic to a date-partitioned table and return the stored messages."""
    archive = TopicArchive(
        _open_recorded_topic(spark, data_dir, "raw"), new_scratch_path(spark, "archive")
    )
    size_expr = "bigint(length(payload)) AS payload_bytes"
    return (
        archive.drain()
        .read()
        .selectExpr(*MESSAGE_ID_COLUMNS, "msg_key", "sent_at", "sent_on", size_expr)
    )


def _open_recorded_topic(spark: SparkSession, data_dir: str, kind: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, f"{kind}_messages"))
