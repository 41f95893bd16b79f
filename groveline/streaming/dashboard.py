"""Metrics stage that maintains the tables backing the dashboard charts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveline.functions.payloads import RESULT
from groveline.operators import metrics
from groveline.operators.messages import well_formed
from groveline.operators.series import with_running_totals
from groveline.session import run_concurrently
from groveline.sources.outputs import AppendTable, SnapshotTable
from groveline.sources.topics import Topic
from groveline.streaming.consumer import MessageConsumer

SERIES_SCHEMA = (
    "partition_no INT, msg_offset BIGINT, msg_key STRING, sent_at TIMESTAMP_NTZ, batch_no BIGINT, "
    "n_samples BIGINT, n_correct BIGINT, accuracy DOUBLE, f1_micro DOUBLE"
)
HISTOGRAM_SCHEMA = "y_true BIGINT, class_name STRING, n_samples BIGINT"
CONFUSION_SCHEMA = (
    "y_true BIGINT, y_pred BIGINT, true_name STRING, pred_name STRING, n_samples BIGINT"
)
SERIES_CHARTS = ("accuracy", "f1_micro", "num_processed")


class Dashboard(MessageConsumer):
    """Maintains the per-message ``series`` and aggregate ``histogram`` and ``confusion`` tables.

    Each micro-batch merges its counts into the previous snapshots, so cost doesn't grow with history.
    """

    def __init__(self, source: Topic, classes: DataFrame, folder: str, **options):
        super().__init__(source, RESULT, folder, **options)
        self.classes = classes
        self.series = AppendTable(self.spark, f"{folder}/series", SERIES_SCHEMA)
        self.histogram = SnapshotTable(
            self.spark, f"{folder}/histogram", HISTOGRAM_SCHEMA
        )
        self.confusion = SnapshotTable(
            self.spark, f"{folder}/confusion", CONFUSION_SCHEMA
        )

    def chart_points(self) -> DataFrame:
        """Return the data points of all charts as ``chart``, ``x``, ``y`` and ``chart_value``.

        Sequence numbers are assigned at read time, so late messages are ordered by send time.
        """
        stack_args = ", ".join(
            f"'{name}', seq, 0L, double({name})" for name in SERIES_CHARTS
        )
        series = with_running_totals(self.series.read()).selectExpr(
            f"stack({len(SERIES_CHARTS)}, {stack_args}) AS (chart, x, y, chart_value)"
        )
        bars = self.histogram.read().selectExpr(
            "'histogram'", "y_true", "0L", "n_samples"
        )
        cells = self.confusion.read().selectExpr(
            "'confusion'", "y_true", "y_pred", "n_samples"
        )
        return series.union(bars).union(cells)

    def _store(self, messages: DataFrame, batch_id: int) -> None:
        results = well_formed(messages)
        batch_no = F.col("headers")["batch_no"].try_cast("bigint")
        scores = metrics.score_messages(results).withColumn("batch_no", batch_no)
        pair_counts = metrics.count_message_pairs(results)
        build_histogram = partial(metrics.histogram, classes=self.classes)
        build_confusion_matrix = partial(metrics.named_confusion, classes=self.classes)
        run_concurrently(
            messages.sparkSession,
            lambda: self.series.append(scores, batch_id),
            lambda: self.histogram.merge(
                pair_counts.drop("y_pred"), build_histogram, batch_id
            ),
            lambda: self.confusion.merge(pair_counts, build_confusion_matrix, batch_id),
        )
