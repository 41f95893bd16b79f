"""Data profiling queries for the labelled table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groveline.operators import metrics, profiling
from groveline.schema import LABEL
from groveline.sources.tables import read_table


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of the labelled table, along with its size."""
    return profiling.preview(read_table(spark, data_dir, "cover_cells"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric feature."""
    return profiling.describe(read_table(spark, data_dir, "cover_cells"))


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric features per label to show which ones separate the classes."""
    labelled_df = read_table(spark, data_dir, "cover_cells").filter(
        F.col(LABEL).isNotNull()
    )
    return profiling.describe(labelled_df, by=[LABEL])


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate, single-pass profiles of the training data and the producer feed."""
    training_profile, feed_profile = (
        profiling.describe_approximately(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in ("cover_cells", "feed_rows")
    )
    return training_profile.union(feed_profile)


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's class name, row count and share of rows, ordered by label."""
    counts = profiling.class_counts(read_table(spark, data_dir, "cover_cells"))
    classes = read_table(spark, data_dir, "cover_classes")
    histogram = metrics.with_class_name(counts, classes, LABEL, "class_name")
    return histogram.select(LABEL, "class_name", "n_rows", "row_share").orderBy(LABEL)


def one_hot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per area, soil and label, reporting invalid one-hot encodings separately."""
    return profiling.flag_categories(read_table(spark, data_dir, "cover_cells"))
