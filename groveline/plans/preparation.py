"""Queries that split, shuffle and standardise the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groveline.functions.values import finite_or_null, is_known_class
from groveline.jobs.exports import export_splits
from groveline.jobs.scalers import ScalerStore
from groveline.operators import splitting
from groveline.operators.scaling import Scaler
from groveline.schema import LABEL
from groveline.sources.storage import new_scratch_path
from groveline.sources.tables import read_table

_SCALER_STAT_COLUMNS = ("n_values", "mean_value", "scale_value")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled rows to a stratified 80/10/10 split with exact per-class quotas."""
    split_df = splitting.split_exactly(read_table(spark, data_dir, "cover_cells"))
    return split_df.select("row_id", LABEL, "split_name")


def split_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row quotas per class and split, to check that rare classes have enough rows."""
    labelled_df = read_table(spark, data_dir, "cover_cells").filter(
        is_known_class(LABEL)
    )
    counts = dict(labelled_df.groupBy(LABEL).count().collect())
    rows = [
        (label, counts[label], *quotas)
        for label, quotas in splitting.split_quotas(counts).items()
    ]
    columns = (LABEL, "n_rows", *(f"n_{split}" for split in splitting.SPLITS))
    return spark.createDataFrame(rows, ", ".join(f"{name} BIGINT" for name in columns))


def stratified_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows about 80/10/10 by ID hash, so assignments are stable as the table grows."""
    split_df = splitting.split_by_hash(read_table(spark, data_dir, "cover_cells"))
    return split_df.select("row_id", LABEL, "split_name")


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the labelled table's rows consecutively in a reproducible random order."""
    return splitting.shuffle(
        read_table(spark, data_dir, "cover_cells").select("row_id", LABEL)
    )


def export_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three splits as CSV and return control totals for the written files."""
    cells_df = read_table(spark, data_dir, "cover_cells")
    exported_df = export_splits(cells_df, new_scratch_path(spark, "splits"))
    return exported_df.groupBy("split_name", LABEL).agg(
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum(finite_or_null(F.col("elevation"))), F.lit(0.0)).alias(
            "elevation_sum"
        ),
    )


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler on all feature columns of the labelled table and save it."""
    return (
        _fit_and_save_scaler(spark, data_dir)
        .read()
        .select("feature_no", "feature", *_SCALER_STAT_COLUMNS)
    )


def scaler_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update saved scaler statistics with producer rows without rereading the training data."""
    store = _fit_and_save_scaler(spark, data_dir)
    previous_counts_df = store.read().selectExpr("feature_no", "n_values AS n_before")
    store.update(read_table(spark, data_dir, "feed_rows"), delivery="feed_rows")
    stats_df = store.read().join(previous_counts_df, "feature_no")
    return stats_df.select("feature_no", "feature", "n_before", *_SCALER_STAT_COLUMNS)


def scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert producer rows to feature vectors standardised with the training statistics."""
    scaler = Scaler.fit(read_table(spark, data_dir, "cover_cells"))
    return read_table(spark, data_dir, "feed_rows").select(
        "row_id",
        scaler.vector().alias("normalized_features"),
        F.col(LABEL).alias("y_true"),
    )


def _fit_and_save_scaler(spark: SparkSession, data_dir: str) -> ScalerStore:
    store = ScalerStore(spark, new_scratch_path(spark, "scaler"))
    store.fit(read_table(spark, data_dir, "cover_cells", infer=True))
    return store
