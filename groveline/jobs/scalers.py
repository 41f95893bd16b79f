"""Save and incrementally update scaler statistics."""

from pyspark.sql import DataFrame, SparkSession

from groveline.models.store import SCALER_SUBDIR
from groveline.operators.scaling import (
    STATISTICS_SCHEMA,
    Scaler,
    compute_feature_statistics,
    merge_statistics,
)
from groveline.schema import get_feature_columns
from groveline.sources.outputs import VersionedFolder
from groveline.sources.storage import Folder

_DELIVERIES_FILE = "deliveries.txt"


class ScalerStore:
    """Versioned store of scaler statistics. Each version records the batches merged into it.

    The streaming stages load the statistics with ``models.store.load_scaler``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)

    def read(self) -> DataFrame:
        """Read the current version of the statistics."""
        stats_path = f"{self.versions.location()}/{SCALER_SUBDIR}"
        return self.spark.read.schema(STATISTICS_SCHEMA).parquet(stats_path)

    def fit(self, df: DataFrame) -> None:
        """Fit and save statistics from scratch, using all columns except the ids and label."""
        self._save(compute_feature_statistics(df, get_feature_columns(df.columns)), [])

    def update(self, df: DataFrame, delivery: str) -> None:
        """Merge a batch into the statistics. Idempotent per batch name (``delivery``)."""
        current_version = Folder(self.spark, self.versions.location())
        merged_batches = current_version.read_text(_DELIVERIES_FILE).splitlines()
        if delivery not in merged_batches:
            stored_stats_df = self.read()
            new_stats_df = compute_feature_statistics(
                df, Scaler(stored_stats_df.toArrow()).features
            )
            self._save(
                merge_statistics(stored_stats_df.unionByName(new_stats_df)),
                [*merged_batches, delivery],
            )

    def _save(self, stats_df: DataFrame, merged_batches: list[str]) -> None:
        with self.versions.replacing() as version_dir:
            stats_df.write.parquet(f"{version_dir}/{SCALER_SUBDIR}")
            Folder(self.spark, version_dir).write_text(
                _DELIVERIES_FILE, "\n".join(merged_batches)
            )
