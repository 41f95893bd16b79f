"""MLlib random forest. Needs fewer passes over the data than boosting, but is less accurate."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groveline.functions.values import is_known_class
from groveline.models.store import SCALER_SUBDIR
from groveline.operators.distribution import repartition_if_needed
from groveline.operators.scaling import Scaler
from groveline.schema import CLASSES, DEFAULT_SEED, LABEL, get_feature_columns
from groveline.session import run_concurrently
from groveline.sources.outputs import VersionedFolder

_FOREST_SUBDIR = "forest"
# Declare the number of classes so MLlib does not need an extra pass to infer it.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and its scaler, which also defines the feature order.

    MLlib trees do not support missing values, so these are imputed with the training mean.
    """

    scaler: Scaler
    trees: RandomForestClassificationModel

    @classmethod
    def fit(
        cls, df: DataFrame, n_trees: int = 16, depth: int = 8, seed: int = DEFAULT_SEED
    ) -> Self:
        """Fit the scaler and forest on rows labelled with a known class."""
        labelled_df = df.filter(is_known_class(LABEL))
        scaler = Scaler.fit(labelled_df, get_feature_columns(df.columns))
        training_df = repartition_if_needed(labelled_df).select(
            (F.col(LABEL) - CLASSES[0]).alias("label", metadata=_LABEL_METADATA),
            array_to_vector(scaler.vector(fill_missing=True)).alias("features"),
        )
        # Most features are sparse flags, so each node needs a large subset to include continuous ones.
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
        )
        # MLlib reads its input several times before it caches a binned copy.
        training_df.persist()
        try:
            return cls(scaler, classifier.fit(training_df))
        finally:
            training_df.unpersist()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the current version of the forest from ``path``."""
        version_path = VersionedFolder(spark, path).location()
        scaler, trees = run_concurrently(
            spark,
            lambda: Scaler.read(spark, f"{version_path}/{SCALER_SUBDIR}"),
            lambda: RandomForestClassificationModel.load(
                f"{version_path}/{_FOREST_SUBDIR}"
            ),
        )
        return cls(scaler, trees)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest as the current version under ``path``."""
        with VersionedFolder(spark, path).replacing() as version_path:
            run_concurrently(
                spark,
                lambda: self.scaler.write(spark, f"{version_path}/{SCALER_SUBDIR}"),
                lambda: self.trees.save(f"{version_path}/{_FOREST_SUBDIR}"),
            )

    def predict(self, df: DataFrame, output_col: str = "y_pred") -> DataFrame:
        """Add the predicted class as ``output_col``."""
        vector = array_to_vector(self.scaler.vector(fill_missing=True))
        prediction_only_params = {
            self.trees.rawPredictionCol: "",
            self.trees.probabilityCol: "",
        }
        predictions_df = self.trees.transform(
            df.withColumn("features", vector), prediction_only_params
        )
        label = F.col("prediction").cast("bigint") + CLASSES[0]
        return predictions_df.withColumn(output_col, label).drop(
            "features", "prediction"
        )
