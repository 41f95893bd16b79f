"""Nearest-centroid classifier, used as the baseline for trained models."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveline.functions.arrays import map_vectors
from groveline.functions.values import is_known_class, raw_vector
from groveline.operators.scaling import Scaler, unpivot_features
from groveline.schema import LABEL

CENTROID_SCHEMA = f"{LABEL} BIGINT, feature_no INT, centre DOUBLE"


def compute_centroids(training_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute the mean standardised value per known class and feature. Missing values count as 0."""
    class_stats_df = (
        unpivot_features(
            training_df.where(is_known_class(LABEL)), scaler.features, by=[LABEL]
        )
        .groupBy(LABEL, "feature_no")
        .agg(
            F.avg("value").alias("class_mean"),
            F.expr("count(value) / count(*) AS present"),
        )
    )
    scaler_stats_df = training_df.sparkSession.createDataFrame(scaler.statistics)
    centroid_sql = (
        "coalesce(present * (class_mean - mean_value) / scale_value, 0) AS centre"
    )
    return class_stats_df.join(scaler_stats_df, "feature_no").selectExpr(
        LABEL, "feature_no", centroid_sql
    )


def predict_nearest_centroid(
    df: DataFrame, scaler: Scaler, centroids_df: DataFrame
) -> DataFrame:
    """Add ``y_pred`` and ``centre_distance`` for the nearest centroid. Ties go to the lowest label."""
    centroids_pdf = (
        centroids_df.toArrow()
        .to_pandas()
        .pivot(index=LABEL, columns="feature_no", values="centre")
    )
    labels = centroids_pdf.index.tolist()
    centroids = centroids_pdf.to_numpy()

    def compute_distances(matrix: np.ndarray) -> np.ndarray:
        samples = np.nan_to_num(scaler.transform(matrix))
        sq_distances = [
            np.einsum("sf,sf->s", diff, diff)
            for diff in (samples - centroid for centroid in centroids)
        ]
        return np.sqrt(sq_distances).reshape(len(centroids), len(matrix)).T

    distances = map_vectors(raw_vector(scaler.features), compute_distances)
    distances_df = df.withColumn("distances", distances)
    min_distance = F.array_min("distances")
    nearest_index = F.array_position("distances", min_distance).cast("int") - 1
    y_pred = F.get(F.lit(labels).cast("array<bigint>"), nearest_index)
    return distances_df.withColumns(
        {"y_pred": y_pred, "centre_distance": min_distance}
    ).drop("distances")
