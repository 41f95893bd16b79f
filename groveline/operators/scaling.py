"""Standard scaling with per-feature statistics that can be merged, stored and applied."""

import json
from collections.abc import Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groveline.functions.values import (
    array_of,
    finite_or_null,
    finite_or_null_sql,
    quoted,
    raw_vector,
    string_array,
)
from groveline.schema import FEATURES

STATISTICS_SCHEMA = (
    "feature_no INT, feature STRING, n_values BIGINT, mean_value DOUBLE, scale_value DOUBLE, "
    "variance DOUBLE, min_value DOUBLE, max_value DOUBLE"
)


def unpivot_features(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to long format: ``by``, ``feature_no`` and ``value`` (null if missing).

    Without ``by``, add one null row per feature so that all features appear even for empty input.
    """
    vectors = df.select(*by, raw_vector(features).alias("vector"))
    if not by:
        null_vector = F.array_repeat(F.lit(None).cast("double"), len(features))
        vectors = vectors.union(
            df.sparkSession.range(0, 1, numPartitions=1).select(null_vector)
        )
    unpivoted_df = vectors.select(
        *by, F.posexplode("vector").alias("feature_no", "value")
    )
    return unpivoted_df.withColumn("value", finite_or_null(F.col("value")))


def moments(column: str) -> list[Column]:
    """Build aggregate expressions for a column's count, mean, population variance, min and max.

    Most values are zeros from one-hot encoding, so only nonzero values are aggregated and the
    results are then adjusted for the number of zeros.
    """
    nonzero = f"if({column} = 0, NULL, {column})"
    nonzero_ratio = f"try_divide(count({nonzero}), count({column}))"
    zero_if_present = f"if(count({nonzero}) < count({column}), 0D, NULL)"
    variance = f"{nonzero_ratio} * (var_pop({nonzero}) + (1 - {nonzero_ratio}) * pow(avg({nonzero}), 2))"
    return [
        F.expr(f"count({column}) AS n_values"),
        F.expr(
            f"coalesce({nonzero_ratio} * avg({nonzero}), {zero_if_present}) AS mean_value"
        ),
        F.expr(f"coalesce({variance}, {zero_if_present}) AS variance"),
        F.expr(f"least(min({nonzero}), {zero_if_present}) AS min_value"),
        F.expr(f"greatest(max({nonzero}), {zero_if_present}) AS max_value"),
    ]


def compute_feature_statistics(
    df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute statistics (``STATISTICS_SCHEMA``) per feature and group, ignoring missing values."""
    per_feature = unpivot_features(df, features, by).groupBy(*by, "feature_no")
    feature_name = string_array(features)[F.col("feature_no")].alias("feature")
    return _with_scale(per_feature.agg(feature_name, *moments("value")), by)


def merge_statistics(partial_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge statistics computed on separate tables into statistics for their union."""
    keys = [*by, "feature_no", "feature"]
    n, mean = F.col("n_values"), F.col("mean_value")
    feature_window = Window.partitionBy(*keys)
    pooled_mean = F.try_divide(
        F.sum(n * mean).over(feature_window), F.sum(n).over(feature_window)
    )
    squared_deviations = n * (F.col("variance") + (mean - F.col("joint_mean")) ** 2)
    merged_df = (
        partial_stats.withColumn("joint_mean", pooled_mean)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_values"),
            F.max("joint_mean").alias("mean_value"),
            F.try_divide(F.sum(squared_deviations), F.sum(n)).alias("variance"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )
    return _with_scale(merged_df, by)


def _with_scale(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    # Detect constant features by comparing min and max, which are unaffected by rounding error.
    return summary.selectExpr(
        *by,
        "feature_no",
        "feature",
        "n_values",
        "if(min_value = max_value, min_value, mean_value) AS mean_value",
        "if(min_value = max_value OR variance = 0, 1D, sqrt(variance)) AS scale_value",
        "if(min_value = max_value, 0D, variance) AS variance",
        "min_value",
        "max_value",
    )


class Scaler:
    """Standard scaler that embeds its fitted per-feature statistics in query plans as literals.

    A standardised value is ``(value - mean) / scale``. It is null if the value is missing or
    the feature had no values to fit on.
    """

    def __init__(self, statistics: pa.Table):
        self.statistics = statistics.sort_by("feature_no")
        self.features = tuple(self.statistics["feature"].to_pylist())
        self.means = self.statistics["mean_value"].to_numpy()
        self.scales = self.statistics["scale_value"].to_numpy()

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> Self:
        """Fit a scaler on the given feature columns in a single pass."""
        return cls(compute_feature_statistics(df, features).toArrow())

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a scaler from a Parquet table of statistics."""
        return cls(spark.read.schema(STATISTICS_SCHEMA).parquet(path).toArrow())

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the statistics as a new Parquet table."""
        spark.createDataFrame(self.statistics).coalesce(1).write.parquet(path)

    def vector(self, fill_missing: bool = False) -> Column:
        """Build the standardised feature vector, replacing nulls with 0 if ``fill_missing``."""
        exprs = self._terms([quoted(name) for name in self.features])
        return array_of(
            f"coalesce({expr}, 0D)" if fill_missing else expr for expr in exprs
        )

    def vectors_as_json(self, column: str) -> Column:
        """Standardise the array of vectors in ``column`` and serialise it as JSON.

        Formatting a double costs more than all the arithmetic. Most values are zeros from
        one-hot encoding, so each feature's standardised zero is formatted in advance.
        """
        values = [f"vector[{i}]" for i in range(len(self.features))]
        scaled_zeros = (
            json.dumps(None if np.isnan(z) else z) for z in self.transform(np.zeros(1))
        )
        elements_sql = ", ".join(
            f"if({value} = 0, '{scaled_zero}', coalesce(string({expr}), 'null'))"
            for value, scaled_zero, expr in zip(
                values, scaled_zeros, self._terms(values), strict=True
            )
        )
        vectors_sql = (
            f"transform({quoted(column)}, vector -> concat_ws(',', {elements_sql}))"
        )
        return F.expr(f"concat('[[', concat_ws('],[', {vectors_sql}), ']]')")

    def transform(self, matrix: np.ndarray) -> np.ndarray:
        """Standardise a NumPy array of raw feature vectors, with NaN representing null."""
        return (matrix - self.means) / self.scales

    def _terms(self, values: Sequence[str]) -> list[str]:
        return [
            (
                "double(NULL)"
                if np.isnan(mean)
                else f"({finite_or_null_sql(value)} - double('{mean}')) / double('{scale}')"
            )
            for value, mean, scale in zip(values, self.means, self.scales, strict=True)
        ]
