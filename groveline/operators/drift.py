"""Per-producer feature and label drift relative to the training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveline.functions.payloads import PROCESSED
from groveline.functions.strict_json import let
from groveline.functions.values import array_of, is_known_class, string_array
from groveline.operators.messages import decode, deduplicate_messages, well_formed
from groveline.operators.metrics import count_message_pairs
from groveline.schema import CLASSES, LABEL, MESSAGE_ID_COLUMNS


def compute_feature_sums(vectors_col: str, centres: Sequence[float]) -> Column:
    """Reduce an array of vectors to one statistics struct per feature for ``aggregate_feature_sums``.

    Each feature's centre is subtracted first to keep the sum of squares numerically stable.
    """
    values_sql = f"transform({vectors_col}, vector -> vector[position])"
    sums_sql = f"""struct(
        size({vectors_col}) AS count, size(present) AS n_values,
        aggregate(present, 0D, (so_far, x) -> so_far + (x - centre)) AS total,
        aggregate(present, 0D, (so_far, x) -> so_far + (x - centre) * (x - centre)) AS squares,
        array_min(present) AS min_value, array_max(present) AS max_value)"""
    per_feature_sql = let(
        "present", f"filter({values_sql}, x -> abs(x) < double('inf'))", sums_sql
    )
    centres_sql = ", ".join(f"double('{centre}')" for centre in centres)
    all_features_sql = (
        f"transform(array({centres_sql}), (centre, position) -> {per_feature_sql})"
    )
    return F.expr(f"if({vectors_col} IS NULL, NULL, {all_features_sql}) AS sums")


def aggregate_feature_sums(messages_df: DataFrame, group_col: str) -> DataFrame:
    """Aggregate ``sums`` by ``group_col`` and ``feature_no``. A message without sums counts as 1."""
    exploded_df = messages_df.select(
        group_col, F.posexplode_outer("sums").alias("feature_no", "own")
    )
    return exploded_df.groupBy(group_col, "feature_no").agg(
        F.expr("sum(coalesce(own.count, 1)) AS count"),
        *(
            F.sum(f"own.{name}").alias(name)
            for name in ("n_values", "total", "squares")
        ),
        F.min("own.min_value").alias("min_value"),
        F.max("own.max_value").alias("max_value"),
    )


def compute_feature_drift(deliveries_df: DataFrame) -> DataFrame:
    """Compute each standardised feature's mean, min and max per key. Without drift, means are near 0.

    Messages are deduplicated after their sums are computed to avoid shuffling the vectors.
    """
    sums = compute_feature_sums(PROCESSED.items, [0.0] * len(PROCESSED.features))
    messages_df = well_formed(decode(deliveries_df, PROCESSED)).select(
        *MESSAGE_ID_COLUMNS, "msg_key", sums
    )
    return aggregate_feature_sums(deduplicate_messages(messages_df), "msg_key").select(
        "msg_key",
        "feature_no",
        string_array(PROCESSED.features)[F.col("feature_no")].alias("feature"),
        "n_values",
        F.expr("count - n_values AS n_missing"),
        F.try_divide("total", "n_values").alias("mean_value"),
        "min_value",
        "max_value",
    )


def compare_class_distributions(
    results_df: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Compare each key's true and predicted class distributions with the training distribution."""
    shares = array_of(
        f"try_divide(count_if({LABEL} = {label}), count(*))" for label in CLASSES
    )
    training_shares = training_df.filter(is_known_class(LABEL)).select(shares).scalar()
    class_counts = array_of(
        f"struct({label}L AS {LABEL}, sum(if(y_true = {label}, n_samples, 0)) AS n_true, "
        f"sum(if(y_pred = {label}, n_samples, 0)) AS n_pred)"
        for label in CLASSES
    )
    return (
        count_message_pairs(results_df, ["msg_key"])
        .groupBy("msg_key")
        .agg(class_counts.alias("classes"), F.sum("n_samples").alias("total"))
        .select("msg_key", "total", F.inline("classes"))
        .withColumns(
            {
                "true_share": F.col("n_true") / F.col("total"),
                "pred_share": F.col("n_pred") / F.col("total"),
                "training_share": F.get(
                    training_shares, (F.col(LABEL) - CLASSES[0]).cast("int")
                ),
            }
        )
        .drop("total")
    )
