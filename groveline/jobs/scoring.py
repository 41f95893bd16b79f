"""Batch scoring of a table or of the raw topic's recorded history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveline.functions.payloads import RawFormat
from groveline.models.evaluation import predict_rows
from groveline.models.store import load_trees
from groveline.models.trees import TreeModel
from groveline.operators.messages import decode, deduplicate_messages, well_formed
from groveline.operators.scaling import Scaler
from groveline.schema import MESSAGE_ID_COLUMNS
from groveline.session import get_shuffle_parallelism
from groveline.sources.divided import PartitionedTable


def score_table(
    df: DataFrame, scaler: Scaler, model_path: str, output: str
) -> DataFrame:
    """Score each row, store the predictions without features, and return the stored table.

    Predictions are upserted by ``row_id``. The table is hash-partitioned on ``row_id``, and only
    partitions that receive new predictions are rewritten.
    """
    spark = df.sparkSession
    predictions_df = predict_rows(df, scaler, load_trees(spark, model_path)).drop(
        "scores"
    )
    partition_expr = f"pmod(xxhash64(row_id), {get_shuffle_parallelism(spark)})"
    table = PartitionedTable(spark, output, predictions_df.schema, partition_expr)
    table.add(predictions_df, replacing=["row_id"])
    return table.read()


def score_history(
    deliveries_df: DataFrame, scaler: Scaler, model: TreeModel
) -> DataFrame:
    """Score recorded raw messages in one batch job, matching the streaming stages' results.

    Messages are deduplicated after scoring, so the only shuffle moves labels rather than features.
    """
    messages_df = well_formed(decode(deliveries_df, RawFormat(scaler.features)))
    y_pred = model.behind(scaler).predict_lists(F.col("features")).alias("y_pred")
    return deduplicate_messages(
        messages_df.select(*MESSAGE_ID_COLUMNS, "msg_key", y_pred, "y_true")
    )
