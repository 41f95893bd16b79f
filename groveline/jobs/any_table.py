"""Fit a scaler on, publish and standardise a labelled Parquet table with an arbitrary schema."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from groveline.functions.payloads import ProcessedFormat, RawFormat
from groveline.functions.values import feature_vector, quoted
from groveline.models.store import SCALER_SUBDIR, load_scaler
from groveline.operators.batching import pack_records, record
from groveline.operators.messages import decode, samples
from groveline.operators.scaling import Scaler
from groveline.session import run_concurrently
from groveline.sources.outputs import VersionedFolder
from groveline.sources.storage import Folder, materialize_as_parquet
from groveline.sources.tables import require_columns
from groveline.streaming.stages import ScalingStage
from groveline.streaming.system import Topics

log = logging.getLogger(__name__)

# JSON numbers are parsed as doubles, which represent integers exactly up to 2**53.
_LABEL_LIMIT = 1 << 53
_CONTENT_FILE = "content.txt"


@dataclass(frozen=True)
class StandardisationResult:
    """Summary of a ``standardise_table`` run and the topics it wrote to."""

    features: tuple[str, ...]
    left_out: tuple[str, ...]
    n_unlabelled: int
    topics: Topics

    def samples(self) -> DataFrame:
        """Read processed samples: ``batch_no``, ``row_idx``, ``normalized_features``, ``y_true``."""
        message_format = ProcessedFormat(self.features, label_limit=_LABEL_LIMIT)
        messages_df = decode(self.topics.processed.read(), message_format)
        batch_no = F.col("headers")["batch_no"].cast("bigint")
        return samples(
            messages_df.withColumn("batch_no", batch_no), message_format, "batch_no"
        )


def standardise_table(
    spark: SparkSession,
    path: str,
    label_col: str,
    id_cols: Sequence[str],
    output_dir: str,
) -> StandardisationResult:
    """Fit a scaler on a table, publish its labelled rows and pass them through the scaling stage.

    All numeric columns except the label and ids are features. Rows are published ordered by the
    first id, the label and the features. Within ``output_dir``, topics are written to ``topics``,
    and the scaler and unlabelled rows to ``fit``. Rerunning with the same directory resumes the
    job, but fails if a fitted column is missing or the table's rows have changed.
    """
    df = spark.read.parquet(path)
    require_columns(df, [label_col, *id_cols], path)
    candidate_fields = [
        field for field in df.schema if field.name not in (label_col, *id_cols)
    ]
    non_numeric_cols = tuple(
        field.name
        for field in candidate_fields
        if not isinstance(field.dataType, NumericType)
    )
    features = tuple(
        field.name for field in candidate_fields if field.name not in non_numeric_cols
    )
    fit_versions = VersionedFolder(spark, f"{output_dir}/fit")
    if fit_versions.latest() is not None:
        features = load_scaler(spark, fit_versions.folder.path).features
        require_columns(df, features, path)
    if not features or not isinstance(df.schema[label_col].dataType, NumericType):
        raise ValueError(
            f"{path} needs a numeric label {label_col} and a numeric feature"
        )

    is_unlabelled = F.col(quoted(label_col)).isNull()
    checksum = F.sum(
        F.xxhash64(*map(quoted, (*id_cols, label_col, *features))).cast("decimal(20)")
    )
    n_unlabelled, *fingerprint = df.agg(
        F.count_if(is_unlabelled), F.count("*"), checksum
    ).first()
    log.info(
        "left out the columns %s; set aside %d rows without a label",
        non_numeric_cols,
        n_unlabelled,
    )
    if fit_versions.latest() is None:
        with fit_versions.replacing() as version_dir:
            run_concurrently(
                spark,
                lambda: Scaler.fit(df, features).write(
                    spark, f"{version_dir}/{SCALER_SUBDIR}"
                ),
                lambda: df.filter(is_unlabelled).write.parquet(
                    f"{version_dir}/set_aside"
                ),
            )
            Folder(spark, version_dir).write_text(_CONTENT_FILE, str(fingerprint))
    elif Folder(spark, fit_versions.location()).read_text(_CONTENT_FILE) != str(
        fingerprint
    ):
        raise ValueError(f"{path} has changed since it was published to {output_dir}")

    topics = Topics.at(spark, f"{output_dir}/topics")
    records_df = _build_records_with_sort_keys(
        df.filter(~is_unlabelled), label_col, id_cols, features
    )
    topics.raw.publish(
        pack_records(records_df, records_df.columns[2:]), records_df, "table"
    )
    scaler = load_scaler(spark, fit_versions.folder.path)
    raw_format = RawFormat(features, label_col, _LABEL_LIMIT)
    state_dir = f"{output_dir}/scaling"
    ScalingStage(
        scaler, topics.raw, topics.processed, state_dir, raw_format, strict=True
    ).drain()
    return StandardisationResult(features, non_numeric_cols, n_unlabelled, topics)


def _build_records_with_sort_keys(
    df: DataFrame, label_col: str, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return ``msg_key``, ``record`` and the sort keys, including a tiebreaker for duplicates."""
    vector = feature_vector(features)
    sort_exprs = [
        *(F.col(quoted(name)) for name in (*id_cols[:1], label_col)),
        *(vector[i] for i in range(len(features))),
        F.monotonically_increasing_id(),
    ]
    sort_keys = (column.alias(f"order_{i}") for i, column in enumerate(sort_exprs))
    msg_key = F.lit("table").alias("msg_key")
    return materialize_as_parquet(
        df.select(msg_key, record(features, label_col, sent_as=label_col), *sort_keys)
    )
