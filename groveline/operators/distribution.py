"""Repartitioning for parallelism and skew handling for joins on hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveline.session import get_shuffle_parallelism
from groveline.sources.storage import count_row_groups

BROADCAST_LIMIT_BYTES = 32 << 20
MAX_SALTS = 256
# Only read Parquet footers for inputs with at most this many files.
_MAX_FILES_INSPECTED = 16


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the scan would leave most idle.

    Each Parquet row group is read by one task. Large inputs have enough and are not shuffled.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = [file for file in df.inputFiles() if file.endswith(".parquet")]
    if not 0 < len(files) <= min(n_cores // 2, _MAX_FILES_INSPECTED):
        return df
    n_tasks = sum(count_row_groups(spark, file) for file in files)
    return df.repartition(n_cores) if n_tasks <= n_cores // 2 else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Perform a null-safe inner or left join to a lookup table with unique join keys.

    The lookup is broadcast if its estimated size is within ``broadcast_limit``. Otherwise the join
    is salted: the lookup is replicated per salt, and hot keys are split by hashing ``salt_by``.
    """
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= broadcast_limit:
        lookup_df = F.broadcast(lookup_df)
    else:
        n_salts = min(get_shuffle_parallelism(df.sparkSession), MAX_SALTS)
        df = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(n_salts)))
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        join_keys = [*join_keys, "_salt"]
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = df.join(lookup_df.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined_df.drop("_salt", *key_aliases.values())
