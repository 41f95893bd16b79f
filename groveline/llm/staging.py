"""Staging of intermediate results so they survive executor loss."""

from pyspark.sql import DataFrame

from groveline.session import defaulting
from groveline.sources.storage import materialize_as_parquet

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts are processed in small chunks, so larger Arrow batches would only use more memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialise(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the cluster's shared storage as Parquet and read it back.

    Upstream shuffle files are cleaned up immediately unless the session overrides that setting, so
    a job needs disk space for its largest step rather than all steps combined. Materialising an
    aggregate also lets adaptive query execution (AQE) split skewed keys in a join against it, which
    it cannot do when joining the aggregate directly.
    """
    with defaulting(df.sparkSession, _STAGING_CONF):
        return materialize_as_parquet(df)
