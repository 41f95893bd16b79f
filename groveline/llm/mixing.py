"""Mix sources to target weights using systematic sampling.

Each document's expected copy count is ``target / source size``. A running sum of these counts is
computed per source and shifted by a single random offset, and a document is emitted once for each
integer that its interval of the sum crosses. Its actual copy count is therefore the expected count
rounded up or down. Documents are sorted by size so that rounding errors cancel: a source deviates
from its target by at most the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveline.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    to_keyed_rows,
    text_or_empty,
    words,
)
from groveline.llm.staging import materialise
from groveline.operators.distribution import join_lookup
from groveline.operators.ordering import with_row_number, with_running_sums

# Sum expected copy counts as decimals so that the results don't depend on partitioning.
_DECIMAL_SCALE = 12
_DECIMAL_TYPE = f"decimal(30, {_DECIMAL_SCALE})"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the target mix, with sizes measured in words.

    ``weights`` maps sources to weights; unlisted sources are excluded, and ``None`` is the key for
    the null source. If it is a sequence, weights are assigned round-robin to the sources in code
    point order, nulls last. The target size is ``total_share`` times the corpus word count. Each
    source is capped at ``max_epochs`` passes, and any shortfall is redistributed to the other
    sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.total_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a mix needs weights and a share of 0 or more, and an epoch at least"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target`` and ``copies``.

    The plan is deterministic for the given rows, config and seed. Null or empty texts have size 0,
    long texts are counted in full, and a source of size 0 gets no copies. Null sources and ids are
    treated as ordinary values. Ties in size are broken randomly. Rows with the same id, text and
    source are sampled as one document of their combined size, and each gets the same copy count.
    Empty input produces empty output. Other columns are ignored.
    """
    return _with_copy_counts(docs, config).select(
        "row.doc_id", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row, unchanged, according to its copy count from ``plan_mix``."""
    explode_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return _with_copy_counts(docs, config).select("row", explode_copies).select("row.*")


def compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` to a DataFrame of ``source`` and ``source_size``, for any number of sources.

    Uses water-filling: each target is the source's weight times a global scale factor, limited by
    the source's cap. Sources reach their caps in order of ``cap / weight``. For each source,
    assuming that all earlier sources are capped gives a lower bound on the scale factor, and the
    factor is the maximum of these bounds.
    """
    cap = F.col("source_size").cast("double") * config.max_epochs
    sources = materialise(_with_weights(sizes, config.weights).withColumn("cap", cap))
    active_sources = sources.filter("weight > 0").selectExpr(
        "*", "cap / weight AS full_at", "cap AS caps", "weight AS weights"
    )
    running_sums = with_running_sums(
        active_sources,
        ["caps", "weights"],
        ["full_at", "source"],
        totals={"all_weights": "weights"},
    )
    budget = config.total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    lower_bound = F.try_divide(
        budget - F.expr("caps - cap"), F.expr("all_weights - weights + weight")
    )
    scale_factor = running_sums.agg(F.max(lower_bound)).first()[0] or 0.0
    target = F.least("cap", F.col("weight") * scale_factor)
    return sources.select("source", "source_size", target.alias("target"))


def _with_weights(sizes: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sizes.sparkSession.createDataFrame(
            weight_rows, "source STRING, weight DOUBLE"
        )
        return join_lookup(sizes, weights_df, ["source"], "source", "left").fillna(
            0.0, "weight"
        )
    with_null_flag = materialise(sizes.withColumn("unnamed", F.isnull("source")))
    weight_array = F.lit([float(weight) for weight in weights])
    return with_row_number(with_null_flag, "place", ["unnamed", "source"]).select(
        *sizes.columns,
        weight_array[(F.col("place") % len(weights)).cast("int")].alias("weight"),
    )


def _with_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_sizes = docs.select(
        *key_columns("source"),
        F.col("source").cast("string"),
        F.size(words(text_or_empty())).cast("long").alias("size"),
    )
    unique_docs = materialise(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.sum("size").alias("joint_size"))
    )
    source_sizes = unique_docs.groupBy("source").agg(
        F.sum("joint_size").alias("source_size")
    )
    rates = compute_source_targets(source_sizes, config).selectExpr(
        "*",
        f"CAST(coalesce(try_divide(target, source_size), 0) AS {_DECIMAL_TYPE}) AS expected",
        f"pmod(xxhash64({config.seed}, source), {10**_DECIMAL_SCALE}) * 1e-{_DECIMAL_SCALE}BD AS shift",
    )
    with_rates = join_lookup(
        unique_docs, rates, ["source"], salt_by="variant"
    ).selectExpr(
        "*", "expected AS reached", f"xxhash64({config.seed}, id, variant) AS lot"
    )
    running_sums = with_running_sums(
        with_rates, ["reached"], ["joint_size", "lot", *KEY_COLUMNS], ["source"]
    )
    interval_end = F.col("reached").cast(_DECIMAL_TYPE) + F.col("shift")
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast(
        "int"
    )
    plan = running_sums.select(
        *KEY_COLUMNS, "size", "source_size", "target", copies.alias("copies")
    )
    return to_keyed_rows(docs, "source").join(plan, KEY_COLUMNS)
