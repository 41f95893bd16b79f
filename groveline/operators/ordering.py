"""Row numbers and running sums that avoid shuffling an entire group into a single task.

Rows are range-partitioned into slices of similar size. Per-slice totals give each slice its
prefix sum (the total of all preceding slices), and a window within each slice adds the rest.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from groveline.functions.arrays import to_vectors
from groveline.functions.values import quoted
from groveline.session import get_shuffle_parallelism

SAMPLES_PER_SLICE = 32
MAX_SAMPLE_SIZE = 1 << 18


def with_row_number(
    df: DataFrame, name: str, order: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name`` with a zero-based, consecutive row number within each group."""
    numbered_df = with_running_sums(df.withColumn(name, F.lit(1)), [name], order, group)
    return numbered_df.withColumn(name, F.col(name) - 1)


def with_running_sums(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    group: Sequence[str] = (),
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace each of ``columns`` with its inclusive running sum within the group.

    ``order`` must uniquely identify rows within a group. ``totals`` adds group total columns,
    mapping each output column name to a source column in ``columns``.

    The input is scanned three times, twice for only a few columns. Checkpoint the input if it
    is expensive to compute or non-deterministic.
    """
    totals = totals or {}
    partition_cols = [*group, "_slice"]
    n_slices = get_shuffle_parallelism(df.sparkSession)
    sliced_df = _with_slice(df, order, group, n_slices).withColumn(
        "_is_row", F.lit(True)
    )

    group_window = f"PARTITION BY {', '.join(group)}" if group else ""
    prefix_window = f"{group_window} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_sums_df = (
        sliced_df.groupBy(*partition_cols).sum(*columns).toDF(*partition_cols, *columns)
    )
    prefix_sums_df = slice_sums_df.selectExpr(
        *partition_cols,
        "false AS _is_row",
        *(f"sum({name}) OVER ({prefix_window}) AS {name}" for name in columns),
        *(
            f"sum({source}) OVER ({group_window}) AS {name}"
            for name, source in totals.items()
        ),
    )

    # Prepend each slice's prefix sum as a synthetic first row to avoid a join.
    running_window = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY _is_row, {', '.join(order)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    combined_df = sliced_df.unionByName(prefix_sums_df, allowMissingColumns=True)
    running_sums_df = combined_df.repartitionById(n_slices, "_slice").selectExpr(
        "_is_row",
        *(
            f"sum({c}) OVER ({running_window}) AS {c}" if c in columns else quoted(c)
            for c in df.columns
        ),
        *(f"first({name}) OVER ({running_window}) AS {name}" for name in totals),
    )
    return running_sums_df.filter("_is_row").drop("_is_row")


def with_running_vector_sums(
    df: DataFrame, column: str, order: Sequence[str]
) -> DataFrame:
    """Compute element-wise running sums over all rows of a fixed-length integer array column.

    A window, as in ``with_running_sums``, would need one column per element. Here each slice's
    prefix sum is a single vector.
    """
    n_slices = get_shuffle_parallelism(df.sparkSession)
    sliced_df = _with_slice(df, order, (), n_slices)
    exploded_df = sliced_df.select(
        "_slice", F.posexplode(column).alias("item", "amount")
    )
    totals = exploded_df.groupBy("_slice", "item").sum("amount").toArrow()
    slice_ids, element_indices, element_sums = (
        values.to_numpy() for values in totals.columns
    )
    slice_sums = np.zeros((n_slices, element_indices.max(initial=-1) + 1), np.int64)
    slice_sums[slice_ids, element_indices] = element_sums
    prefix_sums = slice_sums.cumsum(axis=0) - slice_sums

    def accumulate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = prefix_sums.copy()
        for batch in batches:
            batch_slice_ids = batch["_slice"].to_numpy()
            sums = batch[column].flatten().to_numpy().reshape(len(batch), -1).copy()
            for slice_id in np.unique(batch_slice_ids):
                row_indices = np.flatnonzero(batch_slice_ids == slice_id)
                sums[row_indices] = running_totals[slice_id] + sums[row_indices].cumsum(
                    axis=0
                )
                running_totals[slice_id] = sums[row_indices[-1]]
            yield batch.set_column(
                batch.schema.get_field_index(column), column, to_vectors(sums)
            )

    sorted_df = sliced_df.repartitionById(n_slices, "_slice").sortWithinPartitions(
        *order
    )
    return sorted_df.mapInArrow(accumulate_batches, sliced_df.schema).drop("_slice")


def _with_slice(
    df: DataFrame, order: Sequence[str], group: Sequence[str], n_slices: int
) -> DataFrame:
    """Add ``_slice``, a range partition ID that is non-decreasing in each group's sort order.

    The ID is the number of range bounds less than or equal to the row's sort key.
    """
    key_exprs = [f"xxhash64({', '.join(group)}) AS _group", *order] if group else order
    keyed_df = df.select(
        "*",
        F.expr(f"struct({', '.join(key_exprs)})").alias("_key"),
        _sample_range_bounds(df.selectExpr(*key_exprs), n_slices).alias("_cuts"),
    )
    # Unroll the binary search so that it compiles to plain comparisons.
    index_expr, search_exprs = "0", []
    for bit in reversed(range((n_slices - 1).bit_length())):
        probe_expr = f"{index_expr} + {1 << bit}"
        search_exprs.append(
            f"if(get(_cuts, {probe_expr} - 1) <= _key, {probe_expr}, {index_expr}) AS _step_{bit}"
        )
        index_expr = f"_step_{bit}"
    input_cols = (quoted(name) for name in df.columns)
    return keyed_df.selectExpr("*", *search_exprs).selectExpr(
        *input_cols, f"{index_expr} AS _slice"
    )


def _sample_range_bounds(keys_df: DataFrame, n_slices: int) -> Column:
    """Return a constant, sorted array of range bounds that split rows into similar-sized slices.

    The bounds are quantiles of a hash-based sample, so they adapt to skewed groups, ties and gaps.
    """
    sample_size = min(SAMPLES_PER_SLICE * n_slices, MAX_SAMPLE_SIZE)
    hash_expr = f"xxhash64({', '.join(keys_df.columns)})"
    samples = (
        keys_df.groupBy(F.expr(f"pmod({hash_expr}, {sample_size})"))
        .agg(
            *(
                F.expr(f"min_by({name}, {hash_expr}) AS {name}")
                for name in keys_df.columns
            )
        )
        .selectExpr(
            *keys_df.columns, f"to_json(struct({', '.join(keys_df.columns)})) AS _json"
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in keys_df.columns])["_json"]
        .to_pylist()
    )
    bounds = [
        samples[len(samples) * i // n_slices] for i in range(1, n_slices) if samples
    ]
    return F.sort_array(
        F.from_json(F.lit(f"[{','.join(bounds)}]"), ArrayType(keys_df.schema))
    )
