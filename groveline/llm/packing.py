"""Sequence packing for training, using best-fit decreasing bin packing with conflict constraints.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into
shards of bounded size, and each shard is packed longest piece first. Open bins are sorted by
remaining capacity and track their sources and duplicate clusters in bitmasks. The search starts at
the fullest bin that fits the piece and continues until it finds one that meets the constraints.
Only sizes are shuffled for planning; text is shuffled only when the sequences are assembled.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveline.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    let,
    deduplicate_by_key,
    text_or_empty,
    text_digest,
    words,
)
from groveline.llm.staging import materialise

_PIECE_KEY_COLUMNS = [*KEY_COLUMNS, "copy_no", "piece_no"]
_COPIES_PER_BLOCK = 4096


@dataclass(frozen=True)
class PackingConstraints:
    """Constraints on which pieces may share a sequence of ``capacity`` words.

    A sequence never contains two pieces from the same duplicate cluster, more than ``max_sources``
    sources, or both sources of a pair in ``apart``. Each shard has about ``shard_size`` pieces and
    leaves a few bins partially filled, so larger shards pack slightly better but use more memory.
    """

    capacity: int = 2048
    max_sources: int = 4
    apart: Sequence[tuple[str | None, str | None]] = ()
    shard_size: int = 2048

    def __post_init__(self):
        if min(self.capacity, self.max_sources, self.shard_size) < 1:
            raise ValueError("capacity, max_sources and shard_size must be positive")


class _Bin(NamedTuple):
    room: int
    number: int
    sources: int
    clusters: int


def plan_packing(
    docs: DataFrame,
    constraints: PackingConstraints = PackingConstraints(),
    cluster: str | None = None,
) -> DataFrame:
    """Assign every word of every document to a sequence, returning one row per piece.

    ``doc_id``, ``copy_no`` and ``piece_no`` identify the piece; ``source``, ``first_word`` and
    ``n_words`` describe it; ``bin_id`` and ``bin_offset`` give its position. ``cluster`` names the
    duplicate cluster column. If it is omitted or its value is null, exact duplicates form a cluster.

    Long texts are split into full-length pieces and a remainder. A null or empty text produces one
    zero-length piece with a null bin. Null sources and IDs are treated as ordinary values.
    Duplicate rows are all packed, in separate bins, and numbered by ``copy_no``. Ties are broken by
    lowest ID and earliest bin, so the result doesn't depend on partitioning. Empty input produces
    empty output. Other columns are ignored.
    """
    first_word = (F.col("piece_no") * constraints.capacity).alias("first_word")
    return _compute_placements(docs, constraints, cluster).select(
        "doc_id",
        "copy_no",
        "piece_no",
        "source",
        first_word,
        "n_words",
        "bin_id",
        "bin_offset",
    )


def pack_sequences(
    docs: DataFrame,
    constraints: PackingConstraints = PackingConstraints(),
    cluster: str | None = None,
) -> DataFrame:
    """Return ``bin_id``, ``n_words``, ``doc_ids`` and ``texts`` for each ``plan_packing`` bin."""

    def split_into_pieces(all_words: Column) -> Column:
        length = F.lit(constraints.capacity)
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_words), F.lit(1)), length)
        return F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(all_words, start, length))
        )

    texts = deduplicate_by_key(
        docs.select(*_packing_key_columns(cluster), text_or_empty().alias("text"))
    )
    pieces = texts.select(
        *KEY_COLUMNS,
        F.posexplode(let(words(text_or_empty()), split_into_pieces)).alias(
            "piece_no", "piece"
        ),
    )
    placed = (
        _compute_placements(docs, constraints, cluster)
        .filter("n_words > 0")
        .join(pieces, [*KEY_COLUMNS, "piece_no"])
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", "piece"))
    )
    return placed.groupBy("bin_id").agg(
        F.sum("n_words").alias("n_words"),
        sorted_pieces.doc_id.alias("doc_ids"),
        sorted_pieces.piece.alias("texts"),
    )


def pack_best_fit(
    pieces: Iterable[tuple[int, Hashable, Hashable]], constraints: PackingConstraints
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each ``(size, source, cluster)`` piece."""
    source_bits: dict[Hashable, int] = {}
    cluster_bits: dict[Hashable, int] = {}
    conflict_masks: dict[Hashable, int] = {}
    for pair in constraints.apart:
        for source, other_source in (pair, pair[::-1]):
            conflict_masks[source] = conflict_masks.get(source, 0) | _get_or_assign_bit(
                source_bits, other_source
            )

    open_bins: list[_Bin] = []
    n_bins = 0
    for size, source, cluster in pieces:
        source_bit = _get_or_assign_bit(source_bits, source)
        cluster_bit = _get_or_assign_bit(cluster_bits, cluster)
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_no, source_mask, cluster_mask = open_bins[index]
            conflicts = cluster_mask & cluster_bit or source_mask & conflict_masks.get(
                source, 0
            )
            if (
                not conflicts
                and (source_mask | source_bit).bit_count() <= constraints.max_sources
            ):
                del open_bins[index]
                break
        else:
            remaining = constraints.capacity
            bin_no = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        if remaining > size:
            updated_bin = _Bin(
                remaining - size,
                bin_no,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            )
            insort(open_bins, updated_bin)
        yield bin_no, constraints.capacity - remaining


def _get_or_assign_bit(bits: dict[Hashable, int], value: Hashable) -> int:
    """Return the value's bit flag within a shard, assigning the next free bit if it has none."""
    return bits.setdefault(value, 1 << len(bits))


def _packing_key_columns(cluster: str | None) -> list[Column]:
    return key_columns("source", cluster) if cluster else key_columns("source")


def _compute_placements(
    docs: DataFrame, constraints: PackingConstraints, cluster: str | None
) -> DataFrame:
    pieces = materialise(_pieces(docs, constraints.capacity, cluster))
    non_empty = pieces.filter("n_words > 0")
    n_shards = max(math.ceil(non_empty.count() / constraints.shard_size), 1)
    sharded = non_empty.withColumn(
        "shard", F.pmod(F.xxhash64(*_PIECE_KEY_COLUMNS), F.lit(n_shards))
    )
    null_bin = F.lit(None).cast("long")
    unplaced = pieces.filter("n_words = 0").withColumns(
        {"bin_id": null_bin, "bin_offset": null_bin}
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, constraints, n_shards)

    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, unplaced.schema)
        .unionByName(unplaced)
    )


def _pieces(docs: DataFrame, capacity: int, cluster: str | None) -> DataFrame:
    cluster_cols = [F.col(cluster).cast("string").cast("binary")] if cluster else []
    doc_sizes = docs.select(
        "doc_id",
        *_packing_key_columns(cluster),
        F.col("source").cast("string"),
        F.coalesce(*cluster_cols, text_digest()).alias("cluster"),
        F.size(words(text_or_empty())).cast("long").alias("size"),
    )
    # Count duplicates, then number them in blocks to avoid skew: no task holds all copies of a row.
    blocks = (
        doc_sizes.groupBy(*doc_sizes.columns)
        .count()
        .selectExpr(
            "*", f"explode(sequence(0, count - 1, {_COPIES_PER_BLOCK})) AS block"
        )
    )
    copies = blocks.repartition(*KEY_COLUMNS, "block").selectExpr(
        "*",
        f"explode(sequence(block, least(block + {_COPIES_PER_BLOCK}, count) - 1)) AS copy_no",
    )
    pieces = copies.selectExpr(
        "*", f"explode(sequence(0, greatest(size - 1, 0) div {capacity})) AS piece_no"
    )
    n_words = f"least(size - piece_no * {capacity}, {capacity}) AS n_words"
    return pieces.selectExpr(
        "doc_id", *_PIECE_KEY_COLUMNS, "source", "cluster", n_words
    )


def _pack_shard(
    shard: pa.Table, constraints: PackingConstraints, n_shards: int
) -> pa.Table:
    shard = shard.sort_by(
        [
            ("n_words", "descending"),
            *((name, "ascending") for name in _PIECE_KEY_COLUMNS),
        ]
    )
    pieces = zip(
        *(shard[name].to_pylist() for name in ("n_words", "source", "cluster"))
    )
    bin_numbers, offsets = zip(*pack_best_fit(pieces, constraints))
    shard_no = shard["shard"][0].as_py()
    bin_ids = pa.array([bin_no * n_shards + shard_no for bin_no in bin_numbers])
    placed = shard.drop_columns("shard").append_column("bin_id", bin_ids)
    return placed.append_column("bin_offset", pa.array(offsets))
