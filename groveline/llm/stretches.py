"""Minimiser partitioning that co-locates identical windows without shuffling them individually.

A window's anchor is its minimiser: the leftmost fixed-length substring with the smallest hash.
Identical windows have identical anchors. Consecutive windows usually share an anchor and are
shuffled to its bucket as a single string, called a segment. Symbols may be bytes or words, and each
operator supplies a strategy for sorting a bucket.

Anchors are counted first, so segments in singleton buckets are never shuffled. Oversized buckets
are salted into sub-buckets of bounded size. Each sub-bucket finds its local duplicates and forwards
one representative of its windows, under a finer key, for comparison with the other sub-buckets in
the next pass.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveline.functions.arrays import make_slices
from groveline.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    to_keyed_bytes,
    let,
    text_or_empty,
)
from groveline.llm.staging import materialise
from groveline.llm.text_arrays import (
    TextBuffer,
    iter_chunks,
    sizes_to_offsets,
    from_column,
)

BUCKET_SIZE = 1024
SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"

_CHUNK_BYTES = 1 << 18
_BLOCK_ROWS = 2048
_SEGMENT_COLUMNS = ["bucket", "first", "anchor", "echo", "offset", "length"]
_RESULT_COLUMNS = ["first", "end", "bucket", "anchor"]


class Symbols(NamedTuple):
    """Texts as one concatenated symbol sequence, where text ``i`` starts at symbol ``offsets[i]``.

    ``hash_anchors`` hashes every candidate anchor in a symbol range, and ``byte_ranges`` converts
    symbol ranges to byte ranges.
    """

    offsets: np.ndarray
    hash_anchors: Callable[[slice], np.ndarray]
    byte_ranges: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Spans(NamedTuple):
    """Symbol ranges, each relative to the segment or text in its row."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class NextPassSegments(NamedTuple):
    """Shorter segments for the next pass, each sliced from the segment in its row."""

    rows: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    buckets: np.ndarray
    contents: pa.Array


class DedupStrategy(Protocol):
    """Interface implemented by each deduplication operator. Lengths are in symbols."""

    window: int
    anchor_length: int

    def symbols(self, texts: TextBuffer) -> Symbols:
        """Tokenise the texts into this strategy's symbols."""

    def examine(
        self, block: pa.RecordBatch, pass_no: int
    ) -> tuple[Spans, NextPassSegments]:
        """Return a block's duplicate spans and the next-pass segments of its ``crowded`` buckets.

        The block contains only complete buckets. For each segment, ``content`` holds its bytes,
        ``first`` its position in the document and ``anchor`` the anchor's position in the segment.
        In periodic text, consecutive copies of a segment extend ``echo`` symbols past its end.
        """


def with_duplicate_spans(
    docs: DataFrame, strategy: DedupStrategy, bucket_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``content`` and unmerged ``spans`` found by ``strategy``."""
    if bucket_size < 2 or not 0 < strategy.anchor_length <= strategy.window:
        raise ValueError("a bucket must hold two stretches, and a window its anchor")
    segments_df = _find_candidate_segments(to_keyed_bytes(docs), strategy)
    span_dfs = []
    for pass_no in count():
        results_df = materialise(_run_pass(segments_df, strategy, pass_no, bucket_size))
        span_dfs.append(results_df.filter("bucket IS NULL"))
        next_pass_df = results_df.filter("bucket IS NOT NULL")
        if next_pass_df.isEmpty():
            break
        segments_df = _drop_singleton_buckets(
            next_pass_df.withColumn("echo", F.lit(0).cast("long"))
        )
    span = F.struct(F.col("first").alias("start"), "end")
    spans_df = (
        reduce(DataFrame.union, span_dfs)
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set(span).alias("spans"))
    )
    content = text_or_empty().cast("binary").alias("content")
    texts_df = docs.select(F.col("doc_id").cast("long"), *key_columns(), content)
    return texts_df.join(spans_df, KEY_COLUMNS, "left").drop(*KEY_COLUMNS)


def merge_spans(
    span_lists: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge each text's overlapping or adjacent spans.

    Returns the merged spans, a mask of the symbols outside them, and the per-text offsets of those
    symbols.
    """
    rows = span_lists.value_parent_indices().to_numpy()
    spans = span_lists.flatten()
    # Leave a one-symbol gap between texts so spans never merge across text boundaries.
    base = offsets[rows] + rows
    starts = np.sort(base + spans.field("start").to_numpy())
    ends = np.sort(base + spans.field("end").to_numpy())
    is_start = np.ones(len(rows), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    rows = rows[is_start]
    base = base[is_start]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]

    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    merged = pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"])
    boundaries = np.column_stack([starts - rows, ends - rows]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=offsets[-1])
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    kept_offsets = offsets - sizes_to_offsets(ends - starts)[span_offsets]
    return (
        pa.ListArray.from_arrays(span_offsets.astype(np.int32), merged),
        keep_mask,
        kept_offsets,
    )


def _find_candidate_segments(texts_df: DataFrame, strategy: DedupStrategy) -> DataFrame:
    """Return the segments that may contain duplicates, found by shuffling only their positions."""

    def locate_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "content", _CHUNK_BYTES):
            yield from _locate_segments(chunk, strategy)

    def attach_content(content: Column) -> Column:
        return F.transform(
            "places",
            lambda pos: pos.withField(
                "content", F.substring(content, pos.offset + 1, pos.length)
            ),
        )

    positions_df = _drop_singleton_buckets(
        texts_df.mapInArrow(
            locate_in_batches, _build_bigint_schema(*KEY_COLUMNS, *_SEGMENT_COLUMNS)
        )
    )
    per_text_df = positions_df.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct(*_SEGMENT_COLUMNS, "size")).alias("places")
    )
    candidates_df = texts_df.dropDuplicates(KEY_COLUMNS).join(
        materialise(per_text_df), KEY_COLUMNS
    )
    return candidates_df.select(
        *KEY_COLUMNS, F.inline(let(F.col("content"), attach_content))
    )


def _drop_singleton_buckets(segments_df: DataFrame) -> DataFrame:
    """Drop single-segment buckets and add the bucket ``size``. Periodic segments count twice."""
    sizes_df = segments_df.groupBy("bucket").agg(
        F.expr("sum(if(echo > 0, 2, 1)) AS size")
    )
    return segments_df.join(materialise(sizes_df.filter("size > 1")), "bucket")


def _locate_segments(
    chunk: pa.RecordBatch, strategy: DedupStrategy
) -> Iterator[pa.RecordBatch]:
    """Yield the segment positions for a chunk of texts, scanning long texts slice by slice."""
    texts = from_column(chunk["content"])
    offsets, hash_anchors, byte_ranges = strategy.symbols(texts)
    data = texts.data.tobytes()
    overlap = strategy.window - 1
    for base in range(0, offsets[-1] - overlap, _CHUNK_BYTES):
        hashes = hash_anchors(slice(base, base + _CHUNK_BYTES + overlap))
        argmins = _sliding_window_argmin(
            hashes, strategy.window - strategy.anchor_length + 1
        )
        is_start = np.append(True, argmins[1:] != argmins[:-1])
        is_start[
            offsets[(offsets >= base) & (offsets < base + len(argmins))] - base
        ] = True
        starts = base + np.flatnonzero(is_start)
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], base + len(argmins)) + overlap, offsets[rows + 1]
        )
        has_full_window = ends - starts > overlap
        if not has_full_window.any():
            continue
        rows, starts, ends = (
            rows[has_full_window],
            starts[has_full_window],
            ends[has_full_window],
        )
        anchors = argmins[starts - base].astype(np.int64)
        buckets = hashes[anchors].view(np.int64)
        byte_starts, byte_ends = byte_ranges(starts, ends)

        is_run_start = np.append(True, buckets[1:] != buckets[:-1])
        for i in np.flatnonzero(~is_run_start):
            matches_prev = (
                data[byte_starts[i] : byte_ends[i]]
                == data[byte_starts[i - 1] : byte_ends[i - 1]]
            )
            is_run_start[i] = not matches_prev or rows[i] != rows[i - 1]
        run_starts = np.flatnonzero(is_run_start)
        rows = rows[run_starts]
        columns = {
            "bucket": buckets[run_starts],
            "first": starts[run_starts] - offsets[rows],
            "anchor": base + anchors[run_starts] - starts[run_starts],
            "echo": ends[np.roll(is_run_start, -1)] - ends[run_starts],
            "offset": byte_starts[run_starts] - texts.offsets[rows],
            "length": byte_ends[run_starts] - byte_starts[run_starts],
        }
        yield pa.record_batch(
            {name: chunk[name].take(rows) for name in KEY_COLUMNS} | columns
        )


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    packed = hashes >> 32 << 32
    packed |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        packed = np.minimum(packed[:-shift], packed[shift:])
        covered += shift
    return packed.astype(np.uint32)


def _run_pass(
    segments_df: DataFrame, strategy: DedupStrategy, pass_no: int, bucket_size: int
) -> DataFrame:
    """Run one pass, returning duplicate spans (null ``bucket``) and segments for the next pass."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_bucket(batches):
            spans, next_pass = strategy.examine(block, pass_no)
            ends = block["first"].to_numpy()[spans.rows] + spans.ends
            yield _build_result_batch(block, spans, end=ends)
            buckets = next_pass.buckets.view(np.int64)
            yield _build_result_batch(
                block,
                next_pass,
                bucket=buckets,
                anchor=next_pass.anchors,
                content=next_pass.contents,
            )

    salt = f"pmod(xxhash64({pass_no}, id, variant, first), (size - 1) div {bucket_size} + 1)"
    salted_df = segments_df.selectExpr(
        f"xxhash64(bucket, {salt}) AS bucket",
        f"size > {bucket_size} AS crowded",
        *KEY_COLUMNS,
        "first",
        "anchor",
        "echo",
        "content",
    )
    sorted_df = salted_df.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_df.mapInArrow(
        process_partition,
        f"{_build_bigint_schema(*KEY_COLUMNS, *_RESULT_COLUMNS)}, content BINARY",
    )


def _build_result_batch(
    block: pa.RecordBatch, result: Spans | NextPassSegments, **overrides
) -> pa.RecordBatch:
    columns = {name: block[name].take(result.rows) for name in KEY_COLUMNS}
    columns |= {
        name: pa.nulls(len(result.rows), pa.int64()) for name in _RESULT_COLUMNS
    }
    columns["first"] = block["first"].to_numpy()[result.rows] + result.starts
    columns["content"] = pa.nulls(len(result.rows), pa.binary())
    return pa.record_batch(columns | overrides)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by bucket into bounded-size blocks without splitting any bucket."""
    remainder = []
    for batch in batches:
        for row_slice in make_slices(len(batch), _BLOCK_ROWS):
            rows = pa.concat_batches([*remainder, batch[row_slice]])
            buckets = rows["bucket"].to_numpy()
            last_bucket_start = np.searchsorted(buckets, buckets[-1])
            if last_bucket_start:
                yield rows[:last_bucket_start]
            remainder = [rows[last_bucket_start:]]
    yield from remainder


def _build_bigint_schema(*names: str) -> str:
    return ", ".join(f"{name} BIGINT" for name in names)
