"""Byte-level deduplication that uses suffix arrays to remove all long repeated substrings.

The suffix array is sparse: it contains only suffixes that start at an anchor (see ``stretches``),
and Spark partitions it by anchor. Two windows are identical if their anchors are at the same offset
and their bytes match both before the anchor and from the anchor on. Each bucket therefore sorts its
suffixes and the reversed prefixes that precede them. Windows in the same interval of both arrays
match byte for byte; hashes are used only for partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from groveline.llm import text_arrays as arrays
from groveline.llm.stretches import (
    BUCKET_SIZE,
    SPANS_TYPE,
    NextPassSegments,
    Spans,
    Symbols,
    merge_spans,
    with_duplicate_spans,
)
from groveline.llm.suffix_sort import build_suffix_array

_CHUNK_BYTES = 4 << 20
# Each additional pass splits the segments of oversized buckets more finely by this factor.
_REFINEMENT = 20


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 400,
    anchor_length: int = 64,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that occurs more than once in the corpus.

    Returns each row's ``doc_id``, ``n_bytes``, the merged ``spans`` of removed bytes and the
    ``kept`` bytes. All occurrences are matched against the original input and removed, including
    overlapping ones within a text. A span may end inside a multi-byte character; use
    ``make_valid_utf8`` to convert ``kept`` to text. ``anchor_length`` (a multiple of 8) and
    ``bucket_size`` affect only partitioning, not the result.

    Null texts are treated as empty, short texts are unchanged, and long texts are not truncated.
    Rows with the same id and text are treated as one document and each get its result; any other
    copy is a duplicate regardless of its id, including null. Empty input produces empty output.
    Other columns are ignored.
    """
    if anchor_length % 8:
        raise ValueError("anchor_length must be a multiple of 8")
    spans_df = with_duplicate_spans(
        docs, _SuffixArrayStrategy(min_length, anchor_length), bucket_size
    )
    schema = f"doc_id BIGINT, n_bytes BIGINT, spans {SPANS_TYPE}, kept BINARY"
    return spans_df.mapInArrow(_remove_spans, schema)


@dataclass(frozen=True)
class _SuffixArrayStrategy:
    window: int
    anchor_length: int

    def symbols(self, texts: arrays.TextBuffer) -> Symbols:
        def hash_anchors(byte_slice: slice) -> np.ndarray:
            hashes = arrays.mix64(
                arrays.sliding_uint64_view(texts.data[byte_slice]).copy()
            )
            return arrays.hash_windows(hashes, self.anchor_length // 8, step=8)

        return Symbols(texts.offsets, hash_anchors, lambda starts, ends: (starts, ends))

    def examine(
        self, block: pa.RecordBatch, pass_no: int
    ) -> tuple[Spans, NextPassSegments]:
        """Find duplicate spans and split the segments of oversized buckets for the next pass.

        Identical segments are added to the suffix arrays once, weighted by their count.
        """
        encoded = block["content"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        repeat_lengths = block["echo"].to_numpy()
        unique_rows = np.unique(codes, return_index=True)[1]
        weights = np.bincount(codes, 1 + (repeat_lengths > 0))
        anchors = block["anchor"].to_numpy()[unique_rows]
        starts, ends = self._repeated(encoded.dictionary.to_pylist(), anchors, weights)

        rows = np.flatnonzero(ends[codes])
        spans = Spans(
            rows, starts[codes[rows]], ends[codes[rows]] + repeat_lengths[rows]
        )
        is_oversized = block["crowded"].to_numpy(zero_copy_only=False)
        return spans, self._refine(
            block, unique_rows[is_oversized[unique_rows]], pass_no
        )

    def _repeated(
        self, contents: list[bytes], anchors: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte range covered by each segment's duplicate windows.

        The range is contiguous because every window contains the anchor.
        """
        suffixes = [content[pos:] for content, pos in zip(contents, anchors.tolist())]
        reversed_prefixes = [
            content[:pos][::-1] for content, pos in zip(contents, anchors.tolist())
        ]
        lengths = np.array([len(content) for content in contents])
        parent_indices, starts = arrays.explode_indices(lengths - self.window + 1)
        anchor_offsets = anchors[parent_indices] - starts

        keys = anchor_offsets
        for strings, depths in (suffixes, self.window - anchor_offsets), (
            reversed_prefixes,
            anchor_offsets,
        ):
            keys = keys * (len(contents) + 1) + _find_lcp_intervals(
                strings, parent_indices, depths
            )
        group_ids = np.unique(keys, return_inverse=True)[1]
        is_duplicate = np.bincount(group_ids, weights[parent_indices])[group_ids] > 1

        span_starts = lengths.copy()
        span_ends = np.zeros_like(lengths)
        np.minimum.at(span_starts, parent_indices[is_duplicate], starts[is_duplicate])
        np.maximum.at(
            span_ends, parent_indices[is_duplicate], starts[is_duplicate] + self.window
        )
        return span_starts, span_ends

    def _refine(
        self, block: pa.RecordBatch, rows: np.ndarray, pass_no: int
    ) -> NextPassSegments:
        """Split segments at fixed offsets from the anchor, so identical windows stay co-located.

        All windows in a sub-segment share a substring longer than the current anchor, which becomes
        the new anchor.
        """
        width = (self.window - self.anchor_length) // _REFINEMENT ** (pass_no + 1) + 1
        data, offsets = arrays.from_column(block["content"])
        anchors = block["anchor"].to_numpy()
        last_windows = np.diff(offsets) - self.window
        min_steps = (anchors[rows] - last_windows[rows]) // width
        parent_indices, steps = arrays.explode_indices(
            anchors[rows] // width - min_steps + 1
        )
        rows = rows[parent_indices]
        new_anchors = anchors[rows] - (min_steps[parent_indices] + steps) * width
        starts = np.maximum(new_anchors - width + 1, 0)
        ends = np.minimum(new_anchors, last_windows[rows]) + self.window
        base = offsets[rows]
        buckets = arrays.hash_ranges(
            data, base + new_anchors, base + new_anchors + self.window - width + 1
        )
        contents = arrays.slice_ranges(data, base + starts, base + ends)
        return NextPassSegments(rows, starts, new_anchors - starts, buckets, contents)


def _find_lcp_intervals(
    suffixes: list[bytes], indices: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Return the LCP interval id for each suffix index and depth (prefix length in bytes)."""
    order, lcp = build_suffix_array(suffixes)
    all_depths = np.arange(depths.min(), depths.max() + 1)
    intervals = np.cumsum(lcp[:, None] < all_depths, axis=0, dtype=np.int32)
    return intervals[np.argsort(order)[indices], depths - all_depths[0]]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "content", _CHUNK_BYTES):
        data, offsets = arrays.from_column(chunk["content"])
        spans, keep_mask, kept_offsets = merge_spans(chunk["spans"], offsets)
        kept = arrays.to_column(arrays.TextBuffer(data[keep_mask], kept_offsets))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": kept,
            }
        )
