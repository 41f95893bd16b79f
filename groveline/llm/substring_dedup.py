"""Word-level substring deduplication by super-k-mer partitioning, keeping the first occurrence.

Consecutive word windows that share a minimiser form a super-k-mer, which is shuffled to that
minimiser's bucket as one packed string (see ``stretches``). There the words are dictionary-encoded,
and sorting the encoded windows groups duplicates with the earliest occurrence first.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from groveline.llm import text_arrays as arrays
from groveline.llm.documents import KEY_COLUMNS
from groveline.llm.stretches import (
    BUCKET_SIZE,
    SPANS_TYPE,
    NextPassSegments,
    Spans,
    Symbols,
    merge_spans,
    with_duplicate_spans,
)

_CHUNK_BYTES = 1 << 20


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    minimiser: int = 6,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position, and matched against the original
    input. Returns each row's ``doc_id``, ``n_words``, the merged ``spans`` of removed words, and
    the ``kept`` words joined by spaces. ``minimiser`` (a length in words) and ``bucket_size``
    affect only partitioning, not the result.

    Null texts have no words, texts shorter than a window keep all their words, and long texts are
    not truncated. Null ids sort last, and different texts with the same id are ordered by a hash.
    Rows with the same id and text are treated as one document and each get its result. Empty input
    produces empty output. Other columns are ignored.
    """
    spans_df = with_duplicate_spans(
        docs, _SuperKmerStrategy(window, minimiser), bucket_size
    )
    schema = f"doc_id BIGINT, n_words BIGINT, spans {SPANS_TYPE}, kept STRING"
    return spans_df.mapInArrow(_remove_spans, schema)


@dataclass(frozen=True)
class _SuperKmerStrategy:
    window: int
    anchor_length: int

    def symbols(self, texts: arrays.TextBuffer) -> Symbols:
        starts, ends, offsets = arrays.find_word_boundaries(texts)
        hashes = arrays.hash_ranges(texts.data, starts, ends)
        return Symbols(
            offsets,
            lambda word_slice: arrays.hash_windows(
                hashes[word_slice], self.anchor_length
            ),
            lambda start_indices, end_indices: (
                starts[start_indices],
                ends[end_indices - 1],
            ),
        )

    def examine(
        self, block: pa.RecordBatch, pass_no: int
    ) -> tuple[Spans, NextPassSegments]:
        """Find duplicate spans and forward first occurrences in oversized buckets to the next pass.

        Each forwarded window becomes its own segment, keyed by a hash of all its words.
        """
        texts = arrays.from_column(block["content"])
        words = arrays.find_word_boundaries(texts)
        n_windows = np.diff(words.offsets) - self.window + 1
        corpus_order = np.lexsort(
            [block[name].to_numpy() for name in reversed([*KEY_COLUMNS, "first"])]
        )
        parent_indices, starts = arrays.explode_indices(n_windows[corpus_order])
        rows = corpus_order[parent_indices]
        positions = words.offsets[rows] + starts
        is_duplicate = self._follows_its_equal(
            arrays.word_column(texts, words), positions
        )

        needs_next_pass = (
            ~is_duplicate & block["crowded"].to_numpy(zero_copy_only=False)[rows]
        )
        spans = self._spans(
            rows, starts, is_duplicate, n_windows, block["echo"].to_numpy()
        )
        return spans, self._singly(
            texts, words, rows[needs_next_pass], starts[needs_next_pass]
        )

    def _follows_its_equal(self, words: pa.Array, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the windows at ``positions`` that duplicate one listed earlier."""
        codes = words.dictionary_encode().indices.to_numpy()
        windows = sliding_window_view(codes, self.window)[positions]
        windows = windows.view(f"S{windows.strides[0]}").ravel()
        order = np.argsort(windows, kind="stable")
        windows = windows[order]
        is_duplicate = np.zeros(len(positions), bool)
        is_duplicate[order[1:]] = windows[1:] == windows[:-1]
        return is_duplicate

    def _spans(
        self,
        rows: np.ndarray,
        starts: np.ndarray,
        is_duplicate: np.ndarray,
        n_windows: np.ndarray,
        repeat_lengths: np.ndarray,
    ) -> Spans:
        """Return word spans for runs of duplicate windows and periodic repeats of super-k-mers."""
        continues_run = is_duplicate & np.roll(is_duplicate, 1) & (starts > 0)
        is_start = is_duplicate & ~continues_run
        is_end = is_duplicate & ~np.roll(continues_run, -1)
        periodic_rows = np.flatnonzero(repeat_lengths)
        last_windows = np.append(
            starts[is_end], n_windows[periodic_rows] + repeat_lengths[periodic_rows] - 1
        )
        first_windows = np.append(starts[is_start], n_windows[periodic_rows])
        return Spans(
            np.append(rows[is_start], periodic_rows),
            first_windows,
            last_windows + self.window,
        )

    def _singly(
        self,
        texts: arrays.TextBuffer,
        words: arrays.WordBoundaries,
        rows: np.ndarray,
        starts: np.ndarray,
    ) -> NextPassSegments:
        word_indices = (words.offsets[rows] + starts)[:, None] + np.arange(self.window)
        byte_starts = words.starts[word_indices]
        byte_ends = words.ends[word_indices]
        hashes = arrays.hash_ranges(texts.data, byte_starts.ravel(), byte_ends.ravel())
        buckets = arrays.hash_windows(hashes, self.window)[:: self.window].copy()
        contents = arrays.slice_ranges(texts.data, byte_starts[:, 0], byte_ends[:, -1])
        return NextPassSegments(rows, starts, np.zeros_like(starts), buckets, contents)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "content", _CHUNK_BYTES):
        texts = arrays.from_column(chunk["content"])
        words = arrays.find_word_boundaries(texts)
        spans, keep_mask, kept_offsets = merge_spans(chunk["spans"], words.offsets)
        kept_words = arrays.word_column(texts, words, keep_mask)
        kept = pa.ListArray.from_arrays(kept_offsets.astype(np.int32), kept_words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(words.offsets),
                "spans": spans,
                "kept": pc.binary_join(kept, b" ").view(pa.string()),
            }
        )
