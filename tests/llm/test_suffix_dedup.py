import hashlib
import random
import re
from collections import Counter
from itertools import compress, pairwise
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groveline.llm import queries
from groveline.llm.suffix_dedup import remove_repeated_bytes
from groveline.llm.suffix_sort import SHALLOW_DEPTH, build_suffix_array
from tests.llm.corpus import (
    make_doc,
    make_documents_df,
    make_docs,
    make_edge_case_docs,
    make_random_text,
    collect_rows,
)
from tests.support import assert_same_rows, read_stored_rows


def deduplicate_brute_force(rows: list[dict], min_length: int) -> list[dict]:
    def hash_windows(data: bytes):
        return (
            hash(data[offset : offset + min_length])
            for offset in range(len(data) - min_length + 1)
        )

    texts = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    hash_counts = Counter(
        window_hash for _, data in set(texts) for window_hash in hash_windows(data)
    )
    results = []
    for doc_id, data in texts:
        keep_mask = bytearray(b"\1" * len(data))
        for offset, window_hash in enumerate(hash_windows(data)):
            if hash_counts[window_hash] > 1:
                keep_mask[offset : offset + min_length] = bytes(min_length)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\0+", keep_mask)
        ]
        kept_bytes = bytes(compress(data, keep_mask))
        results.append(
            {"doc_id": doc_id, "n_bytes": len(data), "spans": spans, "kept": kept_bytes}
        )
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"a" * SHALLOW_DEPTH]), max_size=25
    )
)
def test_deep_shallow_sort_orders_all_suffixes(parts):
    data = b"".join(parts)
    suffixes = [data[offset:] for offset in range(len(data) + 1)] * 2
    suffix_array, lcp_array = build_suffix_array(suffixes)
    assert sorted(suffix_array) == list(range(len(suffixes)))
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)
    assert list(lcp_array) == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(sorted(suffixes))),
    ]


def test_edge_case_rows_and_boundary_repeats_match_brute_force(spark):
    passage = make_random_text("passage", 400)
    texts = [
        *(f"{delimiter}{passage[:399]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[500:900]}{delimiter}" for delimiter in "34"),
        passage[1000:1200],
        passage[1200:1400],
        passage[1000:1400],
        f"{passage[1500:1950]} and again {passage[1500:1950]}",
        *(f"{letter}{make_random_text('cut', 90)}{letter}" for letter in "éè"),
        "x" * 400,
        "y" * 401,
        f"start {'ab ' * 200_000}end",
        make_random_text("long", 60_000)[261_900:262_500],
    ]
    rows = [
        *make_edge_case_docs(),
        *make_docs(texts),
        make_doc(None, make_random_text("twice", 90)),
    ]
    assert_same_rows(
        collect_rows(remove_repeated_bytes(make_documents_df(spark, rows))),
        deduplicate_brute_force(rows, 400),
    )


@pytest.mark.parametrize("bucket_size", [1024, 12])
def test_overlapping_repeats_match_brute_force_including_oversized_buckets(
    spark, bucket_size
):
    rng = random.Random(3)
    parts = [
        *(make_random_text(seed, rng.randint(1, 8), "abé") for seed in range(25)),
        "a" * 30,
        "ab" * 20,
    ]
    rows = make_docs(
        "".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(200)
    )
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows), 60, 8, bucket_size
    )
    assert_same_rows(collect_rows(result_df), deduplicate_brute_force(rows, 60))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in deduplicate_brute_force(
            read_stored_rows(small_dir, "documents"), 400
        )
    ]
    assert_same_rows(collect_rows(queries.repeated_bytes(spark, small_dir)), expected)
