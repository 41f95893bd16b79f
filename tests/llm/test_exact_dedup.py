import hashlib
import re
from collections import defaultdict

import pytest

from groveline.llm import queries
from groveline.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from groveline.llm.sql import get_statement
from groveline.llm.staging import materialise
from tests.llm.corpus import (
    assert_no_python_udfs,
    assert_matches_sql,
    make_doc,
    make_documents_df,
    make_docs,
    make_edge_case_docs,
    collect_rows,
)
from tests.support import assert_same_rows, get_physical_plan

ROWS = [
    *make_edge_case_docs(),
    *make_docs(["a b", "a\t\n b", " a b", "a b ", "A b", "a b", "ab", "\n a  b"]),
    *make_docs(["the same"] * 300, first_id=100),
    make_doc(None, "a b"),
]


def group_duplicates(rows: list[dict]) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    ):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "")].append(row)
    return groups


@pytest.mark.parametrize("n_loads", [1, 3])
def test_find_exact_duplicates_matches_brute_force(spark, n_loads):
    expected = [
        {
            "doc_id": row["doc_id"],
            "keep_id": group[0]["doc_id"],
            "group_size": len(group),
            "kept": rank == 0,
            "digest": hashlib.sha256(text.encode()).digest(),
        }
        for text, group in group_duplicates(ROWS).items()
        for rank, row in enumerate(group)
    ]
    result_df = find_exact_duplicates(make_documents_df(spark, ROWS), n_loads=n_loads)
    assert_no_python_udfs(result_df)
    assert_same_rows(collect_rows(result_df), expected)


def test_deduplication_preserves_all_columns(spark):
    deduplicated_df = drop_exact_duplicates(make_documents_df(spark, ROWS))
    assert_same_rows(
        collect_rows(deduplicated_df),
        [group[0] for group in group_duplicates(ROWS).values()],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, []), n_loads=2).count() == 0


def test_index_persists_across_sessions_reruns_and_compaction(spark, tmp_path):
    def run_dedup(rows: list[dict], index: DigestIndex) -> dict:
        results = find_exact_duplicates(
            make_documents_df(index.spark, rows), index
        ).collect()
        return {row.doc_id: (row.keep_id, row.kept) for row in results}

    run_dedup(
        make_docs(["old", "older"], 10),
        DigestIndex(spark, tmp_path / "index", n_buckets=4),
    )
    reopened_index = DigestIndex(spark.newSession(), tmp_path / "index", n_buckets=99)
    new_docs = make_docs(["old", "new", "new"])
    expected = {0: (10, False), 1: (1, True), 2: (1, False)}
    assert run_dedup(new_docs, reopened_index) == expected

    compacted_index = reopened_index.compacted(tmp_path / "compact")
    assert run_dedup(new_docs, compacted_index) == expected
    assert (compacted_index.n_buckets, compacted_index.entries().count()) == (4, 3)


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    digests_df = spark.range(50).selectExpr(
        "unhex(sha2(string(id), 256)) digest", "id keep_id"
    )
    entries_df = materialise(digests_df)
    index = DigestIndex(spark, tmp_path / "index", n_buckets=5)
    index.add(entries_df.filter("keep_id < 20"))
    unseen_df = index.unseen(entries_df)
    plan = get_physical_plan(unseen_df)
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert unseen_df.count() == 30


def test_query_matches_sql(spark, medium_dir):
    result_df = queries.exact_copies(spark, medium_dir)
    assert_matches_sql(result_df, get_statement("first_of_equal_texts"), medium_dir)
