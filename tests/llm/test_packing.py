import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from groveline.llm import queries
from groveline.llm.near_duplicates import with_duplicate_clusters
from groveline.llm.packing import (
    PackingConstraints,
    pack_best_fit,
    plan_packing,
    pack_sequences,
)
from groveline.sources.tables import table_path
from tests.llm.corpus import (
    make_doc,
    make_documents_df,
    replace_words,
    make_docs,
    make_edge_case_docs,
    make_random_text,
    collect_rows,
    words,
)
from tests.support import assert_same_rows, read_stored_rows

RULES = PackingConstraints(
    capacity=100, max_sources=2, apart=[("a", "b"), ("c", None)], shard_size=300
)
PIECES = st.tuples(
    st.integers(1, 100), st.sampled_from([*"abcd", None]), st.integers(0, 6)
)
ROWS = [
    *make_edge_case_docs(),
    *(
        make_doc(
            n,
            make_random_text(n, random.Random(n).randint(1, 250)),
            source="abcd"[n % 4],
        )
        for n in range(300)
    ),
    *make_docs(["one short text"] * 150, first_id=1000),
]


def satisfies_rules(pieces: list[tuple], constraints: PackingConstraints) -> bool:
    sizes, sources, clusters = zip(*pieces)
    return (
        sum(sizes) <= constraints.capacity
        and len(set(sources)) <= constraints.max_sources
        and len(set(clusters)) == len(clusters)
        and not any(set(pair) <= set(sources) for pair in constraints.apart)
    )


def group_by_bin(placements: list[dict]) -> list[list[dict]]:
    bins = defaultdict(list)
    for piece in placements:
        bins[piece["bin_id"]].append(piece)
    assert all(piece["n_words"] == 0 for piece in bins.pop(None, []))
    for pieces in bins.values():
        pieces.sort(key=lambda piece: piece["bin_offset"])
        end_offsets = list(accumulate(piece["n_words"] for piece in pieces))
        assert [piece["bin_offset"] for piece in pieces] == [0, *end_offsets[:-1]]
    return list(bins.values())


@settings(deadline=None)
@given(st.lists(PIECES))
def test_best_fit_assigns_each_piece_to_fullest_compatible_bin(pieces):
    bins = []
    for piece, placement in zip(pieces, pack_best_fit(pieces, RULES), strict=True):
        candidates = [
            (bin_id, sum(size for size, _, _ in bin_pieces))
            for bin_id, bin_pieces in enumerate([*bins, []])
            if satisfies_rules([*bin_pieces, piece], RULES)
        ]
        assert placement == max(candidates, key=lambda candidate: candidate[1])
        bins += [[]] * (placement[0] == len(bins))
        bins[placement[0]].append(piece)


def test_edge_case_packing_satisfies_constraints_regardless_of_partitioning(spark):
    placements = collect_rows(plan_packing(make_documents_df(spark, ROWS, 1), RULES))
    assert_same_rows(
        collect_rows(plan_packing(make_documents_df(spark, ROWS[::-1], 7), RULES)),
        placements,
    )
    first_piece_counts = Counter(
        piece["doc_id"] for piece in placements if piece["piece_no"] == 0
    )
    assert first_piece_counts == Counter(row["doc_id"] for row in ROWS)
    assert sorted(
        piece["copy_no"] for piece in placements if piece["doc_id"] == -7
    ) == [0, 1]
    for pieces in group_by_bin(placements):
        piece_tuples = [
            (p["n_words"], p["source"], min(p["doc_id"] or 0, 1000)) for p in pieces
        ]
        assert satisfies_rules(piece_tuples, RULES)


def test_sequences_contain_every_word_exactly_once(spark):
    expected = Counter(
        (row["doc_id"], " ".join(tokens[start : start + 100]))
        for row in ROWS
        for tokens in [words(row["text"])]
        for start in range(0, len(tokens), 100)
    )
    sequences = pack_sequences(make_documents_df(spark, ROWS), RULES).collect()
    assert (
        Counter(piece for row in sequences for piece in zip(row.doc_ids, row.texts))
        == expected
    )
    assert all(
        len(words(" ".join(row.texts))) == row.n_words <= 100 for row in sequences
    )


def test_documents_in_same_custom_cluster_get_separate_bins(spark):
    docs_df = make_documents_df(
        spark, make_docs(make_random_text(seed, 5) for seed in range(60))
    )
    bins = group_by_bin(
        collect_rows(
            plan_packing(
                docs_df.withColumn("group", F.col("doc_id") % 3), RULES, "group"
            )
        )
    )
    assert [sorted(piece["doc_id"] % 3 for piece in pieces) for pieces in bins] == [
        [0, 1, 2]
    ] * 20


def test_empty_input_returns_no_rows(spark):
    assert plan_packing(make_documents_df(spark, [])).count() == 0


def test_query_assigns_near_duplicates_to_separate_bins(spark, tmp_path):
    near_duplicates = make_docs(
        replace_words(make_random_text("original", 200), i) for i in range(10, 70, 10)
    )
    rows = [*near_duplicates, *make_edge_case_docs()]
    make_documents_df(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    placements = collect_rows(queries.sequence_packing(spark, str(tmp_path)))
    bin_ids = {
        piece["bin_id"]
        for piece in placements
        if piece["doc_id"] in range(len(near_duplicates))
    }
    assert len(bin_ids) == len(near_duplicates)
    n_words = sum(len(words(row["text"])) for row in rows)
    assert sum(piece["n_words"] for piece in placements) == n_words


def test_near_duplicate_clusters_do_not_depend_on_ids(spark):
    text_a = make_random_text("one", 200)
    text_b = make_random_text("other", 200)
    rows = [
        make_doc(None, text_a),
        make_doc(None, text_a),
        make_doc(None, replace_words(text_a, 9)),
        make_doc(None, text_b),
    ]
    clustered_rows = collect_rows(
        with_duplicate_clusters(make_documents_df(spark, rows), "class")
    )
    assert sorted(Counter(row.pop("class") for row in clustered_rows).values()) == [
        1,
        3,
    ]
    assert_same_rows(clustered_rows, rows)


def test_query_achieves_high_packing_efficiency(spark, medium_dir):
    n_words = sum(
        len(words(row["text"])) for row in read_stored_rows(medium_dir, "documents")
    )
    placements = collect_rows(queries.sequence_packing(spark, medium_dir))
    assert sum(piece["n_words"] for piece in placements) == n_words
    assert n_words / (2048 * len(group_by_bin(placements))) > 0.95
