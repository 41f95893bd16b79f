import math
import zlib
from collections import Counter, defaultdict
from statistics import mean

import pytest
import regex

from groveline.llm import language, queries
from groveline.llm.language import fit_profile, detect_languages, filter_by_language
from tests.llm.corpus import (
    make_doc,
    make_documents_df,
    make_docs,
    make_edge_case_docs,
    make_random_text,
    collect_rows,
)
from tests.support import assert_same_rows, read_stored_rows

TRAINING_DOCS = [
    *make_docs(
        (make_random_text(seed, 60, "abcdefg") for seed in range(10)), lang="one"
    ),
    *make_docs(
        (make_random_text(seed, 60, "efgtuüß") for seed in range(10)), 10, lang="two"
    ),
    make_doc(20, make_random_text("unlabelled", 50, "xyz"), lang=None),
    make_doc(21, None, lang="three"),
]


@pytest.fixture(scope="module")
def profile(spark):
    return fit_profile(make_documents_df(spark, TRAINING_DOCS))


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}+", (text or "").lower())


def get_backoff_levels(word: str) -> list[list[str]]:
    padded = f" {word} "
    ngrams = (
        [padded[i : i + n] for i in range(len(padded) - n + 1)] for n in (5, 4, 3, 2)
    )
    return [[word], *ngrams, list(word)]


def predict_languages_reference(rows: list[dict]) -> list[dict]:
    counts = defaultdict(Counter)
    for row in TRAINING_DOCS[:20]:
        for word in tokenize_words(row["text"]):
            for level, features in enumerate(get_backoff_levels(word)):
                counts[level, row["lang"]].update(features)
    feature_costs = defaultdict(dict)
    for (level, lang), feature_counts in counts.items():
        total = feature_counts.total()
        for feature, n in feature_counts.items():
            feature_costs[level, feature][lang] = -math.log10(n / total)
    penalty = 1 + max(
        cost for costs in feature_costs.values() for cost in costs.values()
    )

    def compute_cost(word: str, lang: str) -> float:
        for level, features in enumerate(get_backoff_levels(word)):
            if matches := [
                feature_costs[level, feature]
                for feature in features
                if (level, feature) in feature_costs
            ]:
                return sum(costs.get(lang, penalty) for costs in matches) / len(matches)
        return 0.0

    def predict(tokens: list[str]) -> tuple[str, float]:
        if not tokens:
            return "und", 0.0
        costs = {
            lang: [compute_cost(word, lang) for word in tokens]
            for lang in ("one", "two")
        }
        likelihoods = {lang: 10 ** -mean(values) for lang, values in costs.items()}
        best_lang = max(likelihoods, key=likelihoods.get)
        return best_lang, likelihoods[best_lang] / sum(likelihoods.values()) * mean(
            map(bool, costs[best_lang])
        )

    return [(row["doc_id"], *predict(tokenize_words(row["text"]))) for row in rows]


def test_predictions_match_reference_backoff_model(spark, profile):
    alphabets = ("abcd", "TUÜ", "efg", "aüx.,1")
    unseen_texts = [
        make_random_text(seed, 8, alphabet) for alphabet in alphabets for seed in "pq"
    ]
    rows = [
        *make_edge_case_docs(),
        *TRAINING_DOCS,
        *make_docs([*unseen_texts, "1 2 3 ?!", "字字 字"], 100),
    ]

    def sort_key(prediction):
        return prediction[0] or 0, prediction[1], round(prediction[2], 3)

    predictions = sorted(
        map(tuple, detect_languages(make_documents_df(spark, rows), profile).collect()),
        key=sort_key,
    )
    for actual, expected in zip(
        predictions,
        sorted(predict_languages_reference(rows), key=sort_key),
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[2] == pytest.approx(
            expected[2], abs=1e-5
        )


def test_feature_is_pruned_only_if_rare_in_every_language(spark):
    rows = [
        make_doc(1, "aaa " * 190 + "shared " * 9 + "rare", lang="large"),
        make_doc(2, "bbb " * 15 + "shared", lang="small"),
    ]
    pruned_profile = fit_profile(make_documents_df(spark, rows), min_share=0.05)
    shares = {
        (row.lang, row.feature): row.share
        for row in pruned_profile.filter("level = 0").collect()
    }
    assert shares == {
        ("large", "aaa"): 190 / 200,
        ("large", "shared"): 9 / 200,
        ("small", "bbb"): 15 / 16,
        ("small", "shared"): 1 / 16,
    }
    prediction = detect_languages(
        make_documents_df(spark, [make_doc(3, "shared")]), pruned_profile
    ).first()
    assert prediction.score == pytest.approx(1 / 16 / (1 / 16 + 9 / 200), abs=1e-5)


def test_filter_keeps_full_rows_for_known_or_requested_languages(spark, profile):
    known_lang_docs = [*TRAINING_DOCS[:20], TRAINING_DOCS[0]]
    docs_df = make_documents_df(
        spark, [*known_lang_docs, *make_docs([None, "", "404", "字字 字"], 100)]
    )
    assert_same_rows(
        collect_rows(filter_by_language(docs_df, profile)), known_lang_docs
    )
    assert_same_rows(
        collect_rows(filter_by_language(docs_df, profile, languages=["two"])),
        TRAINING_DOCS[10:20],
    )


def test_empty_profile_predicts_undetermined(spark):
    empty_profile = fit_profile(make_documents_df(spark, []))
    assert tuple(
        detect_languages(
            make_documents_df(spark, [make_doc(1, "some words")]), empty_profile
        ).first()
    ) == (1, "und", 0)
    assert detect_languages(make_documents_df(spark, []), empty_profile).collect() == []


def test_rejects_oversized_profile(spark, profile, monkeypatch):
    monkeypatch.setattr(language, "MAX_PROFILE_BYTES", 1000)
    with pytest.raises(ValueError, match="min_share"):
        detect_languages(make_documents_df(spark, TRAINING_DOCS), profile)


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(medium_dir, "documents")
    }
    predictions = queries.language_predictions(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        mean(
            row.lang_pred == true_langs[row.doc_id]
            for row in predictions
            if row.held_out
        )
        > 0.97
    )
