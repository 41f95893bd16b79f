"""Word-based language identification with backoff to character n-grams.

Implements the method of Jauhiainen, Lindén and Jauhiainen. For a word in any language's
vocabulary, the cost per language is its negative log frequency in that language. For an
out-of-vocabulary word, it is the mean cost of its known character 5-grams, backing off to 4-grams
if there are none, and so on down to unigrams. The prediction is the language with the lowest mean
cost per word.

In this module a word is a lowercased run of letters, padded with a space at each end for n-grams.
"""

import math
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groveline.llm.documents import text_or_empty
from groveline.llm.staging import materialise
from groveline.llm.text_arrays import TextBuffer, iter_chunks, from_column, to_column
from groveline.operators.distribution import join_lookup

UNDETERMINED = "und"
MAX_PROFILE_BYTES = 256 << 20

# Feature levels in backoff order: whole words first, then n-grams of decreasing length.
_WORD_LEVEL = 0
_BACKOFF_LEVELS = (_WORD_LEVEL, 5, 4, 3, 2, 1)
_MAX_WORD_LENGTH = 48
_CHUNK_BYTES = 4 << 20


class _LanguageModel(NamedTuple):
    """The feature vocabulary and feature-by-language cost matrix for each backoff level."""

    languages: list[str]
    features: dict[int, pa.Array]
    costs: dict[int, np.ndarray]


def fit_profile(docs: DataFrame, min_share: float = 1e-6) -> DataFrame:
    """Compute word and n-gram frequencies from the rows with a non-null ``lang``.

    Returns ``lang``, ``level``, ``feature`` and ``share``, the feature's relative frequency within
    its language and level. Features below ``min_share`` in every language are pruned and handled
    by backoff; the rest keep their true frequency in all languages. Each language therefore adds
    at most ``1 / min_share`` features per level, regardless of corpus size. The profile can be
    saved and reused.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    partial_counts = labelled.dropna().mapInArrow(
        _count_words, "lang STRING, feature STRING, n BIGINT"
    )
    words = materialise(
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    )
    ngrams = words.mapInArrow(_count_ngrams, words.schema).groupBy("lang", "feature")
    ngrams = ngrams.agg(F.sum("n").alias("n")).withColumn("level", F.length("feature"))
    counts = words.withColumn("level", F.lit(_WORD_LEVEL)).unionByName(
        materialise(ngrams)
    )
    totals = materialise(counts.groupBy("lang", "level").agg(F.sum("n").alias("total")))
    frequencies = join_lookup(
        counts, totals, ["lang", "level"], salt_by="feature"
    ).selectExpr("lang", "level", "feature", "n / total AS share")
    candidates = frequencies.filter(F.length("feature") <= _MAX_WORD_LENGTH)
    with_max_share = candidates.withColumn(
        "top", F.max("share").over(Window.partitionBy("level", "feature"))
    )
    return materialise(with_max_share.filter(F.col("top") >= min_share).drop("top"))


def detect_languages(docs: DataFrame, profile: DataFrame) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1].

    The score is the predicted language's probability for a word of mean cost, multiplied by the
    fraction of words the profile covers at any level. It is low for evenly mixed-language texts
    and for scripts missing from the profile.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    profile is empty. Long texts are not truncated. Ties go to the first language in code point
    order. Each row is scored on its text alone, so duplicate rows, null ids and other columns have
    no effect. Empty input produces empty output.
    """
    return docs.select(
        "doc_id", predict_language(text_or_empty(), profile).alias("guess")
    ).select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    profile: DataFrame,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return rows whose detected language scores at least ``min_score``, with all their columns.

    If ``languages`` is given, only rows in those languages are returned.
    """
    scored = docs.select(
        F.struct("*"), predict_language(text_or_empty(), profile)
    ).toDF("row", "guess")
    prediction = F.col("guess")
    is_allowed = prediction.lang_pred != UNDETERMINED
    if languages is not None:
        is_allowed &= prediction.lang_pred.isin(list(languages))
    return scored.filter(is_allowed & (prediction.score >= min_score)).select("row.*")


def predict_language(value: Column, profile: DataFrame) -> Column:
    """Return a struct of ``lang_pred`` and ``score`` for a text. See ``detect_languages``."""
    broadcast_model = profile.sparkSession.sparkContext.broadcast(tuple(_load(profile)))

    def predict(texts: pa.Array) -> pa.Array:
        model = _LanguageModel(*broadcast_model.value)
        chunks = iter_chunks([pa.record_batch({"text": texts})], "text", _CHUNK_BYTES)
        return pa.concat_arrays(
            [_predict_batch(chunk["text"], model) for chunk in chunks]
        )

    # Mark as nondeterministic so that filter pushdown cannot cause the UDF to be evaluated twice.
    predict_udf = F.arrow_udf(
        predict, "lang_pred STRING, score DOUBLE"
    ).asNondeterministic()
    return predict_udf(F.coalesce(value, F.lit("")))


def _load(profile: DataFrame) -> _LanguageModel:
    n_languages, n_rows, n_bytes = profile.selectExpr(
        "count(DISTINCT lang)",
        "count(*)",
        "coalesce(sum(octet_length(concat(feature, lang))), 0)",
    ).first()
    if n_bytes + n_rows * (20 + 4 * n_languages) > MAX_PROFILE_BYTES:
        raise ValueError(
            "the profile is too large to broadcast; fit it with a higher min_share"
        )
    table = profile.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    # Treat a feature missing from a language as ten times rarer than the rarest in the profile.
    penalty = 1 - math.log10(pc.min(table["share"]).as_py() or 1)
    model = _LanguageModel(languages, {}, {})
    for level in _BACKOFF_LEVELS:
        rows = table.filter(pc.equal(table["level"], level))
        encoded = rows["feature"].combine_chunks().dictionary_encode()
        lang_ids = pc.index_in(
            rows["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        costs = np.full((len(encoded.dictionary), len(languages)), penalty, np.float32)
        costs[encoded.indices.to_numpy(), lang_ids] = -np.log10(
            rows["share"].to_numpy()
        )
        model.features[level], model.costs[level] = encoded.dictionary, costs
    return model


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and text index of each occurrence."""
    normalised = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    tokens = pc.ascii_split_whitespace(normalised)
    encoded = tokens.flatten().dictionary_encode()
    is_word = pc.match_substring_regex(encoded.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    token_ids = encoded.indices.to_numpy()
    mask = is_word[token_ids]
    text_ids = tokens.value_parent_indices().to_numpy()[mask]
    return (
        encoded.dictionary.filter(is_word),
        (np.cumsum(is_word) - 1)[token_ids[mask]],
        text_ids,
    )


def _extract_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return all character n-grams of the given length and each one's source word index."""
    if length > 1:
        words = pc.binary_join_element_wise(" ", words, " ", "")
    data = from_column(words).data
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    chars = to_column(TextBuffer(data, np.append(char_offsets, len(data)))).view(
        pa.string()
    )
    word_ids = np.repeat(np.arange(len(words)), pc.utf8_length(words))
    n_windows = max(len(chars) - length + 1, 0)
    ngrams = pc.binary_join_element_wise(
        *(chars[i:][:n_windows] for i in range(length)), ""
    )
    within_word = word_ids[:n_windows] == word_ids[length - 1 :]
    return ngrams.filter(within_word), word_ids[:n_windows][within_word]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for chunk in iter_chunks([lang_batch], "text", _CHUNK_BYTES):
                words, word_ids, _ = _tokenise(chunk["text"])
                langs = pa.repeat(lang, len(words))
                yield pa.record_batch(
                    {"lang": langs, "feature": words, "n": np.bincount(word_ids)}
                )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length in _BACKOFF_LEVELS[1:]:
            ngrams, word_ids = _extract_ngrams(batch["feature"], length)
            rows = (
                batch.drop_columns("feature")
                .take(word_ids)
                .append_column("feature", ngrams)
            )
            groups = pa.table(rows).group_by(["lang", "feature"], use_threads=False)
            yield from groups.aggregate([("n", "sum")]).rename_columns(
                {"n_sum": "n"}
            ).to_batches()


def _compute_word_costs(
    words: pa.Array, model: _LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's costs at its first matching backoff level, and a mask of matched words."""
    costs = np.zeros((len(words), len(model.languages)))
    is_matched = np.zeros(len(words), bool)
    for level in _BACKOFF_LEVELS:
        word_ids = np.flatnonzero(~is_matched)
        features = words
        if not len(word_ids):
            break
        if level != _WORD_LEVEL:
            features, parent_indices = _extract_ngrams(words.take(word_ids), level)
            word_ids = word_ids[parent_indices]
        feature_ids = (
            pc.index_in(features, model.features[level]).fill_null(-1).to_numpy()
        )
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        costs += _compute_group_means(
            model.costs[level], feature_ids, word_ids, len(words)
        )
        is_matched[word_ids] = True
    return costs, is_matched


def _compute_group_means(
    table: np.ndarray, row_ids: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Average the selected rows of ``table`` by group, returning zeros for empty groups."""
    sums = [np.bincount(group_ids, column[row_ids], n_groups) for column in table.T]
    return (
        np.transpose(sums)
        / np.maximum(np.bincount(group_ids, minlength=n_groups), 1)[:, None]
    )


def _predict_batch(texts: pa.Array, model: _LanguageModel) -> pa.StructArray:
    lang_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        words, word_ids, text_ids = _tokenise(texts)
        means = _compute_group_means(
            np.column_stack(_compute_word_costs(words, model)),
            word_ids,
            text_ids,
            len(texts),
        )
        costs, coverage = means[:, :-1], means[:, -1]
        lang_ids = np.where(
            np.bincount(text_ids, minlength=len(texts)), costs.argmin(axis=1), lang_ids
        )
        scores = coverage / (10 ** (costs.min(axis=1, keepdims=True) - costs)).sum(
            axis=1
        )
    labels = pa.array([*model.languages, UNDETERMINED]).take(lang_ids)
    return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])
