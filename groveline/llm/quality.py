"""Quality filters with adaptive thresholds per language and source.

Text statistics are computed once. Each signal is aggregated per language and source into a KLL
quantile sketch. Sketches can be merged across tasks, across data batches, and from small sources up
to the language level. Thresholds are derived from each group's quantiles and joined back to
evaluate its documents. Everything runs in Spark SQL.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveline.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    to_keyed_rows,
    let,
    text_or_empty,
    words,
)
from groveline.llm.staging import materialise
from groveline.operators.distribution import join_lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Sketches are exact up to this many documents; above that, the rank error is about 0.1%.
SKETCH_SIZE = 4096
_TASKS_PER_MERGE = 256
_GROUP_COLUMNS = ["lang", "source"]


@dataclass(frozen=True)
class QualityRule:
    """A per-group outlier check on a signal, a SQL expression over ``compute_text_stats`` columns.

    ``default_spread`` is used only when a group's spread is zero, e.g. for a signal that is 0 in
    nearly all documents.
    """

    name: str
    signal: str
    default_spread: float
    low_is_bad: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.5, low_is_bad=True),
    QualityRule("symbols", "n_symbols / n_words", 0.02),
    QualityRule("non_letters", "n_non_letters / word_chars", 0.08),
    QualityRule("capitals", "n_capitals / word_chars", 0.05),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.1),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.1),
)


def assess_quality(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, the ``compute_text_stats`` counts and the check results for each row.

    ``base_failed`` flags texts with fewer than 50 words or more than half of their words repeated.
    ``broken_rules`` lists the violated rules, and ``kept`` is true if the text passes both the base
    check and every rule. If ``thresholds`` is omitted, it is fitted on all of ``docs``. Groups
    missing from the supplied thresholds get only the base check.

    Null or empty texts have all counts 0 and fail the base check; long texts are not truncated.
    A null language or source is a regular group value, and ids are passed through. Thresholds are
    inclusive. Duplicate rows are each counted and each get one result. Empty input produces empty
    output. Other columns are ignored.
    """
    return _evaluate_rules(docs, thresholds).drop(*KEY_COLUMNS, *_GROUP_COLUMNS)


def drop_low_quality(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    passed_df = _evaluate_rules(docs, thresholds).filter("kept")
    return (
        to_keyed_rows(docs, *_GROUP_COLUMNS)
        .join(passed_df, KEY_COLUMNS, "left_semi")
        .select("row.*")
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each row's key columns, ``doc_id``, ``lang``, ``source`` and text statistics.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those in ``#*$%&|<>``. Blank
    lines are ignored; ``n_dup_lines`` counts lines that duplicate an earlier one.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """

    def build_stats(parsed: Column) -> Column:
        counts = {
            "n_words": F.size(parsed.words),
            "word_chars": F.length(F.array_join(parsed.words, "")),
            "n_symbols": F.regexp_count(text_or_empty(), F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(parsed.lines)
            - F.size(F.array_distinct(parsed.lines)),
            "n_repeat_words": let(parsed.words, _count_repeated_words),
            "n_lines": F.size(parsed.lines),
            "n_capitals": F.regexp_count(text_or_empty(), F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text_or_empty(), F.lit(r"[^\p{L}\p{M}\s]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(r"\S"))
    parsed = F.struct(words(text_or_empty()).alias("words"), lines.alias("lines"))
    stats = F.inline(F.transform(F.array(parsed), build_stats))
    group_cols = (F.col(name).cast("string") for name in _GROUP_COLUMNS)
    return docs.select(*key_columns(*_GROUP_COLUMNS), "doc_id", *group_cols, stats)


def sketch_signals(stats_df: DataFrame) -> DataFrame:
    """Sketch each rule's signal per language and source, over the ``n_docs`` that contain words."""
    sketches = (
        F.kll_sketch_agg_double(F.expr(rule.signal), SKETCH_SIZE).alias(rule.name)
        for rule in RULES
    )
    # Aggregate in two stages: a large source has a sketch per task, too many for one task to merge.
    merge_group = (F.spark_partition_id() / _TASKS_PER_MERGE).cast("int")
    grouped = (
        stats_df.filter("n_words > 0")
        .withColumn("team", merge_group)
        .groupBy(*_GROUP_COLUMNS, "team")
    )
    return _merge_sketches_by_group(
        grouped.agg(F.count("*").alias("n_docs"), *sketches), _GROUP_COLUMNS
    )


def merge_sketches(*sketch_dfs: DataFrame) -> DataFrame:
    """Merge stored ``sketch_signals`` results without rescanning the documents."""
    return _merge_sketches_by_group(
        reduce(DataFrame.unionByName, sketch_dfs), _GROUP_COLUMNS
    )


def fit_thresholds(
    sketches: DataFrame, spread_factor: float = 3.0, min_docs: int = 50
) -> DataFrame:
    """Fit the ``limits`` of each rule per language and source.

    Limits lie ``spread_factor`` times the spread beyond the quartiles, where the spread is the
    interdecile range. A source with many low-quality documents would inflate it, so it is capped at
    the language's interdecile range or the source's interquartile range, whichever is larger.

    Unlike fixed percentiles, these limits reject nothing from a group without outliers. Groups with
    fewer than ``min_docs`` documents fall back to their language's limits, and languages below that
    size fall back to the corpus limits.
    """

    def quantile(rule: QualityRule, rank: float) -> Column:
        return F.kll_sketch_get_quantile_double(rule.name, F.lit(rank))

    def interdecile_range(rule: QualityRule) -> Column:
        return quantile(rule, 0.9) - quantile(rule, 0.1)

    def build_rule_limits(rule: QualityRule, max_spreads: Column | None) -> Column:
        q1 = quantile(rule, 0.25)
        q3 = quantile(rule, 0.75)
        spread = interdecile_range(rule)
        if max_spreads is not None:
            spread = F.greatest(q3 - q1, F.least(spread, max_spreads[rule.name]))
        margin = (
            F.when(spread > 0, spread).otherwise(rule.default_spread) * spread_factor
        )
        lower_bound = q1 - margin if rule.low_is_bad else F.lit(0.0)
        return F.struct(lower_bound.alias("low"), (q3 + margin).alias("high")).alias(
            rule.name
        )

    def build_limits(min_count: int, max_spreads: Column | None = None) -> Column:
        rule_limits = (build_rule_limits(rule, max_spreads) for rule in RULES)
        return F.when(F.col("n_docs") >= min_count, F.struct(*rule_limits))

    corpus_limits = (
        _merge_sketches_by_group(sketches, []).select(build_limits(1)).scalar()
    )
    language_limits_df = _merge_sketches_by_group(sketches, ["lang"]).select(
        "lang",
        F.coalesce(build_limits(min_docs), corpus_limits).alias("wider"),
        F.struct(*(interdecile_range(rule).alias(rule.name) for rule in RULES)).alias(
            "widest"
        ),
    )
    joined_df = join_lookup(
        sketches, materialise(language_limits_df), ["lang"], salt_by="source"
    )
    group_limits = build_limits(min_docs, F.col("widest"))
    return joined_df.select(
        *_GROUP_COLUMNS, F.coalesce(group_limits, "wider").alias("limits")
    )


def _merge_sketches_by_group(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    merged = (
        F.kll_merge_agg_double(rule.name, SKETCH_SIZE).alias(rule.name)
        for rule in RULES
    )
    return sketches.groupBy(*group_cols).agg(F.sum("n_docs").alias("n_docs"), *merged)


def _evaluate_rules(docs: DataFrame, thresholds: DataFrame | None) -> DataFrame:
    def name_if_violated(rule: QualityRule) -> Column:
        in_bounds = (
            f"{rule.signal} BETWEEN limits.{rule.name}.low AND limits.{rule.name}.high"
        )
        return F.when(F.col("n_words") > 0, F.when(~F.expr(in_bounds), rule.name))

    stats_df = materialise(compute_text_stats(docs))
    if thresholds is None:
        thresholds = materialise(fit_thresholds(materialise(sketch_signals(stats_df))))
    joined_df = join_lookup(
        stats_df, thresholds, _GROUP_COLUMNS, salt_by="id", how="left"
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    violations = F.array_compact(F.array(*map(name_if_violated, RULES)))
    return joined_df.select(
        *stats_df.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(violations) == 0)).alias("kept"),
        violations.alias("broken_rules"),
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Each trigram is packed into a long (hash in the high bits, position in the low bits) and sorted
    to find a small set of candidates. Only those are sorted again by text to confirm exact matches.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [all_words[pos], all_words[pos + 1], all_words[pos + 2]]

    def pack_trigram(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(pos)), 32).bitwiseOR(
            pos.cast("long")
        )

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at")
        )

    packed_trigrams = F.transform(
        F.sequence(F.lit(0), F.size(all_words) - 3), pack_trigram
    )
    candidates = _filter_to_duplicate_keys(
        packed_trigrams, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_to_duplicate_keys(
        F.transform(candidates, unpack_trigram), lambda item: item.words
    )
    covered = F.flatten(
        F.transform(repeated, lambda item: F.sequence(item.at, item.at + 2))
    )
    return F.when(F.size(all_words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def _filter_to_duplicate_keys(items: Column, key) -> Column:
    """Sort the array and keep the items that share a key with an adjacent item."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key = key(F.get(sorted_items, i - 1))
            next_key = key(F.get(sorted_items, i + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)
