"""Rule-based licence detection.

Text is split into sentences, and each is normalised and tagged with the ids of the licence
sentence patterns it matches. This produces a tag sequence such as
``<copyright><mit_grant><mit_notice><prose>``, to which the rules in ``licence_rules`` are applied
in order. The scan is a single Spark SQL expression per row and requires no shuffle.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveline.functions.values import array_of, literal, string_array
from groveline.llm.documents import let, text_or_empty
from groveline.llm.licence_rules import (
    CATEGORIES,
    GRANT_PATTERN,
    LICENCE_NAME_PATTERNS,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

# Licence texts are hard-wrapped, so a newline ends a sentence only if the next line has no words.
_SENTENCE_END_PATTERN = (
    r"[.!?:](?<!\bv\.|\binc\.|\bltd\.|identifier:|licen[sc]e:)(?=[^\p{L}\p{N}\s/]{0,3}(\s|$))"
    r"|\n[^\p{L}\p{N}\n]{0,80}\n"
)
# Header lines that count as complete sentences even without a full stop.
_TAG_LINE_PATTERN = r"(spdx-license-identifier:|licen[sc]e:|copyright \(c\)|©).*"
# An "all rights reserved" notice directly before a grant is part of it, not a proprietary claim.
_NOTICE_PATTERN = "(<rights_reserved>(<copyright>){0,16}){0,16}"


def scan_licences(docs: DataFrame, rules: Sequence[LicenceRule] = RULES) -> DataFrame:
    """Scan each row, returning ``doc_id``, ``licences``, ``category`` and ``sentence_ids``.

    Licences are deduplicated and listed in order of appearance, and ``category`` is the most
    restrictive among them. If no licence is detected, the category is ``unknown`` when the text
    has known licence sentences or a grant that no rule matches, and ``none`` otherwise.

    Null or empty texts have no licences, and long texts are not truncated. If several rules match
    a sentence, the first takes precedence. Rows are scanned independently, so duplicate rows and
    null ids pass through. Empty input produces empty output. Other columns are ignored.
    """
    return docs.select(
        "doc_id", F.inline(F.array(detect_licences(text_or_empty(), rules)))
    )


def filter_by_category(
    docs: DataFrame, allowed: Collection[str], rules: Sequence[LicenceRule] = RULES
) -> DataFrame:
    """Return rows whose ``scan_licences`` category is in ``allowed``, with all their columns."""
    return docs.filter(
        detect_licences(text_or_empty(), rules).category.isin(list(allowed))
    )


def detect_licences(value: Column, rules: Sequence[LicenceRule] = RULES) -> Column:
    """Return the licence scan result for a text column as a struct. See ``scan_licences``."""

    def build_result(tags: Column, licences: Column) -> Column:
        ids = F.regexp_extract_all(tags, F.lit("<(?!prose>)([^>]+)>"))
        category_cases = (
            F.when(
                F.arrays_overlap(licences, _get_licences_in_category(category, rules)),
                category,
            )
            for category in CATEGORIES
        )
        has_licence_text = F.size(F.array_remove(ids, "copyright")) > 0
        category = F.coalesce(
            *category_cases, F.when(has_licence_text, "unknown").otherwise("none")
        )
        return F.struct(
            licences.alias("licences"),
            category.alias("category"),
            ids.alias("sentence_ids"),
        )

    return let(
        let(F.lower(value), _build_sentence_sequence),
        lambda tags: let(
            _apply_rules(tags, rules), lambda licences: build_result(tags, licences)
        ),
    )


def _get_licences_in_category(category: str, rules: Sequence[LicenceRule]) -> Column:
    names = string_array(rule.licence for rule in rules if rule.category == category)
    return names.cast("array<string>")


def _has_keyword(lowered: Column) -> Column:
    return F.exists(string_array(KEYWORDS), lambda keyword: lowered.contains(keyword))


def _build_sentence_sequence(lowered: Column) -> Column:
    def tag_sentence(sentence: Column) -> Column:
        canonical = F.replace(sentence, F.lit("licence"), F.lit("license"))
        canonical = F.replace(canonical, F.lit("©"), F.lit(" copyright "))
        normalised = F.trim(F.regexp_replace(canonical, r"[^\p{L}\p{N}]+", " "))
        # Leave fragments without words (e.g. list numbers) untagged so they don't break a sequence.
        fallback = F.when(sentence.rlike(r"\p{L}{3}"), "<prose>")
        return F.when(
            _has_keyword(sentence), let(normalised, _match_sentence_ids)
        ).otherwise(fallback)

    sentences = F.split(
        F.regexp_replace(lowered, _TAG_LINE_PATTERN, "$0."), _SENTENCE_END_PATTERN
    )
    tags = F.array_join(F.transform(sentences, tag_sentence), "")
    return F.when(_has_keyword(lowered), tags).otherwise("")


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the id tags for a normalised sentence, including one for each licence it grants."""

    def match_patterns(text: Column, patterns: dict[str, str]) -> Column:
        tags = (
            F.when(text.rlike(pattern), f"<{name}>")
            for name, pattern in patterns.items()
        )
        return F.concat_ws("", *tags)

    def build_tags(grant_text: Column) -> Column:
        fallback = F.when(grant_text.contains("license"), "<unknown_grant>").otherwise(
            "<prose>"
        )
        licence_tags = F.when(
            grant_text != "", match_patterns(grant_text, LICENCE_NAME_PATTERNS)
        )
        matched_tags = F.concat_ws(
            "", match_patterns(sentence, SENTENCE_PATTERNS), licence_tags
        )
        return let(
            matched_tags, lambda tags: F.when(tags != "", tags).otherwise(fallback)
        )

    after_grant = F.get(F.split(sentence, GRANT_PATTERN, 2), 1)
    return let(after_grant, build_tags)


def _apply_rules(tags: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the licences whose rules match. Matched tags are replaced with ``[licence]``.

    The replacement consumes the tags, so later rules cannot match them again.
    """
    replacements = array_of(
        f"array({literal(_NOTICE_PATTERN + ''.join(f'<{re.escape(name)}>' for name in rule.sentences))}, "
        f"{literal(f'[{rule.licence}]')})"
        for rule in rules
    ).cast("array<array<string>>")
    collapsed = F.regexp_replace(tags, "(?:<prose>)++", "<prose>")
    replaced = F.aggregate(
        replacements,
        collapsed,
        lambda acc, pair: F.regexp_replace(acc, pair[0], pair[1]),
    )
    annotated = F.when(tags.rlike("<(?!prose>)"), replaced).otherwise("")
    return F.array_distinct(F.regexp_extract_all(annotated, F.lit(r"\[([^\]]+)\]")))
