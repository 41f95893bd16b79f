"""Synthetic PII training examples for an unlabelled corpus.

Synthetic PII and similar-looking non-PII values (hard negatives) are inserted into passages from
the corpus, with and without context keywords. All values are random, not taken from real people.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveline.llm.documents import text_or_empty
from groveline.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_checksum,
    passes_luhn,
)

EXAMPLE_SCHEMA = (
    "text STRING, spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
)
_PASSAGE_LENGTH = 120

# Each placeholder in a template is replaced by one random character from its character set.
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "N": "23456789",
    "X": string.ascii_uppercase,
    "h": "0123456789abcdef",
}
# Templates that are PII even without a context keyword.
_PII_TEMPLATES = {
    "phone": (
        "(N##) N##-####",
        "(N##)N##-####",
        "(0##) ###-####",
        "N##-N##-####",
        "N##.N##.####",
        "N## N## ####",
        "1-N##-N##-####",
        "0N# #######",
        "01## ########",
        "0N##/######",
        "0N ## ## ## ##",
        "0N.##.##.##.##",
        "0N# #### ####",
        "(0N) #### ####",
        "(+N#) ### ### ###",
    ),
    "card": tuple(separator.join(["####"] * 4) for separator in ("", " ", "-", ".")),
    "ssn": ("###-##-####", "### ## ####"),
    "ip": (
        "2hhh:hhhh:hhh:hhhh:hhhh:hh:hhhh:hhhh",
        "2hhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh",
        "2hhh:hhh::h",
        "2hhh:hhh:hhhh::hhhh:hhh:hhhh",
        "fe80::hhhh:hhhh:hhhh:hhhh",
        "1##[.]N#[.]1##[.]#",
        "N#.1##.#[.]1##",
        "N# dot 1## dot # dot N#",
    ),
    "iban": (
        "DE00" + "#" * 18,
        "GB00XXXX" + "#" * 14,
        "FR00" + "#" * 23,
        "NL00XXXX" + "#" * 10,
    ),
    "email": (
        "{} [at] {} [dot] com",
        "{}(at){}.org",
        "{}.{}[at]{}[.]net",
        "{} at {} dot com",
        "{} at {}[.]com",
        "{} AT {}(.)org",
        "{} AT {}.net",
        "{} dot {} AT {} DOT de",
        "{}## @ {}.com",
        "{}é.{}@{}.fr",
        "{}@{}ü.{}.de",
    ),
}
# Templates that are PII only when preceded by a context keyword.
_CONTEXT_DEPENDENT_TEMPLATES = {
    "phone": ("N##N######", "N## ### ###"),
    "ssn": ("#########",),
    "email": ("{} at {}.com", "{} at {}.de"),
}
# Hard negatives: dates, times, amounts, versions, product codes and website mentions.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "20##-0#-2# 1#:##:##",
    "1#.0#.19##",
    "0#/2#/20##",
    "19##-20##",
    "19## 19## 20## 20##",
    "0#:##:##",
    "N## ###",
    "N# ### ###",
    "N##.###.###",
    "N## ### ### ###",
    "N###.##",
    "N#.######",
    "#.################",
    "N##-N##",
    "## ## ##",
    "N# N# N# N# N#",
    "N####-####",
    "1#.#.#####.###",
    "N##.N##.N##.N##",
    "978-#-###-#####-#",
    "978##########",
    "1#########",
    "1############",
    "20############",
    "#########",
    "XX##XXXX####",
    "XX##################",
    "{} at {}.{} ##",
    "{} at {}.com N#",
    "{} at {}.{}",
    "{} at {}.com",
)


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 12_000, n_passages: int = 2_000, seed: int = 42
) -> DataFrame:
    """Generate ``n_examples`` labelled lines from at most ``n_passages`` short sampled passages."""
    text_hash = F.xxhash64(F.lit(seed), text_or_empty())
    start = (
        F.pmod(
            text_hash, F.greatest(F.length(text_or_empty()) - _PASSAGE_LENGTH, F.lit(1))
        )
        + 1
    )
    excerpts = docs.select(
        text_hash.alias("lot"),
        F.substring(text_or_empty(), start, _PASSAGE_LENGTH).alias("text"),
    )
    # Remove tokens that might be real PII, so the examples contain no unlabelled positives.
    scrubbed_text = F.regexp_replace(F.min_by("text", "lot"), r"\S*[0-9@]\S*", "")
    sampled_rows = (
        excerpts.groupBy(F.pmod("lot", F.lit(n_passages))).agg(scrubbed_text).collect()
    )
    passages = [passage.split() for _, passage in sorted(sampled_rows)]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        for batch in batches:
            rngs = (
                random.Random(f"{seed}:{example_id}")
                for example_id in batch["id"].to_pylist()
            )
            lines, spans = zip(
                *(_generate_example(rng, rng.choice(passages or [[]])) for rng in rngs)
            )
            spans = pa.array(spans, pa.list_(span_type))
            yield pa.record_batch({"text": list(lines), "spans": spans})

    return docs.sparkSession.range(n_examples).mapInArrow(
        generate_batches, EXAMPLE_SCHEMA
    )


def _generate_example(
    rng: random.Random, words: list[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    insert_index = rng.randint(0, len(words))
    line, spans = " ".join(words[:insert_index]), []
    for item_index in range(rng.choice((1, 1, 1, 2))):
        kind, keywords, value = _generate_item(rng, may_be_harmless=item_index == 0)
        line += " " if line else ""
        if keywords:
            keyword = rng.choice((str.lower, str.capitalize, str.upper))(
                rng.choice(keywords)
            )
            line += keyword + rng.choice((" ", ": ", " no. ", " number is ", " #"))
        if kind:
            spans.append((kind, len(line), len(line) + len(value)))
        line += value + rng.choice(("", "", "", ".", ",", "!"))
        if keywords:
            break
    return " ".join([line, *words[insert_index:]]), spans


def _generate_item(
    rng: random.Random, may_be_harmless: bool
) -> tuple[str | None, tuple[str, ...], str]:
    """Return a random ``(kind, context keywords, value)`` tuple. ``kind`` is None for non-PII."""
    draw = rng.uniform(0, 1 if may_be_harmless else 0.55)
    if draw < 0.5:
        kind = rng.choice([*_PII_TEMPLATES, "phone", "phone"])
        return (
            kind,
            rng.choice((CONTEXT_KEYWORDS[kind], ())),
            _generate_pii_value(rng, kind),
        )
    if draw <= 0.55:
        kind = rng.choice(list(_CONTEXT_DEPENDENT_TEMPLATES))
        return (
            kind,
            CONTEXT_KEYWORDS[kind],
            _fill_template(rng, _CONTEXT_DEPENDENT_TEMPLATES[kind]),
        )
    if draw < 0.7:
        return (
            None,
            NON_PII_KEYWORDS,
            _fill_template(rng, _PII_TEMPLATES[rng.choice(("phone", "card", "ssn"))]),
        )
    return (
        None,
        rng.choice((NON_PII_KEYWORDS, (), ())),
        _fill_template(rng, _NON_PII_TEMPLATES),
    )


def _generate_pii_value(rng: random.Random, kind: str) -> str:
    value = _fill_template(rng, _PII_TEMPLATES[kind])
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_checksum(value):02}{value[4:]}"
        return rng.choice(("", " ")).join(
            value[start : start + 4] for start in range(0, len(value), 4)
        )
    # Fix the Luhn check digit for only half of the card numbers; the rest simulate typos.
    if kind == "card" and rng.random() < 0.5:
        digits = "".join(filter(str.isdigit, value))[:-1]
        return value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    return value


def _fill_template(rng: random.Random, templates: tuple[str, ...]) -> str:
    filled = "".join(
        rng.choice(_PLACEHOLDER_CHARS.get(char, char)) for char in rng.choice(templates)
    )
    names = (
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(3)
    )
    return filled.format(*names)
