"""Tests for the JVM decoders against a reference decoder built on Python's JSON parser.

All payloads are synthetic, and most are deliberately corrupted.
"""

import json
import random

import pytest

from groveline.functions.payloads import ProcessedFormat, RawFormat, ResultFormat
from groveline.operators.messages import decode, decode_valid_messages
from groveline.schema import DELIVERY_SCHEMA
from tests.support import finite_or_none, make_df, make_message, setting

FEATURES = ("height", "wet.ness")
RAW = RawFormat(FEATURES)
PROCESSED = ProcessedFormat(FEATURES)
RESULT = ResultFormat()

SEED_PAYLOADS = {
    RAW: [
        '[{"height": 1, "wet.ness": -2.5e1, "Cover_Type": 2}, {"Cover_Type": 3.0, "height": NaN}]',
        '{"Cover_Type": 1, "height": "12", "wet.ness": -Infinity, "note": "say \\"INF\\" [ü]"}',
        '[{"height": "Infinity", "wet.ness": Infinity, "Cover_Type": 4, "took": -Infinity}]',
        '[{"height": 1, "height": "x", "wet.ness": [], "wet.ness": 4, "Cover_Type": 7}]',
        '[{"Cover_Type": "1", "Cover_Type": 5, "Height": 3, "h\\u0065ight": 8, "~height": 9}]',
    ],
    PROCESSED: [
        '{"normalized_features": [[0.5, null], [NaN, 1e999]], "y_true": [1, 2.0]}',
        '{"y_true": [4], "normalized_features": [["NaN", 1]], "retry": true}',
        '{"y_true": [4], "normalized_features": [["N\\u0061N", 1]]}',
        '{"normalized_features": 1, "normalized_features": [[Infinity, 2]], "y_true": [-3]}',
    ],
    RESULT: [
        '{"y_pred": [1, 2], "y_true": [999999999, 2e0]}',
        '{"y_pred": [7, -32768, 3], "y_true": [255, 32767, 1], "took": 2}',
        '{"y_pred": [1], "y_true": [1], "y_true": "[1]"}',
        '{"y_true": {"a": [[]]}, "y_pred": [3], "y_true": [3], "error": 1, "body": null}',
        '{"y_pred": [], "y_true": [], "note": "+Infinity"}',
    ],
}
COMMON_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xc3(",
    b'"\xff"',
    b"\xef\xbb\xbf{}",
    b"{'a': 1}",
    b"{} // note",
]
FRAGMENTS = (
    'null true NaN Infinity -Infinity +Infinity -INF "" "7" "NaN" 0 01 1. 2.5 1e9 -1e9 [] {} [[]] '
    '[null] [{}] , : [ ] { } " \\ x \t'
).split(" ")


def is_number(value) -> bool:
    return type(value) in (int, float)


def is_whole(value) -> bool:
    return is_number(value) and abs(value) < 1e9 and value == int(value)


def decode_reference(payload: bytes | None, message_format) -> tuple:
    try:
        body = json.loads(payload.decode())
    except (AttributeError, ValueError):
        return "undecodable", None, None
    if body in (None, [], {}):
        return "empty", None, None
    items = labels = None
    if message_format is RAW:
        records = [body] if isinstance(body, dict) else body
        if isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        ):
            items = [
                [r[n] if is_number(r.get(n)) else None for n in FEATURES]
                for r in records
            ]
            labels = [record.get("Cover_Type") for record in records]
    elif isinstance(body, dict):
        items = body.get(message_format.items)
        labels = body.get("y_true")
    if items == labels == []:
        return "empty", None, None

    def is_valid_item(item) -> bool:
        if message_format is RESULT:
            return is_whole(item)
        is_vector = isinstance(item, list) and len(item) == len(FEATURES)
        return is_vector and all(value is None or is_number(value) for value in item)

    lengths_match = (
        isinstance(items, list)
        and isinstance(labels, list)
        and len(items) == len(labels)
    )
    if lengths_match and all(map(is_whole, labels)) and all(map(is_valid_item, items)):
        return "well_formed", normalize_missing(items), labels
    return "misshapen", None, None


def normalize_missing(items):
    if isinstance(items, list):
        return [normalize_missing(item) for item in items]
    return finite_or_none(items)


def mutate_payload(text: str, rng: random.Random) -> list[str]:
    """Return fuzzed variants of ``text`` by truncating, wrapping, appending and substituting."""
    variants = [text[:end] for end in range(len(text) + 1)]
    variants += [
        f"[{text}]",
        f"\n {text}\r\n",
        text + text,
        f"{text},{text}",
        json.dumps(text),
    ]
    variants += [text + fragment for fragment in FRAGMENTS] + [f'{text}],"more":[1']
    variants += [f'{text}],"complete":true}}', f'1],"body":[{text}']
    for _ in range(600):
        start = rng.randrange(len(text))
        variants.append(
            text[:start] + rng.choice(FRAGMENTS) + text[start + rng.randint(0, 4) :]
        )
    return variants


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "message_format", SEED_PAYLOADS, ids=lambda f: type(f).__name__
)
def test_decoder_matches_reference(spark, message_format, ansi):
    rng = random.Random(3)
    variants = [
        text
        for seed in SEED_PAYLOADS[message_format]
        for text in mutate_payload(seed, rng)
    ]
    payloads = COMMON_PAYLOADS + [text.encode() for text in variants + FRAGMENTS]
    deliveries_df = make_df(
        spark, [make_message(i, p) for i, p in enumerate(payloads)], DELIVERY_SCHEMA
    )
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        decoded = decode(deliveries_df, message_format).collect()

    assert len(decoded) == len(payloads)
    assert {row.status for row in decoded} == {
        "well_formed",
        "empty",
        "undecodable",
        "misshapen",
    }
    mismatches = [
        (row.payload, row.status)
        for row in decoded
        if (row.status, normalize_missing(row[message_format.items]), row.y_true)
        != decode_reference(row.payload, message_format)
    ]
    assert mismatches == []


def test_messages_are_deduplicated_by_partition_and_offset(spark):
    body = {"y_pred": [1], "y_true": [1]}
    deliveries = [make_message(offset, body) for offset in (1, 1, 2)] + [
        make_message(1, body, partition=1)
    ]
    assert (
        decode_valid_messages(
            make_df(spark, deliveries, DELIVERY_SCHEMA), RESULT
        ).count()
        == 3
    )
