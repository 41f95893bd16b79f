"""A small synthetic dataset of edge cases for the tests."""

import json
import math
import random
from datetime import timedelta
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from groveline.schema import (
    CLASSES,
    FEATURES,
    ONE_HOT_GROUPS,
    NUMERIC_FEATURES,
    WIRE_LABEL,
)
from groveline.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import START_TIME, make_arrow_table, make_message

MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
KEYS = ("producer_0",) * 4 + (
    "producer_1",
    "producer_1 ",
    "Producer_1",
    "",
    None,
    "é",
    "é",
)
# Deliberately corrupted payloads.
BAD_PAYLOADS = (
    None,
    b"",
    b"\xff\xfe",
    b"link up",
    b"null",
    b"[]",
    b"{ }",
    b"7",
    b'{"y_true": [1',
)


def make_cover_cell(rng: random.Random) -> dict:
    """Build a row whose elevation predicts its class, with one constant and one missing feature."""
    label = rng.choice((1, 1, 1, 2, 2, 2, 2, 3, 5, 7))
    row = {
        name: round(rng.gauss(100, 30), rng.choice((0, 7))) for name in NUMERIC_FEATURES
    }
    row |= {"elevation": 1e6 + rng.gauss(label * 10, 2), "slope": 0.1}
    row["shade_noon"] = rng.choice(MISSING_VALUES)
    for flags in ONE_HOT_GROUPS.values():
        row |= dict.fromkeys(flags, 0) | {rng.choice(flags[:4]): 1}
        if rng.random() < 0.2:
            row[rng.choice(flags[:4])] = rng.choice((None, 0, 1, 2, -1))
    if rng.random() < 0.2:
        row[rng.choice(NUMERIC_FEATURES)] = rng.choice(MISSING_VALUES)
    return row | {
        "cover_type": label if rng.random() < 0.95 else rng.choice((None, 0, -3, 99))
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    duplicate = make_cover_cell(rng) | {"cover_type": 3}
    ids = [-(2**62), -5, *range(0, 900, 3), 2**53 + 1, 2**53 + 2, 2**63 - 1]
    cells = [
        {"row_id": row_id, **(duplicate if row_id % 9 == 0 else make_cover_cell(rng))}
        for row_id in ids
    ]
    cells.append(make_cover_cell(rng) | {"row_id": 1, "cover_type": 4})
    feed = [
        (
            duplicate
            if row_id % 27 == 0
            else make_cover_cell(rng) | {"soil_40": row_id % 2, "shade_noon": 3.5}
        )
        | {"row_id": row_id, "producer_id": rng.choice((0, 0, 0, 1, 2, 3, -4, 2**40))}
        for row_id in ids
    ]
    tables = make_empty_tables() | {
        "cover_cells": cells,
        "feed_rows": feed,
        "producers": [
            {"producer_id": producer_id, "batch_size": size}
            for producer_id, size in {0: 8, 1: None, 2: 0, 3: 1, -4: -2, 9: 16}.items()
        ],
        "csv_lines": _make_csv_lines(rng),
        "raw_messages": _make_deliveries(rng, 50, _make_raw_payload),
        "processed_messages": _make_deliveries(rng, 50, _make_processed_payload),
        "result_messages": _make_deliveries(rng, 400, _make_result_payload),
        "group_commits": _make_commits(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_empty_tables() -> dict[str, list[dict]]:
    """Build tables that are empty except for the class lookup table and the model."""
    rng = random.Random(11)
    trees = [
        {
            "tree_id": 5 * i - 100,
            "split_features": [
                rng.choice((0, 0, 1, 2, 7, 9, 10, 15, 53)) for _ in range(6)
            ],
            "split_borders": [rng.uniform(-1, 1) for _ in range(6)],
            "leaf_values": [rng.randint(-2, 2) / 8 for _ in range(64 * len(CLASSES))],
        }
        for i in range(250)
    ]
    classes = [
        {"cover_type": label, "class_name": f"Clàss {label} "} for label in CLASSES
    ]
    return {name: [] for name in TABLE_SCHEMAS} | {
        "cover_classes": classes,
        "model_trees": trees,
    }


def write_tables(tables: dict[str, list[dict]], data_dir: Path) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), table_path(str(data_dir), name)
        )
    return str(data_dir)


def _make_deliveries(rng: random.Random, n_messages: int, make_payload) -> list[dict]:
    """Build messages with tied and late timestamps, large offsets, redeliveries and duplicate payloads."""
    duplicate_payload = make_payload(rng)
    invalid_payloads = cycle(
        (*BAD_PAYLOADS, json.dumps(duplicate_payload).encode()[:-1])
    )
    messages = []
    for i in range(n_messages):
        partition = i % 3
        payload = duplicate_payload if rng.random() < 0.3 else make_payload(rng)
        if i % 5 > 2 and partition != 1 and i > 8:
            payload = next(invalid_payloads)
        offset = i // 3 * 2 + (2**40 if partition == 2 else 0)
        minute = rng.choice((60, 60, 60, 119, 120, rng.randint(-200, 2000)))
        messages.append(
            make_message(offset, payload, rng.choice(KEYS), partition, minute)
        )
    return messages + rng.choices(messages, k=n_messages // 5)


def _make_labels(rng: random.Random, count: int) -> list:
    labels = (1, 2, 2.0, 3, 7, 0, -1, 999_999_999)
    return rng.choices(labels, weights=(30, 30, 5, 9, 9, 1, 0.3, 0.3), k=count)


def _make_raw_payload(rng: random.Random):
    records = []
    for label in _make_labels(rng, rng.randint(1, 4)):
        row = make_cover_cell(rng)
        record = {name: row[name] for name in FEATURES} | {
            WIRE_LABEL: label,
            "Unnamed: 0": 4,
        }
        record[rng.choice(FEATURES)] = rng.choice(
            ("12", "NaN", True, [1], {}, 1e-3, 5, 6)
        )
        del record[rng.choice(FEATURES)]
        records.append(record)
    return records[0] if len(records) == 1 else records


def _make_processed_payload(rng: random.Random) -> dict:
    labels = _make_labels(rng, rng.randint(1, 4))
    vectors = [
        [
            rng.choice(MISSING_VALUES) if rng.random() < 0.1 else rng.gauss(0, 1)
            for _ in FEATURES
        ]
        for _ in labels
    ]
    return {"y_true": labels, "normalized_features": vectors}


def _make_result_payload(rng: random.Random) -> dict:
    labels = _make_labels(rng, rng.randint(1, 6))
    return {
        "y_pred": [rng.choice((label, label, 1, 4, 8)) for label in labels],
        "y_true": labels,
    }


def _make_commits() -> list[dict]:
    commits = [
        ("ml-results", "ml_results", 0, 200, 1),
        ("ml-results", "ml_results", 0, 51, 2),
        ("ml-results", "ml_results", 0, 40, 2),
        ("ml-results", "ml_results", 0, None, 2),
        ("ml-results", "ml_results", 2, 2**40 + 100, 1),
        ("ml-results", "ml_results", 2, None, 3),
        ("ML-results", "ml_results", 1, 100, 9),
        ("audit", "ml_results", 0, 100, 1),
        ("audit", "ml_results", 0, 100, 1),
        ("audit", "raw_data", 1, 10**6, 1),
        ("audit", "raw_data", 7, 3, 1),
        ("audit", "Raw_data", 0, 3, 1),
    ]
    columns = ("group_name", "topic", "partition_no", "next_offset")
    return [
        dict(
            zip(columns, commit),
            committed_at=START_TIME + timedelta(minutes=40 * commit[-1]),
        )
        for commit in commits
    ]


def _make_csv_lines(rng: random.Random) -> list[dict]:
    expected = [*FEATURES, WIRE_LABEL]
    headers = {
        "exact.csv": expected,
        "indexed.csv": ["", *expected],
        "reördered 1.csv": ["Unnamed: 0", '"note, long"', *reversed(expected), ""],
        "quoted.csv": [f'"{name}"' for name in expected],
        "spaced.csv": [*FEATURES, f" {WIRE_LABEL}"],
        "doubled.csv": [*expected, "slope"],
    }
    edge_cases = (
        "",
        "NaN",
        "nan",
        "inf",
        "1d",
        " 4 ",
        '"5"',
        '"1,5"',
        "+.5e1",
        "2.",
        "1e999",
        '"7',
    )
    lines = [
        {"file_name": "headless.csv", "line_no": 2, "line": "1,2"},
        {"file_name": "blank.csv", "line_no": 3, "line": ""},
        {"file_name": "header only.csv", "line_no": 1, "line": ",".join(expected)},
    ]
    for name, header in headers.items():
        texts = [",".join(header), "", " ", ",".join(header), "1,2,3"]
        for _ in range(150 if name == "exact.csv" else 20):
            fields = [str(rng.randint(0, 7)) for _ in header]
            fields[rng.choice((0, 2, 3, -1))] = rng.choice(
                (*edge_cases, "2.5", "1e9", "-0")
            )
            texts.append(",".join(fields))
        numbered = enumerate(
            texts if name != "quoted.csv" else texts[:1] + texts[5:], start=1
        )
        lines += [
            {"file_name": name, "line_no": line_no, "line": text}
            for line_no, text in numbered
        ]
    return lines
