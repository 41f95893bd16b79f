"""Small synthetic corpora for the tests."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession

from groveline.sources.tables import table_path
from tests.support import assert_same_rows, make_df, get_physical_plan

# Column names that collide with the operators' output or intermediate columns.
COLLIDING_COLUMNS = (
    "id variant row content digest kept size copies count spans score guess lang_pred bucket node "
    "n_words limits category cluster bin_id"
).split()
SCHEMA = ", ".join(
    [
        "doc_id BIGINT",
        *(f"{name} STRING" for name in ("text", "lang", "source", *COLLIDING_COLUMNS)),
    ]
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed, n_words: int, alphabet: str = "abcdefghiklmnoprstu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, prefix: str = "edit") -> str:
    return " ".join(
        f"{prefix}{i}" if i in positions else word for i, word in enumerate(words(text))
    )


def make_doc(doc_id, text, lang="en", source="web") -> dict:
    extra_columns = {name: f"own {name}" for name in COLLIDING_COLUMNS}
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
    } | extra_columns


def make_docs(texts, first_id: int = 0, **columns) -> list[dict]:
    return [
        make_doc(doc_id, text, **columns) for doc_id, text in enumerate(texts, first_id)
    ]


def make_documents_df(
    spark: SparkSession, rows: list[dict], n_partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, SCHEMA).repartition(n_partitions)


def make_edge_case_docs() -> list[dict]:
    """Build documents covering nulls in every column, empty and long texts, and duplicate rows and IDs."""
    duplicate_doc = make_doc(-7, make_random_text("twice", 90))
    return [
        make_doc(-1, None),
        make_doc(-2, ""),
        make_doc(-3, " \t\r\n\x0b\x0c "),
        make_doc(-4, make_random_text("no lang", 70), lang=None),
        make_doc(-5, make_random_text("no source", 70), source=None),
        make_doc(
            -6,
            "größer als 😀  字\x00x \x1c\x85 "
            + make_random_text("wide", 80, "äßé字😀a"),
        ),
        duplicate_doc,
        duplicate_doc,
        make_doc(-8, make_random_text("one id", 60)),
        make_doc(-8, make_random_text("two texts", 65)),
        make_doc(-9, make_random_text("long", 60_000)),
        make_doc(None, make_random_text("no id", 75)),
        dict.fromkeys(duplicate_doc),
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())
