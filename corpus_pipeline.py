"""Build a sequence packing plan from a table of raw documents.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one, and its result is materialised to the
cluster's shared storage before the next stage starts. All stages handle texts of any length without
truncation and return empty output for empty input. All but the last return input rows unmodified,
passing through any extra columns; the last stage ignores extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from groveline.llm import exact_dedup, language, mixing, near_duplicates, packing
from groveline.llm.documents import read_documents
from groveline.llm.queries import STANDARD_MIX
from groveline.llm.staging import materialise
from groveline.session import get_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language profile on rows with a ``lang`` and keep texts with an unambiguous language.

    Drops texts that are null or empty, contain no letters, match no fitted language or tie between
    two. If no row has a ``lang``, all rows are dropped. Nulls in other columns have no effect.
    Duplicate rows are kept or dropped together.
    """
    return language.filter_by_language(docs, language.fit_profile(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the lowest id.

    Null and empty texts are treated as equal. Null ids sort last. Only one row is kept among
    duplicates or ties.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near-duplicate texts.

    Texts with no words, including nulls, form one cluster. Null ids sort last. Only one row is
    kept among duplicates or ties.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row up to three times with the same id.

    Null and empty texts have zero weight, and a null source is treated as its own source. Ties are
    broken with a fixed seed. Duplicate rows are each emitted the same number of times.
    """
    return mixing.mix_sources(docs, STANDARD_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's words into sequences, assigning duplicate rows to different sequences.

    Null and empty texts are skipped, and long texts span several sequences. Null sources and ids
    are treated as ordinary values. Ties are broken by lowest id.
    """
    return packing.plan_packing(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the plan, as Parquet")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.output)
