"""Queries that run each operator on a data directory's ``documents`` table with standard settings.

Every query takes ``(spark, data_dir)`` and returns per-document results. When an operator returns
text, the query outputs its digest instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groveline.llm import (
    exact_dedup,
    language,
    licences,
    mixing,
    near_duplicates,
    packing,
    pii,
    quality,
    substring_dedup,
    suffix_dedup,
)
from groveline.llm.documents import read_documents
from groveline.llm.pii_candidates import BASE_KINDS
from groveline.llm.pii_examples import generate_synthetic_examples

STANDARD_MIX = mixing.MixConfig(weights=(5, 2, 1), total_share=1.0, max_epochs=3)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter ``held_out`` of training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = F.expr("crc32(CAST(doc_id AS STRING)) % 4 <=> 2")
    predictions_df = language.detect_languages(
        docs, language.fit_profile(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence, separating near-duplicates."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return packing.plan_packing(
        near_duplicates.with_duplicate_clusters(docs, "class"), cluster="class"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 400-byte substrings that occur more than once."""
    return suffix_dedup.remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _count_removed(),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality results for its language and source."""
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return near_duplicates.similarity_join(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the document to keep per text, checking the newer half against an index of the older."""
    dedup_df = exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir), n_loads=2
    )
    return dedup_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences declared in each document and how restrictive they are."""
    return licences.scan_licences(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that ``STANDARD_MIX`` samples from each document, including repeats."""
    plan_df = mixing.plan_mix(read_documents(spark, data_dir), STANDARD_MIX)
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans. The counts and digest cover only well-formed values."""
    docs = read_documents(spark, data_dir)
    redacted_df = pii.redact(docs, pii.fit_detector(generate_synthetic_examples(docs)))
    base_spans = F.filter("spans", lambda span: span.probability.isNull())

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return redacted_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 20-word sequences seen earlier in the corpus."""
    return substring_dedup.remove_repeated_words(
        read_documents(spark, data_dir)
    ).select(
        "doc_id", "n_words", _count_removed(), F.sha2("kept", 256).alias("kept_sha256")
    )


def _count_removed() -> Column:
    return F.expr(
        "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
    )
