"""The corpus operators applied to whole stored tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm import (
    bpe,
    collocations,
    contamination,
    language,
    near_duplicates,
    pages,
    personal_data,
    quality_model,
    quality_rules,
    repeated_lines,
    token_counts,
    whitening,
)
from dimloom.sources.tables import read_table


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in each document, to redact it before training."""
    return personal_data.span_digests(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has already given."""
    return repeated_lines.cleaned_texts(read_table(spark, folder, "documents"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What each document measures, which quality rules it fails, and whether it stays."""
    return quality_rules.document_verdicts(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, with digests to compare two encodings of a corpus."""
    return bpe.token_digests(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language each document is written in."""
    return language.document_languages(read_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return pages.main_texts(read_table(spark, folder, "pages"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """How unlike trusted text each document reads, and whether it stays."""
    return quality_model.document_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain test items, which would spoil later evaluations."""
    return contamination.contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its four leading components, for searches that no dominant direction spoils.

    A deviation too large for a 64-bit number is null.
    """
    out = whitening.whitened(read_table(spark, folder, "embeddings"))
    return out.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together, to find boilerplate and to plan vocabularies."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, to plan batches and to find texts longer than a context."""
    return token_counts.token_counts(read_table(spark, folder, "documents"))
