"""From raw documents to training tokens, stage by stage.

Each stage works on what the one before it kept.  ``run`` writes every stage's result to
the shared checkpoint folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimloom.config import scratch_path
from dimloom.llm import bpe, contamination, near_duplicates, quality_model, repeated_lines
from dimloom.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that read unlike trusted text."""
    return quality_model.keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has, and drops documents left empty by that."""
    return repeated_lines.keep_new_lines(docs)


def first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.keep_first_copies(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a test item."""
    return contamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text they decode to."""
    return bpe.tokenized(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("near dedup", first_copies),
    ("decontamination", clean_of_benchmark),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents stored in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
