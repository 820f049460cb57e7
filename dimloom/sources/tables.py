"""Readers for the stored tables of the mart's landing area."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` stored under ``folder``.

    Columns are selected and filtered lazily, so Parquet column pruning and
    predicate pushdown reach the scan.
    """
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def customer_load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_load")


def product_load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_load")


def sales_load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_load")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_customer")


def audit_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_rules")


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files")
