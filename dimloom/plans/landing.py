"""Landing jobs: raw feed files of a batch become typed landing rows, or are rejected whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimloom.sources import csv_feed, tables


def land_customer_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customer records of every file that conforms to the declared schema."""
    return csv_feed.land(tables.feed_files(spark, folder), "customer")[0]


def land_product_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed product records of every file that conforms to the declared schema."""
    return csv_feed.land(tables.feed_files(spark, folder), "product")[0]


def land_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales records, with their product hash key, of every conforming file."""
    return csv_feed.land(tables.feed_files(spark, folder), "sales")[0]


def csv_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw file failing schema conformance, with its first offending record, column and value."""
    return csv_feed.all_rejected(tables.feed_files(spark, folder))
