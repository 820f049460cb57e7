"""Product jobs: the type 3 product dimension and its price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimloom.config import LOAD_TIME
from dimloom.operators.dedup import keep_first
from dimloom.operators.rules import breaks_any
from dimloom.operators.scd3 import price_periods, product_dimension
from dimloom.operators.sequence import hot_keys
from dimloom.sources import tables
from dimloom.sources.catalog import load_rules
from dimloom.specs import PRODUCT


def accepted_products(spark: SparkSession, feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Product rows without repeats over all batches, breaking no enabled predicate rule."""
    predicates = load_rules(spark, rules, PRODUCT.table_name, kind="predicate")
    unique = keep_first(feed, PRODUCT.source_columns, "src_seq")
    return unique.where(~breaks_any(predicates))


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_products(spark, tables.product_load(spark, folder), tables.audit_rules(spark, folder))


def load_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The type 3 product dimension: current row per product and SKU with the previous different price."""
    return product_dimension(_accepted(spark, folder), LOAD_TIME)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every price period of every product and SKU."""
    keys = ["product_id", "sku"]
    hot = hot_keys(tables.product_load(spark, folder).select(*keys), keys)
    return price_periods(_accepted(spark, folder), keys, "created_time", "src_seq", hot=hot)
