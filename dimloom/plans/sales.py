"""Sales jobs: measures, the immutable sales fact, keys, numbering and reference checks."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.config import LOAD_TIME, ntz
from dimloom.functions.calendar import date_attributes, date_key, date_spine, date_spine_between
from dimloom.functions.columns import sales_hash_key as hash_key_expr
from dimloom.functions.money import with_measures
from dimloom.operators.constraints import unpivot_counts
from dimloom.operators.dedup import keep_distinct
from dimloom.operators.rules import breaks_any
from dimloom.operators.sequence import number_rows
from dimloom.operators.temporal import SALTS
from dimloom.sources import tables
from dimloom.sources.catalog import load_rules
from dimloom.sources.store import replace_partition
from dimloom.specs import SALES, SALES_FACT_COLUMNS

SALES_COLUMNS = SALES.source_columns + ["batch_id"]

# The days the mart's calendar covers: the 36 monthly batches of 2022-2024.
CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)


def accepted_lines(spark: SparkSession, feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Sales lines without within-batch repeats, breaking no enabled sales predicate rule."""
    predicates = load_rules(spark, rules, SALES.table_name, kind="predicate")
    unique = keep_distinct(feed, SALES.source_columns, within=["batch_id"])
    return unique.where(~breaks_any(predicates))


def fact_lines(lines: DataFrame, load_time: dt.datetime, first_number: int = 1) -> DataFrame:
    """Fact rows: measures, load time and a line number that grows with the batch.

    Numbers are consecutive from ``first_number`` in (batch_id, line columns)
    order, so every line of a later batch is numbered after every earlier one.
    """
    measured = with_measures(lines).withColumn("update_time", ntz(load_time))
    order = [F.col("batch_id").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in SALES.source_columns]
    numbered = number_rows(measured, order, start=first_number, name="sales_line_number")
    return numbered.select(*SALES_FACT_COLUMNS)


def load_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact after appending every batch's accepted lines."""
    lines = accepted_lines(spark, tables.sales_load(spark, folder), tables.audit_rules(spark, folder))
    return fact_lines(lines, LOAD_TIME)


def fact_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact's lines and measures without line numbers, for reports that aggregate them.

    Numbering needs a total order over all lines; totals do not, so reports skip it.
    """
    lines = accepted_lines(spark, tables.sales_load(spark, folder), tables.audit_rules(spark, folder))
    return with_measures(lines).withColumn("update_time", ntz(LOAD_TIME))


def sales_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales line with its value, cost and margin."""
    return with_measures(tables.sales_load(spark, folder).select(*SALES_COLUMNS))


def sales_hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales line with the UUID-shaped MD5 of its product id and SKU."""
    return tables.sales_load(spark, folder).select(*SALES_COLUMNS, hash_key_expr().alias("hash_key"))


def sales_line_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales line numbered 1..n in ascending order of all its columns, NULLs first."""
    feed = tables.sales_load(spark, folder).select(*SALES_COLUMNS)
    order = [F.col(c).asc_nulls_first() for c in SALES_COLUMNS]
    numbered = number_rows(feed, order, name="sales_line_number")
    return numbered.select("sales_line_number", *SALES_COLUMNS)


def calendar_keys(spark: SparkSession) -> DataFrame:
    """The yyyymmdd keys of the mart's calendar."""
    return date_spine(spark, CALENDAR_START, CALENDAR_END).select(date_key(F.col("date")).alias("date_key"))


def known_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-NULL customer id of the customer feed and the stored dimension."""
    feed = tables.customer_load(spark, folder).select("customer_id")
    dim = tables.dim_customer(spark, folder).select("customer_id")
    return feed.unionByName(dim).where(F.col("customer_id").isNotNull()).distinct()


def with_reference_flags(spark: SparkSession, folder: str, lines: DataFrame) -> DataFrame:
    """Adds missing_date and missing_customer; NULL keys are never missing.

    The calendar has a fixed number of days and is broadcast; the customer keys
    are joined as a distinct set, left to adaptive execution to broadcast or
    shuffle by their actual size.  Lines of one customer are spread over SALTS parts.
    """
    cal = F.broadcast(calendar_keys(spark).withColumn("_cal", F.lit(True)))
    cust = known_customers(spark, folder).select(F.col("customer_id").alias("_known_id"), F.lit(True).alias("_cust"))
    cust = cust.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64(lines["order_id"]), F.lit(SALTS)).cast("int")
    flagged = lines.join(cal, lines["sales_date_key"] == cal["date_key"], "left").join(
        cust, (lines["customer_id"] == cust["_known_id"]) & (salt == cust["_salt"]), "left"
    )
    return flagged.select(
        *lines.columns,
        (F.col("sales_date_key").isNotNull() & F.col("_cal").isNull()).alias("missing_date"),
        (F.col("customer_id").isNotNull() & F.col("_cust").isNull()).alias("missing_customer"),
    )


def sales_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines whose date key has no calendar day or whose customer is unknown."""
    lines = tables.sales_load(spark, folder).select(*SALES_COLUMNS)
    flagged = with_reference_flags(spark, folder, lines)
    return flagged.where(F.col("missing_date") | F.col("missing_customer"))


def lacks_value() -> Column:
    """Whether a fact line has NULL in a column that must have a value."""
    required = ["sales_date_key", "customer_id", "product_sku", "order_id", "unit_price", "unit_cost"]
    return reduce(or_, [F.col(c).isNull() for c in required])


def with_blocking_checks(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Adds held_not_null and held_unknown_date: the checks that keep a fact line from being published."""
    cal = F.broadcast(calendar_keys(spark).withColumn("_cal", F.lit(True)))
    joined = lines.join(cal, lines["sales_date_key"] == cal["date_key"], "left")
    unknown = F.col("sales_date_key").isNotNull() & F.col("_cal").isNull()
    return joined.select(*lines.columns, lacks_value().alias("held_not_null"), unknown.alias("held_unknown_date"))


def through_gate(spark: SparkSession, lines: DataFrame) -> dict[str, DataFrame]:
    """The lines to publish (``fact_sales``), and the held ones with the checks they break (``held_sales``)."""
    flagged = with_blocking_checks(spark, lines)
    held = F.col("held_not_null") | F.col("held_unknown_date")
    return {"held_sales": flagged.where(held), "fact_sales": flagged.where(~held).select(*lines.columns)}


def publish_sales_batch(spark: SparkSession, lines: DataFrame, root: str, batch_id: int) -> None:
    """Stores one batch's clean and held fact lines; a rerun replaces that batch in both tables."""
    for name, rows in through_gate(spark, lines.where(F.col("batch_id") == batch_id)).items():
        replace_partition(rows, os.path.join(root, name), {"batch_id": batch_id})


def publish_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, how many fact lines pass the publish gate and how many each blocking check holds back."""
    flagged = with_blocking_checks(spark, fact_measures(spark, folder))
    held = F.col("held_not_null") | F.col("held_unknown_date")
    return flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("held_not_null").alias("held_not_null"),
        F.count_if("held_unknown_date").alias("held_unknown_date"),
        F.count_if(held).alias("held_lines"),
        F.count_if(~held).alias("published_lines"),
        F.sum(F.when(~held, F.col("sales_value"))).alias("published_value"),
    )


FACT_CHECKS = ["not_null", "unknown_date", "unknown_customer", "negative_quantity", "zero_quantity", "date_mismatch"]


def fact_sales_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the sales fact's NOT NULL and reference constraints, one row per check."""
    fact = fact_measures(spark, folder)
    flagged = with_reference_flags(spark, folder, fact)
    mismatch = (
        F.col("sales_date_key").isNotNull()
        & F.col("sales_timestamp").isNotNull()
        & (F.col("sales_date_key") != date_key(F.col("sales_timestamp")))
    )
    checks = {
        "not_null": lacks_value(),
        "unknown_date": F.col("missing_date"),
        "unknown_customer": F.col("missing_customer"),
        "negative_quantity": F.col("quantity") < 0,
        "zero_quantity": F.col("quantity") == 0,
        "date_mismatch": mismatch,
    }
    counts = flagged.agg(*[F.count_if(F.coalesce(checks[c], F.lit(False))).alias(c) for c in FACT_CHECKS])
    return unpivot_counts(counts, FACT_CHECKS)


def sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension over exactly the days on which sales happened."""
    sales = tables.sales_load(spark, folder)
    bounds = sales.agg(
        F.min(F.to_date("sales_timestamp")).alias("first_day"), F.max(F.to_date("sales_timestamp")).alias("last_day")
    )
    return date_attributes(date_spine_between(bounds, "first_day", "last_day"))
