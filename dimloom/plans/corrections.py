"""Jobs that revisit earlier loads: withdrawn batches, released quarantine rows, past states of the history."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.config import LOAD_TIME, ntz
from dimloom.functions.columns import fingerprint
from dimloom.functions.money import with_measures
from dimloom.operators.constraints import DIM_CUSTOMER_NOT_NULL
from dimloom.operators.rules import FAILED, breaks_any
from dimloom.operators.scd2 import CUSTOMER_SCD2, merge_batch, rebuild_history
from dimloom.operators.scd3 import product_dimension
from dimloom.operators.sequence import hot_keys, hot_split, month_bucket, neighbours
from dimloom.plans import audits, customers, products, reports, sales
from dimloom.sources import tables
from dimloom.sources.catalog import load_rules
from dimloom.specs import CUSTOMER_TRACKED, DIM_CUSTOMER_COLUMNS

# Columns that are made anew by every load and say nothing about a row's content.
GENERATED = ("hash_key", "sales_line_number")


def mart_tables(spark: SparkSession, folder: str, without_batch: int | None = None) -> dict[str, DataFrame]:
    """The four mart tables built from all feed rows, or from those outside one batch.

    The fact comes without line numbers.
    """
    rules = tables.audit_rules(spark, folder)

    def feed(name: str) -> DataFrame:
        rows = tables.read_table(spark, folder, name)
        return rows if without_batch is None else rows.where(~F.col("batch_id").eqNullSafe(F.lit(without_batch)))

    changes = customers.accepted_changes(spark, feed("customer_load"), rules)
    lines = sales.accepted_lines(spark, feed("sales_load"), rules)
    return {
        "dim_customer": rebuild_history(changes, CUSTOMER_SCD2, LOAD_TIME),
        "dim_customer_profile": reports.profile_of(changes),
        "dim_product": product_dimension(products.accepted_products(spark, feed("product_load"), rules), LOAD_TIME),
        "fact_sales": with_measures(lines).withColumn("update_time", ntz(LOAD_TIME)),
    }


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row that counts the rows of both tables, those removed and those added; repeated rows count."""
    cols = [c for c in before.columns if c not in GENERATED]
    sides = before.select(*cols, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select(*cols, F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    )
    copies = sides.groupBy(*cols).agg(F.sum("_before").alias("_b"), F.sum("_after").alias("_a"))
    counts = {
        "rows_before": F.col("_b"),
        "rows_after": F.col("_a"),
        "removed_rows": F.greatest(F.col("_b") - F.col("_a"), F.lit(0)),
        "added_rows": F.greatest(F.col("_a") - F.col("_b"), F.lit(0)),
    }
    return copies.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name) for name, n in counts.items()])


def withdraw_batch(spark: SparkSession, folder: str, batch_id: int = 12) -> DataFrame:
    """What taking a wrongly delivered batch out of the mart changes in each table."""
    before, after = mart_tables(spark, folder), mart_tables(spark, folder, without_batch=batch_id)
    out = None
    for name, table in before.items():
        row = row_changes(table, after[name]).select(F.lit(name).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def customer_history_as_of_batch(spark: SparkSession, folder: str, batch_id: int = 18) -> DataFrame:
    """The customer dimension as a report saw it after the given batch.

    Only rows delivered up to that batch count, also when repeats are removed.
    """
    feed = tables.customer_load(spark, folder).where(F.col("batch_id") <= batch_id)
    changes = customers.accepted_changes(spark, feed, tables.audit_rules(spark, folder))
    merged = merge_batch(tables.dim_customer(spark, folder), changes, CUSTOMER_SCD2, LOAD_TIME, with_action=False)
    return merged.select(*DIM_CUSTOMER_COLUMNS)


def dim_customer_changes(spark: SparkSession, folder: str, batch_id: int = 18) -> DataFrame:
    """The versions that a batch removes from the customer dimension and those it adds.

    Only customers with rows in the batch can differ, so only they are worked out.
    """
    feed, stored = tables.customer_load(spark, folder), tables.dim_customer(spark, folder)
    rules = tables.audit_rules(spark, folder)
    keys = feed.where(F.col("batch_id") == batch_id).select(F.col("customer_id").alias("_key")).distinct()

    def own(rows: DataFrame) -> DataFrame:
        return rows.join(keys, F.col("customer_id") == F.col("_key"), "left_semi")

    sides = []
    for name, last in (("removed", batch_id - 1), ("added", batch_id)):
        changes = customers.accepted_changes(spark, own(feed.where(F.col("batch_id") <= last)), rules)
        rows = merge_batch(own(stored), changes, CUSTOMER_SCD2, LOAD_TIME, with_action=False)
        sides.append(rows.select(*DIM_CUSTOMER_COLUMNS, F.lit(name).alias("change")))
    same = [c for c in DIM_CUSTOMER_COLUMNS if c != "hash_key"]
    hashes = {name: F.sort_array(F.collect_list(F.when(F.col("change") == name, F.coalesce("hash_key", F.lit(""))))) for name in ("removed", "added")}
    # Equal versions are a few repeated rows at most.
    groups = sides[0].unionByName(sides[1]).groupBy(*same).agg(*[h.alias(f"_{name}") for name, h in hashes.items()])
    more = F.size("_added") > F.size("_removed")
    extra = F.slice(F.when(more, F.col("_added")).otherwise(F.col("_removed")), 1, F.abs(F.size("_added") - F.size("_removed")))
    rows = groups.select(F.when(more, "added").otherwise("removed").alias("change"), *same, F.explode(extra).alias("_hash"))
    return rows.withColumn("hash_key", F.nullif("_hash", F.lit(""))).select("change", *DIM_CUSTOMER_COLUMNS)


def changed_rules(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """The rule catalog after its changes; of several changes to a rule the last one counts."""
    new = F.struct(F.col("sql_constraint"), F.col("enabled"))
    last = changes.groupBy("audit_rule_id").agg(F.max_by(new, "change_id").alias("_new"))
    joined = rules.join(F.broadcast(last), "audit_rule_id", "left")  # at most one row per rule
    changed = F.col("_new").isNotNull()

    def value(name: str):
        return F.when(changed, F.col(f"_new.{name}")).otherwise(F.col(name)).alias(name)

    return joined.select(*[value(c) if c in ("sql_constraint", "enabled") else F.col(c) for c in rules.columns])


def released_rows(spark: SparkSession, feed: DataFrame, rules: DataFrame, later: DataFrame, audit: audits.AuditSpec) -> DataFrame:
    """Quarantined rows, with all their columns, that break no rule of the later catalog."""
    predicates = load_rules(spark, later, audit.feed.table_name, kind="predicate")
    held = audits.quarantined(spark, feed, rules, audit)
    return held.where(~breaks_any(predicates)) if predicates else held


def recalled_rows(spark: SparkSession, feed: DataFrame, rules: DataFrame, later: DataFrame, audit: audits.AuditSpec) -> DataFrame:
    """Rows that broke no rule when they were loaded but break one of the later catalog, with the ids of those rules."""
    before = load_rules(spark, rules, audit.feed.table_name, kind="predicate")
    failing = audits.quarantined(spark, feed, later, audit)
    return failing.where(~breaks_any(before)) if before else failing


def _rows_by_feed(spark: SparkSession, folder: str, choose) -> DataFrame:
    """What ``choose(spark, feed, rules, later rules, audit)`` gives for each feed, in common columns."""
    rules = tables.audit_rules(spark, folder)
    later = changed_rules(rules, tables.read_table(spark, folder, "audit_rule_changes"))
    out = None
    for audit in audits.AUDITS.values():
        rows = choose(spark, tables.read_table(spark, folder, audit.feed.table_name), rules, later, audit).select(
            F.lit(audit.feed.table_name).alias("table_name"),
            audit.record_id().alias("record_id"),
            (F.lit(None) if audit.feed.seq else F.col("order_id")).cast("string").alias("order_id"),
            (F.col(audit.feed.seq) if audit.feed.seq else F.lit(None)).cast("bigint").alias("src_seq"),
            "batch_id",
            "created_time",
            F.col(FAILED).alias("failed_rules"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def recall_failed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows of all feeds that fail since rules were switched on or tightened."""
    return _rows_by_feed(spark, folder, recalled_rows)


def quarantine_release(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows of all feeds that pass since their rules were switched off or relaxed."""
    return _rows_by_feed(spark, folder, released_rows)


def with_damage(dim: DataFrame) -> DataFrame:
    """Stored customer versions with ``reason``: why a row cannot stay in the dimension, NULL when it can.

    Of the sound rows that start one customer's version at the same time, the highest sequence stays.
    """
    required = [c for c in DIM_CUSTOMER_NOT_NULL if c not in ("hash_key", "is_active")]
    domains = {"account_status": (0, 1), "customer_type": ("S", "P", "M"), "gender": ("M", "F", "O")}
    fault = F.when(reduce(or_, [F.col(c).isNull() for c in required]), "not_null")
    for name, allowed in domains.items():
        fault = fault.when(~F.col(name).isin(*allowed), f"{name}_domain")
    same_start = Window.partitionBy("customer_id", "effective_start_date", "_fault").orderBy(F.col("src_seq").desc_nulls_last())
    rows = dim.withColumn("_fault", fault).withColumn("_place", F.row_number().over(same_start))
    repeated = F.when(F.col("_place") > 1, "version_key")
    return rows.withColumn("reason", F.coalesce("_fault", repeated)).drop("_fault", "_place")


def repaired(dim: DataFrame) -> DataFrame:
    """The sound versions with ends, current flags and hash keys that fit together; gaps stay."""
    rows = with_damage(dim).where(F.col("reason").isNull()).drop("reason")
    hot = hot_keys(rows.select("customer_id"), ["customer_id"])
    if hot:
        rows = rows.withColumn("_split", hot_split(["customer_id"], hot, month_bucket(F.col("effective_start_date"))))
    start, end = "effective_start_date", F.col("effective_end_date")
    rows = neighbours(rows, ["customer_id"], [start], nxt=[start], split="_split" if hot else None)
    following = F.col(f"_next.{start}")
    fits = (end > F.col(start)) & (following.isNull() | (end <= following))
    rows = rows.withColumn("effective_end_date", F.when(fits, end).otherwise(following))
    rows = rows.withColumn("is_active", end.isNull().cast("int")).withColumn("hash_key", fingerprint(rows, CUSTOMER_TRACKED))
    return rows.select(*DIM_CUSTOMER_COLUMNS)


def repair_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The stored customer dimension, repaired so that it passes every check of its publish."""
    return repaired(tables.dim_customer(spark, folder))
