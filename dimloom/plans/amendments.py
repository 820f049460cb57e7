"""Later decisions about rows that the nightly load has stored: withdrawn batches and released rows.

Both leave a record that every later load honours.  A stopped run may be started again and
ends as an uninterrupted one; a run with nothing left to do changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.config import checkpoint_root
from dimloom.operators.quarantine import first_per_key
from dimloom.operators.rules import breaks_any
from dimloom.plans import nightly
from dimloom.plans.audits import email_claims
from dimloom.plans.nightly import HISTORY, KEYED_TABLES, WITHDRAWN, Inputs, Warehouse
from dimloom.sources.buckets import matching, refresh
from dimloom.sources.catalog import load_rules
from dimloom.sources.store import exists, overwrite_partitions, replace_partition
from dimloom.specs import FEEDS_BY_NAME

CHANGED_KEYS = {"customer": ["customer_id"], "product": ["product_id", "sku"], "sales": ["order_id"]}


def _without_batch(spark: SparkSession, path: str, batch_id: int, **more: str) -> None:
    if exists(spark, path):
        replace_partition(spark.read.parquet(path).where(F.lit(False)), path, {"batch_id": batch_id} | more)


def withdraw(spark: SparkSession, inputs: Inputs, warehouse_root: str, batch_id: int) -> bool:
    """Takes a wrongly delivered batch out of every stored table, as if it had never arrived.

    Returns False, and changes nothing, when the batch is not there.  Customers, profiles
    and products of the batch are rebuilt from their other rows, so a row that had been
    dropped as a repeat of the batch's counts again.  The files that delivered the batch are
    never read again; a corrected delivery has new files and loads like any other batch.
    """
    checkpoint_root(spark)
    wh = Warehouse(warehouse_root)
    keys_path = wh.path("_withdrawn_keys")
    if "withdrawing" not in nightly._journal(spark, wh, batch_id):
        current = inputs.without(nightly.withdrawn_batches(spark, wh))
        found = False
        for feed, keys in CHANGED_KEYS.items():
            rows = nightly.change_log(spark, wh, current, feed).where(F.col("batch_id") == batch_id)
            rows = rows.select("batch_id", *keys).distinct().checkpoint()
            replace_partition(rows, f"{keys_path}/{feed}", {"batch_id": batch_id})
            found = found or not rows.isEmpty()
        if not found:
            return False
        nightly._record(spark, wh, batch_id, "withdrawing")

    files = inputs.feed_files.where(F.col("batch_id") == batch_id).select("batch_id", "file_name", "received_time")
    batch = spark.range(1).select(F.lit(batch_id).alias("batch_id"))
    files.unionByName(batch, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(wh.path("_withdrawn"))
    for feed, spec in FEEDS_BY_NAME.items():
        for table in ("landing", "quarantine", "shared_values", "passed"):
            _without_batch(spark, wh.path(table, feed), batch_id)
        for table in ("audit_log", "duplicate_counts"):
            _without_batch(spark, wh.path(table), batch_id, table_name=spec.table_name)
        released = wh.path("released", feed)
        if exists(spark, released):
            rows = spark.read.parquet(released)
            for (number,) in rows.where(F.col("batch_id") == batch_id).select("release").distinct().collect():
                kept = rows.where((F.col("release") == number) & (F.col("batch_id") != batch_id)).checkpoint()
                replace_partition(kept, released, {"release": number})
    for table in ("fact_sales", "held_sales", "held_customer", "taken_emails", "rejected_files"):
        _without_batch(spark, wh.path(table), batch_id)

    current = inputs.without(nightly.withdrawn_batches(spark, wh))
    customers, products = (
        spark.read.parquet(f"{keys_path}/{feed}").where(F.col("batch_id") == batch_id).select(*CHANGED_KEYS[feed]) for feed in ("customer", "product")
    )
    if wh.keyed(spark, "dim_customer").published():
        nightly.refresh_customers(spark, wh, current, customers)
    if wh.keyed(spark, "profile").published():
        nightly.refresh_profiles(spark, wh, current, customers)
    if wh.keyed(spark, "dim_product").published():
        nightly.refresh_products(spark, wh, current, products)
    failures = wh.keyed(spark, "first_failures")
    if failures.published():
        key, stored = KEYED_TABLES["first_failures"], failures.read()
        failing = spark.read.parquet(wh.path("quarantine", "customer")).select(*stored.columns)
        gone = stored.where(F.col("batch_id") == batch_id).select(*key).checkpoint()
        refresh(failures, gone, lambda keys: first_per_key(matching(failing, keys, "left_semi"), key, "src_seq"))
    holders = wh.keyed(spark, "email_holders")
    if holders.published():
        emails = holders.read().where(F.col("batch_id") == batch_id).select("email").distinct().checkpoint()

        def claims(keys: DataFrame) -> DataFrame:
            stored, log = (matching(t, keys, "left_semi") for t in (current.dim_customer, nightly.change_log(spark, wh, current, "customer")))
            return email_claims(spark, stored, log, current.rules)

        refresh(holders, emails, claims)
    nightly._record(spark, wh, batch_id, WITHDRAWN)
    return True


def release(spark: SparkSession, rules: DataFrame, warehouse_root: str) -> int:
    """Moves stored quarantine rows that break no rule of the catalog ``rules`` to the next load of their feed.

    Returns how many.  The rows keep all their columns.  The next batch that is loaded takes
    them up, with the same catalog, and no later one does.
    """
    checkpoint_root(spark)
    wh = Warehouse(warehouse_root)
    steps = nightly._journal(spark, wh, HISTORY)
    listed = {int(s.split(":")[1]) for s in steps if s.startswith("releasing:")}
    open_ones = listed - {int(s.split(":")[1]) for s in steps if s.startswith("released:")}
    number = max(open_ones) if open_ones else max(listed, default=0) + 1
    if not open_ones:
        found = 0
        for feed, spec in FEEDS_BY_NAME.items():
            held = spark.read.parquet(wh.path("quarantine", feed))
            fit = held.where(~breaks_any(load_rules(spark, rules, spec.table_name, kind="predicate")))
            fit = fit.withColumn("release", F.lit(number)).checkpoint()
            found += fit.count()
            replace_partition(fit, wh.path("released", feed), {"release": number})
        if not found:
            return 0
        nightly._record(spark, wh, HISTORY, f"releasing:{number}")

    # From here on the list is settled: a run that goes on after a stop takes the same rows out.
    total = 0
    for feed in FEEDS_BY_NAME:
        path = wh.path("quarantine", feed)
        rows = spark.read.parquet(wh.path("released", feed)).where(F.col("release") == number).drop("release")
        batches = {r["batch_id"]: r["count"] for r in rows.groupBy("batch_id").count().collect()}
        total += sum(batches.values())
        held = spark.read.parquet(path).where(F.col("batch_id").isin(list(batches)))
        kept = matching(held, rows.select(*held.columns), "left_anti").checkpoint()
        overwrite_partitions(kept, path, ["batch_id"])
        for batch in batches.keys() - {r[0] for r in kept.select("batch_id").distinct().collect()}:
            _without_batch(spark, path, batch)
    nightly._record(spark, wh, HISTORY, f"released:{number}")
    return total
