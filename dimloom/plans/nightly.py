"""The nightly load of one batch, end to end, restartable step by step.

Steps, in order:

1. ``land``: the batch's raw files become typed landing rows (whole files are
   rejected on any schema error) with a source sequence that grows across
   batches; the landing tables are partitioned by batch, customers with their
   address parts and fingerprint.  The rule catalog is stored for the later steps.
2. ``audit``: each feed's batch is deduplicated and audited; the log, the
   quarantines and the passed rows replace the batch's partitions.  Customers
   that fail for the first time join the quarantine that has one row per key.
3. ``dim_customer``: the type 2 versions of the customers in the batch are rebuilt
   from all their accepted changes, repaired, and published if every check passes.
4. ``profile``: the same customers' latest scoring attributes.
5. ``dim_product``: the type 3 rows of the products in the batch.
6. ``fact_sales``: the batch's accepted lines replace the batch's fact partition;
   lines that break a blocking check are held back in a table of their own.

Rows that were released from quarantine since the last load count as part of the
batch.  The three keyed tables are stored in hash buckets, and a load rewrites only
the buckets of its keys.  Every step writes whole partitions or new table versions,
so rerunning a step gives the same tables.  A journal records finished steps per
batch; a rerun after a stop skips them and continues with the first unfinished one.
Batches that were withdrawn are left out of everything a step reads.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from dimloom.config import LOAD_TIME, checkpoint_root, ntz, scratch_path, stored_rows
from dimloom.functions.columns import address_parts, fingerprint
from dimloom.functions.money import with_measures
from dimloom.operators.declared import read_constraints, require_declared
from dimloom.operators.dedup import keep_distinct, keep_first
from dimloom.operators.quarantine import first_per_key, insert_if_absent
from dimloom.operators.rules import breaks_any
from dimloom.operators.scd2 import CUSTOMER_SCD2, merge_batch
from dimloom.operators.scd3 import product_dimension
from dimloom.operators.sequence import number_within
from dimloom.operators.uniqueness import first_claims, taken_earlier
from dimloom.plans.audits import AUDITS, email_claims, quarantined, run_feed_audit
from dimloom.plans.corrections import repaired, with_damage
from dimloom.plans.reports import MART_CONSTRAINTS, profile_of
from dimloom.plans.sales import publish_sales_batch, through_gate
from dimloom.sources import csv_feed, tables
from dimloom.sources.buckets import BucketTable, matching, refresh
from dimloom.sources.catalog import load_rules, store_catalog
from dimloom.operators.constraints import dim_customer_violations, require_clean
from dimloom.sources.store import exists, overwrite_partitions, replace_partition
from dimloom.specs import CUSTOMER, CUSTOMER_TRACKED, DIM_CUSTOMER_COLUMNS, FEEDS_BY_NAME, PRODUCT, SALES, SALES_FACT_COLUMNS, FeedSpec

STEPS = ("land", "audit", "dim_customer", "profile", "dim_product", "fact_sales")

# Source sequence of landed rows: batch, then file in arrival order, then record.
# A record number fits in 31 bits, so files of a batch never overlap.
SEQ_FILE = 10**10
SEQ_BATCH = SEQ_FILE * 10**5
# Fact line numbers of a batch start at batch_id * LINE_SPAN.
LINE_SPAN = 10**14
# Lines of the n-th release from quarantine start that many spans further on.
RELEASE_SPAN = 10**11
# Journal entry of what is loaded before the first batch.
HISTORY = 0
# Journal entry that makes the steps finished before it count no more.
WITHDRAWN = "withdrawn"

KEYED_TABLES = {
    "dim_customer": ["customer_id"],
    "profile": ["customer_id"],
    "dim_product": ["product_id", "sku"],
    "first_failures": ["customer_id"],
    "email_holders": ["email"],
}


@dataclass(frozen=True)
class Inputs:
    """The stored tables a nightly load starts from."""

    feed_files: DataFrame
    rules: DataFrame
    dim_customer: DataFrame
    customer_load: DataFrame
    product_load: DataFrame
    sales_load: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        return cls(
            tables.feed_files(spark, folder),
            tables.audit_rules(spark, folder),
            tables.dim_customer(spark, folder),
            tables.customer_load(spark, folder),
            tables.product_load(spark, folder),
            tables.sales_load(spark, folder),
        )

    def history(self, feed: str) -> DataFrame:
        return {"customer": self.customer_load, "product": self.product_load, "sales": self.sales_load}[feed]

    def without(self, withdrawn: DataFrame) -> Inputs:
        """The same tables without what was withdrawn: whole batches, and files delivered for them."""
        batches = F.broadcast(withdrawn.select("batch_id").distinct())  # a row or a few for each withdrawal
        files = F.broadcast(withdrawn.where(F.col("file_name").isNotNull()).select("file_name", "received_time"))
        return replace(
            self,
            feed_files=matching(self.feed_files, files, "left_anti"),
            customer_load=matching(self.customer_load, batches, "left_anti"),
            product_load=matching(self.product_load, batches, "left_anti"),
            sales_load=matching(self.sales_load, batches, "left_anti"),
        )


class Warehouse:
    """Folder layout of the loaded mart."""

    def __init__(self, root: str):
        self.root = root

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def keyed(self, spark: SparkSession, name: str) -> BucketTable:
        return BucketTable(spark, self.path(name), KEYED_TABLES[name])


def _journal(spark: SparkSession, wh: Warehouse, batch_id: int) -> set[str]:
    path = wh.path("_journal")
    if not exists(spark, path):
        return set()
    rows = spark.read.parquet(path).where(F.col("batch_id") == batch_id).orderBy("finished_at").collect()
    steps = [r["step"] for r in rows]
    withdrawn = len(steps) - steps[::-1].index(WITHDRAWN) if WITHDRAWN in steps else 0
    return set(steps[withdrawn:])


def _record(spark: SparkSession, wh: Warehouse, batch_id: int, step: str) -> None:
    row = spark.createDataFrame([(batch_id, step, dt.datetime.now())], "batch_id int, step string, finished_at timestamp_ntz")
    row.write.mode("append").parquet(wh.path("_journal"))


def withdrawn_batches(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """(batch_id, file_name, received_time) of every withdrawal; no file for batches loaded as history."""
    path = wh.path("_withdrawn")
    return spark.read.parquet(path) if exists(spark, path) else spark.createDataFrame([], "batch_id int, file_name string, received_time timestamp_ntz")


def _feed_columns(spec: FeedSpec) -> list[str]:
    return spec.source_columns + (["src_seq"] if spec.seq else []) + ["batch_id"]


def _landed(spark: SparkSession, wh: Warehouse, feed: str, batch_id: int | None = None) -> DataFrame:
    df = spark.read.parquet(wh.path("landing", feed))
    df = df if batch_id is None else df.where(F.col("batch_id") == batch_id)
    return df.select(*_feed_columns(FEEDS_BY_NAME[feed]))


def change_log(spark: SparkSession, wh: Warehouse, inputs: Inputs, feed: str) -> DataFrame:
    """Every row of a feed so far: the stored history plus every landed batch."""
    history = inputs.history(feed).select(*_feed_columns(FEEDS_BY_NAME[feed]))
    return history.unionByName(_landed(spark, wh, feed)) if exists(spark, wh.path("landing", feed)) else history


def released_to(spark: SparkSession, wh: Warehouse, feed: str, batch_id: int) -> DataFrame | None:
    """Rows released from quarantine that the load of this batch takes up, with the number of their release."""
    mine = [int(s.split(":")[1]) for s in _journal(spark, wh, batch_id) if s.startswith("release:")]
    if not mine:
        return None
    rows = spark.read.parquet(wh.path("released", feed)).where(F.col("release").isin(mine))
    return rows.select(*_feed_columns(FEEDS_BY_NAME[feed]), "release")


def _take_up_releases(spark: SparkSession, wh: Warehouse, batch_id: int) -> None:
    """Gives every finished release that no load has taken up yet to this batch."""
    path = wh.path("_journal")
    if exists(spark, path):
        steps = spark.read.parquet(path).where(F.col("step").startswith("release")).select("batch_id", "step").collect()
        finished = {r["step"].split(":")[1] for r in steps if r["batch_id"] == HISTORY and r["step"].startswith("released:")}
        taken = {r["step"].split(":")[1] for r in steps if r["batch_id"] != HISTORY}
        for number in sorted(finished - taken, key=int):
            _record(spark, wh, batch_id, f"release:{number}")


# Steps -------------------------------------------------------------------------


def land_step(spark: SparkSession, wh: Warehouse, inputs: Inputs, batch_id: int) -> None:
    store_catalog(inputs.rules, wh.path("audit_rules"))
    _take_up_releases(spark, wh, batch_id)
    files = inputs.feed_files.where(F.col("batch_id") == batch_id)
    order = Window.partitionBy("batch_id").orderBy("received_time", "file_name")
    ranks = files.select("file_name", F.row_number().over(order).alias("_file_rank"))
    rejected_parts = []
    records = stored_rows(csv_feed.split_records(files))
    for feed, spec in FEEDS_BY_NAME.items():
        landed, rejected = csv_feed.land_records(records, feed)
        rejected_parts.append(rejected)
        if spec.seq:
            landed = landed.join(ranks, "file_name").withColumn(
                "src_seq",
                (
                    F.col("batch_id").cast("bigint") * SEQ_BATCH
                    + F.col("_file_rank").cast("bigint") * SEQ_FILE
                    + F.col("record_no")
                ).cast("bigint"),
            )
        if spec is CUSTOMER:
            landed = address_parts(landed)
            landed = landed.withColumn("hash_key_dim_customer", fingerprint(landed, CUSTOMER_TRACKED))
        replace_partition(landed.drop("_file_rank"), wh.path("landing", feed), {"batch_id": batch_id})
    rejected = rejected_parts[0].unionByName(rejected_parts[1]).unionByName(rejected_parts[2])
    replace_partition(rejected, wh.path("rejected_files"), {"batch_id": batch_id})


def audit_step(spark: SparkSession, wh: Warehouse, inputs: Inputs, batch_id: int) -> None:
    if "quarantine_history" not in _journal(spark, wh, HISTORY):
        for feed, spec in FEEDS_BY_NAME.items():
            earlier = quarantined(spark, inputs.history(feed).select(*_feed_columns(spec)), inputs.rules, AUDITS[spec.table_name])
            overwrite_partitions(earlier, wh.path("quarantine", feed), ["batch_id"])
        _record(spark, wh, HISTORY, "quarantine_history")
    for feed, spec in FEEDS_BY_NAME.items():
        run_feed_audit(spark, _landed(spark, wh, feed, batch_id), inputs.rules, AUDITS[spec.table_name], wh.root, batch_id)
    add_first_failures(spark, wh, batch_id)
    add_email_holders(spark, wh, inputs, batch_id)


def add_email_holders(spark: SparkSession, wh: Warehouse, inputs: Inputs, batch_id: int) -> None:
    """Adds the batch's customers to the stored holders of their emails, and reports emails that others held before.

    Only the first load reads the history; later ones read the buckets of the batch's emails.
    """
    table, nobody = wh.keyed(spark, "email_holders"), inputs.dim_customer.where(F.lit(False))
    batch = stored_rows(email_claims(spark, nobody, _landed(spark, wh, "customer", batch_id), inputs.rules))

    def with_batch(keys: DataFrame | None) -> DataFrame:
        if keys is None:
            return email_claims(spark, inputs.dim_customer, change_log(spark, wh, inputs, "customer"), inputs.rules)
        stored = matching(table.read(table.buckets_of(keys)), keys, "left_semi")
        return first_claims(stored.unionByName(batch), "email", "customer_id")

    emails = batch.select("email").distinct()
    refresh(table, emails, with_batch)
    taken = taken_earlier(matching(table.read(table.buckets_of(emails)), emails, "left_semi"), "email", "customer_id")
    replace_partition(taken, wh.path("taken_emails"), {"batch_id": batch_id})


def add_first_failures(spark: SparkSession, wh: Warehouse, batch_id: int) -> None:
    """Adds the batch's failing customers that have no row yet; stored rows of other batches never change."""
    table, key = wh.keyed(spark, "first_failures"), KEYED_TABLES["first_failures"]
    failing = spark.read.parquet(wh.path("quarantine", "customer"))

    def with_new(keys: DataFrame | None) -> DataFrame:
        if keys is None:
            return first_per_key(failing, key, "src_seq")
        rows = matching(table.read(table.buckets_of(keys)), keys, "left_semi")
        stored = rows.where(F.col("batch_id") != batch_id).select(*failing.columns)
        return stored.unionByName(insert_if_absent(stored, failing.where(F.col("batch_id") == batch_id), key, "src_seq"))

    refresh(table, failing.where(F.col("batch_id") == batch_id).select(*key).distinct(), with_new)


def _accepted(spark: SparkSession, rows: DataFrame, rules: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows of a change log without repeats that break no enabled rule."""
    predicates = load_rules(spark, rules, spec.table_name, kind="predicate")
    return keep_first(rows, spec.source_columns, "src_seq").where(~breaks_any(predicates))


def accepted_customers(spark: SparkSession, rows: DataFrame, rules: DataFrame) -> DataFrame:
    accepted = _accepted(spark, rows, rules, CUSTOMER)
    return address_parts(accepted.where(F.col("customer_id").isNotNull() & F.col("created_time").isNotNull()))


def touched_keys(spark: SparkSession, wh: Warehouse, feed: str, keys: list[str], batch_id: int) -> DataFrame:
    """Keys of the batch's rows and of released rows loaded with it."""
    rows, released = _landed(spark, wh, feed, batch_id).select(*keys), released_to(spark, wh, feed, batch_id)
    return (rows.unionByName(released.select(*keys)) if released else rows).distinct().checkpoint()


def publish_check(table_name: str) -> Callable[[DataFrame], None]:
    """Refuses rows that break a blocking constraint declared for the table."""
    constraints = [c for c in read_constraints(MART_CONSTRAINTS) if c.table_name == table_name]
    return lambda rows: require_declared(rows, constraints)


def refresh_customers(spark: SparkSession, wh: Warehouse, inputs: Inputs, keys: DataFrame, batch_id: int | None = None) -> None:
    """Rebuilds the versions of some customers from the stored history and all their accepted changes.

    That is what loading all their changes in order would give, late ones included.  Rows
    that cannot stay in the dimension are held back, under the batch if one is given.
    """

    def versions(keys: DataFrame | None) -> DataFrame:
        stored, log = inputs.dim_customer, change_log(spark, wh, inputs, "customer")
        if keys is not None:
            stored, log = matching(stored, keys, "left_semi"), matching(log, keys, "left_semi")
        merged = merge_batch(stored, accepted_customers(spark, log, inputs.rules), CUSTOMER_SCD2, LOAD_TIME, with_action=False)
        merged = stored_rows(merged.select(*DIM_CUSTOMER_COLUMNS))
        if batch_id is not None:
            held = with_damage(merged).where(F.col("reason").isNotNull()).withColumn("batch_id", F.lit(batch_id))
            replace_partition(held, wh.path("held_customer"), {"batch_id": batch_id})
        return repaired(merged)

    def check(rows: DataFrame) -> None:
        publish_check("dim_customer")(rows)
        require_clean(dim_customer_violations(rows))

    refresh(wh.keyed(spark, "dim_customer"), keys, versions, check)


def refresh_profiles(spark: SparkSession, wh: Warehouse, inputs: Inputs, keys: DataFrame) -> None:
    """Takes some customers' latest scoring attributes from all their accepted changes."""

    def profiles(keys: DataFrame | None) -> DataFrame:
        log = change_log(spark, wh, inputs, "customer")
        return profile_of(accepted_customers(spark, log if keys is None else matching(log, keys, "left_semi"), inputs.rules))

    refresh(wh.keyed(spark, "profile"), keys, profiles, publish_check("dim_customer_profile"))


def refresh_products(spark: SparkSession, wh: Warehouse, inputs: Inputs, keys: DataFrame) -> None:
    """Recomputes the rows of some products from all their accepted changes."""

    def rows(keys: DataFrame | None) -> DataFrame:
        log = change_log(spark, wh, inputs, "product")
        return product_dimension(_accepted(spark, log if keys is None else matching(log, keys, "left_semi"), inputs.rules, PRODUCT), LOAD_TIME)

    refresh(wh.keyed(spark, "dim_product"), keys, rows, publish_check("dim_product"))


def dim_customer_step(spark: SparkSession, wh: Warehouse, inputs: Inputs, batch_id: int) -> None:
    refresh_customers(spark, wh, inputs, touched_keys(spark, wh, "customer", ["customer_id"], batch_id), batch_id)


def profile_step(spark: SparkSession, wh: Warehouse, inputs: Inputs, batch_id: int) -> None:
    refresh_profiles(spark, wh, inputs, touched_keys(spark, wh, "customer", ["customer_id"], batch_id))


def dim_product_step(spark: SparkSession, wh: Warehouse, inputs: Inputs, batch_id: int) -> None:
    refresh_products(spark, wh, inputs, touched_keys(spark, wh, "product", ["product_id", "sku"], batch_id))


def _fact_rows(lines: DataFrame) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in SALES.source_columns]
    numbered = number_within(lines, "batch_id", order, name="_pos")
    numbered = numbered.withColumn("sales_line_number", F.col("batch_id").cast("bigint") * LINE_SPAN + F.col("_pos"))
    return with_measures(numbered).withColumn("update_time", ntz(LOAD_TIME))


def fact_sales_step(spark: SparkSession, wh: Warehouse, inputs: Inputs, batch_id: int) -> None:
    predicates = load_rules(spark, inputs.rules, SALES.table_name, kind="predicate")

    def accept(rows: DataFrame) -> DataFrame:
        return keep_distinct(rows, SALES.source_columns, within=["batch_id"]).where(~breaks_any(predicates))

    # The history is a step of its own in the journal, so a load stopped within it starts it again.
    if "fact_history" not in _journal(spark, wh, HISTORY):
        earlier = accept(inputs.sales_load.select(*SALES.source_columns, "batch_id"))
        for name, rows in through_gate(spark, _fact_rows(earlier).select(*SALES_FACT_COLUMNS)).items():
            overwrite_partitions(rows, wh.path(name), ["batch_id"])
        _record(spark, wh, HISTORY, "fact_history")
    batch = accept(_landed(spark, wh, "sales", batch_id))
    publish_sales_batch(spark, _fact_rows(batch).select(*SALES_FACT_COLUMNS), wh.root, batch_id)
    _add_released_lines(spark, wh, batch_id)


def _add_released_lines(spark: SparkSession, wh: Warehouse, batch_id: int) -> None:
    """Adds released sales lines to the partitions of the batches that delivered them.

    Each release numbers its lines in a span of its own, so a rerun replaces them.
    """
    released = released_to(spark, wh, "sales", batch_id)
    if released is None:
        return
    lines = _fact_rows(released)
    number = F.col("sales_line_number") + F.col("release").cast("bigint") * RELEASE_SPAN
    lines = lines.withColumn("sales_line_number", number).checkpoint()
    releases = [r[0] for r in lines.select("release").distinct().collect()]
    for batch in sorted(r[0] for r in lines.select("batch_id").distinct().collect()):
        spans = [batch * LINE_SPAN + n * RELEASE_SPAN for n in releases]
        own = lines.where(F.col("batch_id") == batch).select(*SALES_FACT_COLUMNS)
        for name, rows in through_gate(spark, own).items():
            stored = spark.read.parquet(wh.path(name)).where(F.col("batch_id") == batch).select(*rows.columns)
            for low in spans:
                stored = stored.where(~F.col("sales_line_number").between(low, low + RELEASE_SPAN - 1))
            replace_partition(stored.unionByName(rows).checkpoint(), wh.path(name), {"batch_id": batch})


STEP_FUNCTIONS = {
    "land": land_step,
    "audit": audit_step,
    "dim_customer": dim_customer_step,
    "profile": profile_step,
    "dim_product": dim_product_step,
    "fact_sales": fact_sales_step,
}


def run_batch(
    spark: SparkSession, inputs: Inputs, warehouse_root: str, batch_id: int, steps: Sequence[str] = STEPS, rerun: bool = False
) -> list[str]:
    """Runs the unfinished ``steps`` of a batch in order; returns the steps run now.

    ``rerun`` runs finished steps again, to load a batch whose files were corrected.
    """
    wh = Warehouse(warehouse_root)
    checkpoint_root(spark)
    inputs = inputs.without(withdrawn_batches(spark, wh))
    done = set() if rerun else _journal(spark, wh, batch_id)
    ran = []
    for step in STEPS:
        if step not in steps or step in done:
            continue
        # Landing stores the rule catalog; every later step reads the stored one.
        given = inputs if step == "land" else replace(inputs, rules=spark.read.parquet(wh.path("audit_rules")))
        STEP_FUNCTIONS[step](spark, wh, given, batch_id)
        _record(spark, wh, batch_id, step)
        ran.append(step)
    return ran


def _read_partitioned(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if exists(spark, path) else None


def warehouse_tables(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """The loaded tables as readers see them: newest versions and all partitions.

    A partitioned table into which nothing was ever written is left out.
    """
    wh = Warehouse(warehouse_root)
    out = {
        "dim_customer": wh.keyed(spark, "dim_customer").read(),
        "dim_customer_profile": wh.keyed(spark, "profile").read(),
        "dim_product": wh.keyed(spark, "dim_product").read(),
        "fact_sales": _read_partitioned(spark, wh.path("fact_sales")),
        "audit_log": _read_partitioned(spark, wh.path("audit_log")),
        "rejected_files": _read_partitioned(spark, wh.path("rejected_files")),
        "audit_rules": _read_partitioned(spark, wh.path("audit_rules")),
        "held_sales": _read_partitioned(spark, wh.path("held_sales")),
        "held_customer": _read_partitioned(spark, wh.path("held_customer")),
        "taken_emails": _read_partitioned(spark, wh.path("taken_emails")),
        "email_holders": wh.keyed(spark, "email_holders").read(),
        "first_failures_customer": wh.keyed(spark, "first_failures").read(),
    }
    for feed in FEEDS_BY_NAME:
        out[f"landing_{feed}"] = _read_partitioned(spark, wh.path("landing", feed))
        out[f"quarantine_{feed}"] = _read_partitioned(spark, wh.path("quarantine", feed))
        out[f"shared_values_{feed}"] = _read_partitioned(spark, wh.path("shared_values", feed))
        out[f"passed_{feed}"] = _read_partitioned(spark, wh.path("passed", feed))
    out["duplicate_counts"] = _read_partitioned(spark, wh.path("duplicate_counts"))
    return {k: v for k, v in out.items() if v is not None}


def _summary(spark: SparkSession, warehouse_root: str, batch_id: int) -> DataFrame:
    parts = []
    for name, df in sorted(warehouse_tables(spark, warehouse_root).items()):
        counted = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("batch_id") == batch_id).alias("batch_rows") if "batch_id" in df.columns else F.lit(None).cast("bigint").alias("batch_rows"),
        )
        parts.append(counted.select(F.lit(name).alias("table_name"), F.lit(batch_id).alias("batch_id"), "rows", "batch_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_batch(feed_files: DataFrame) -> int:
    return feed_files.agg(F.max("batch_id")).collect()[0][0]


def nightly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the newest batch of raw files end to end into a fresh warehouse; one row per loaded table."""
    inputs = Inputs.from_folder(spark, folder)
    batch_id = latest_batch(inputs.feed_files)
    root = scratch_path(spark, "warehouse")
    run_batch(spark, inputs, root, batch_id)
    return _summary(spark, root, batch_id)


def contents(df: DataFrame) -> tuple[int, ...]:
    """Row count and hash sums that two tables share only if they hold the same rows, in any order.

    Every row has two 64-bit hashes over its values and which of them are NULL, so one pass
    without a shuffle compares whole tables.
    """
    values = [F.to_json(F.struct(f.name)) if isinstance(f.dataType, (ArrayType, MapType, StructType)) else F.col(f.name) for f in df.schema]
    parts = values + [F.col(c).isNull() for c in df.columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)")) for seed in (1, 2)]
    return tuple(int(v or 0) for v in df.agg(F.count(F.lit(1)), *sums).first())


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stops a nightly load after its third step, restarts it, and compares every table with an uninterrupted load.

    One row per table: its row count after each run, and whether the two tables
    hold exactly the same rows (the publish time of snapshot pointers aside).
    """
    inputs = Inputs.from_folder(spark, folder)
    batch_id = latest_batch(inputs.feed_files)
    straight = scratch_path(spark, "warehouse-straight")
    resumed = scratch_path(spark, "warehouse-resumed")
    run_batch(spark, inputs, straight, batch_id)
    run_batch(spark, inputs, resumed, batch_id, steps=STEPS[:3])
    run_batch(spark, inputs, resumed, batch_id)
    a_tables = warehouse_tables(spark, straight)
    b_tables = warehouse_tables(spark, resumed)
    rows = []
    for name in sorted(set(a_tables) | set(b_tables)):
        a, b = a_tables.get(name), b_tables.get(name)
        if a is None or b is None:
            rows.append((name, a.count() if a else 0, b.count() if b else 0, False))
            continue
        first, second = contents(a), contents(b.select(*a.columns))
        rows.append((name, first[0], second[0], first == second))
    return spark.createDataFrame(rows, "table_name string, rows_uninterrupted bigint, rows_resumed bigint, identical boolean")
