"""Customer jobs: accepted change rows, the type 2 history and the type 1 profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.config import LOAD_TIME
from dimloom.functions.columns import address_parts, concat_digest, fingerprint
from dimloom.operators.dedup import keep_first
from dimloom.operators.rules import breaks_any
from dimloom.operators.scd2 import CUSTOMER_SCD2, changed_current, merge_batch, merge_into_clean, rebuild_history
from dimloom.operators.sequence import hot_keys
from dimloom.sources import tables
from dimloom.sources.catalog import load_rules
from dimloom.specs import CUSTOMER, CUSTOMER_TRACKED, DIM_CUSTOMER_COLUMNS


def accepted_changes(
    spark: SparkSession, feed: DataFrame, rules: DataFrame, within_batch: bool = False
) -> DataFrame:
    """Customer rows fit for the history: without repeats and breaking no enabled predicate rule.

    ``within_batch`` compares repeats inside each batch only; otherwise a row
    equal to any earlier-sequenced row, in any batch, is a repeat.  The address
    parts are added, since they are tracked values.
    """
    predicates = load_rules(spark, rules, CUSTOMER.table_name, kind="predicate")
    within = ["batch_id"] if within_batch else []
    unique = keep_first(feed, CUSTOMER.source_columns, "src_seq", within=within)
    return address_parts(unique.where(~breaks_any(predicates)))


def backfill_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The whole customer history rebuilt from the retained change log."""
    feed = tables.customer_load(spark, folder)
    rules = tables.audit_rules(spark, folder)
    hot = hot_keys(feed.select("customer_id"), ["customer_id"])
    return rebuild_history(accepted_changes(spark, feed, rules), CUSTOMER_SCD2, LOAD_TIME, hot=hot)


def customer_batch(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """One batch's accepted customer rows, deduplicated inside the batch."""
    feed = tables.customer_load(spark, folder).where(F.col("batch_id") == batch_id)
    rules = tables.audit_rules(spark, folder)
    return accepted_changes(spark, feed, rules, within_batch=True)


def load_dim_customer(spark: SparkSession, folder: str, batch_id: int = 1) -> DataFrame:
    """The stored customer dimension after merging one batch, each row labelled with its action."""
    target = tables.dim_customer(spark, folder)
    batch = customer_batch(spark, folder, batch_id)
    hot = hot_keys(target.select("customer_id").unionByName(batch.select("customer_id")), ["customer_id"])
    return merge_batch(target, batch, CUSTOMER_SCD2, LOAD_TIME, hot=hot)


def _merge_step(spark: SparkSession, folder: str, action: str, batch_id: int) -> DataFrame:
    merged = load_dim_customer(spark, folder, batch_id)
    return merged.where(F.col("action") == action).select(*DIM_CUSTOMER_COLUMNS)


def scd2_history_rows(spark: SparkSession, folder: str, batch_id: int = 1) -> DataFrame:
    """Stored closed versions as they stand after the merge."""
    return _merge_step(spark, folder, "history", batch_id)


def scd2_expired_rows(spark: SparkSession, folder: str, batch_id: int = 1) -> DataFrame:
    """Stored current versions that the batch closes."""
    return _merge_step(spark, folder, "expired", batch_id)


def scd2_untouched_rows(spark: SparkSession, folder: str, batch_id: int = 1) -> DataFrame:
    """Stored current versions of keys the batch does not mention."""
    batch = customer_batch(spark, folder, batch_id).where(F.col("created_time").isNotNull()).select("customer_id")
    current = tables.dim_customer(spark, folder).where(F.col("is_active") == 1)
    return current.join(batch, "customer_id", "left_anti").select(*DIM_CUSTOMER_COLUMNS)


def scd2_unchanged_rows(spark: SparkSession, folder: str, batch_id: int = 1) -> DataFrame:
    """Stored current versions that the batch only repeats."""
    return _merge_step(spark, folder, "unchanged", batch_id)


def scd2_new_version_rows(spark: SparkSession, folder: str, batch_id: int = 1) -> DataFrame:
    """New versions of keys the dimension already holds."""
    return _merge_step(spark, folder, "new_version", batch_id)


def scd2_new_key_rows(spark: SparkSession, folder: str, batch_id: int = 1) -> DataFrame:
    """Versions of keys the dimension has never seen."""
    return _merge_step(spark, folder, "new_key", batch_id)


def scd2_changed_current(spark: SparkSession, folder: str, batch_id: int = 1) -> DataFrame:
    """Stored current versions that the batch changes."""
    target = tables.dim_customer(spark, folder)
    return changed_current(target, customer_batch(spark, folder, batch_id), CUSTOMER_SCD2)


def late_keys(batches: DataFrame, key: str = "customer_id", time: str = "created_time") -> DataFrame:
    """Keys with a row in some batch at or before the latest time of an earlier batch.

    Only such keys can end differently when merged batch by batch instead of
    rebuilt: for every other key each batch only appends after its history, and
    appending collapses repeats exactly as a rebuild does.  The summary has one
    row per (key, batch), so the window over a key's batches stays small.
    """
    per_batch = batches.groupBy(key, "batch_id").agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    before = Window.partitionBy(key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_batch.withColumn("_seen", F.max("_hi").over(before))
    return flagged.where(F.col("_lo") <= F.col("_seen")).select(key).distinct()


def incremental_history(
    spark: SparkSession, batches: DataFrame, target: DataFrame, load_time: dt.datetime = LOAD_TIME
) -> DataFrame:
    """The dimension after merging every batch in ascending batch order, each result the next target.

    ``target`` must be clean (gap-free, collapsed), as an empty dimension or one
    this merge built is; each step is then one exchange on the key.

    Each step is checkpointed to the shared checkpoint folder, so the plan stays
    one merge deep and a lost executor recomputes one step only.  The batch ids
    are the only values brought to the driver.
    """
    from dimloom.config import checkpoint_root

    checkpoint_root(spark)
    batch_ids = sorted(r["batch_id"] for r in batches.select("batch_id").distinct().collect())
    current = target.select(*DIM_CUSTOMER_COLUMNS)
    for b in batch_ids:
        step = merge_into_clean(current, batches.where(F.col("batch_id") == b), CUSTOMER_SCD2, load_time)
        current = step.checkpoint()
    return current


def empty_dimension(spark: SparkSession) -> DataFrame:
    schema = (
        "customer_id string, account_status int, customer_type string, name string, gender string, email string, "
        "dob date, phone_number string, city string, state string, country string, zipcode string, "
        "created_time timestamp_ntz, update_time timestamp_ntz, effective_start_date timestamp_ntz, "
        "effective_end_date timestamp_ntz, is_active int, hash_key string, src_seq bigint"
    )
    return spark.createDataFrame([], schema)


def merge_backfill_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose history differs between batch-by-batch merging and a full rebuild.

    Merging starts from an empty dimension.  Only keys with late rows can
    differ, so only they are replayed batch by batch; the comparison is on the
    sets of (start, end, tracked values) per key.
    """
    feed = tables.customer_load(spark, folder)
    rules = tables.audit_rules(spark, folder)
    batches = accepted_changes(spark, feed, rules, within_batch=True).where(
        F.col("customer_id").isNotNull() & F.col("created_time").isNotNull()
    )
    suspects = late_keys(batches).checkpoint()
    # The suspects' rows are materialized once, so each replay step reads them
    # instead of deduplicating the whole feed again.
    pending = batches.join(suspects, "customer_id", "left_semi").checkpoint()
    replayed = incremental_history(spark, pending, empty_dimension(spark))
    rebuilt = backfill_dim_customer(spark, folder).join(suspects, "customer_id", "left_semi")

    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            "customer_id", "effective_start_date", "effective_end_date", fingerprint(df, CUSTOMER_TRACKED).alias("_fp")
        )

    a, b = shape(replayed), shape(rebuilt)
    differing = a.subtract(b).unionByName(b.subtract(a)).select("customer_id").distinct()
    inc = replayed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("incremental_versions"))
    reb = rebuilt.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rebuilt_versions"))
    out = differing.join(inc, "customer_id", "left").join(reb, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("incremental_versions", F.lit(0)).cast("bigint").alias("incremental_versions"),
        F.coalesce("rebuilt_versions", F.lit(0)).cast("bigint").alias("rebuilt_versions"),
    )


def fingerprint_customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with its address parts and the NULL-safe fingerprint of its tracked values."""
    rows = address_parts(tables.customer_load(spark, folder))
    return rows.withColumn("hash_key_dim_customer", fingerprint(rows, CUSTOMER_TRACKED))


def customer_fingerprint_reference(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint in its original form: MD5 of the twelve values run together, NULL when any is NULL."""
    rows = address_parts(tables.customer_load(spark, folder))
    return rows.select(
        "src_seq", "batch_id", "customer_id", concat_digest(rows, CUSTOMER_TRACKED).alias("hash_key_dim_customer")
    )


def customer_address_parts(spark: SparkSession, folder: str) -> DataFrame:
    """City, state, country and zip code split from each customer's packed address."""
    rows = address_parts(tables.customer_load(spark, folder))
    return rows.select("src_seq", "customer_id", "city", "state", "country", "zipcode")
