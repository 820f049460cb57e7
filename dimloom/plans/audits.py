"""Feed audits: deduplicate, test the catalog's rules, check uniqueness, log, quarantine.

Each feed batch is audited on its own.  Repeated rows inside a batch are removed
first (the lowest sequence survives); the remaining rows are tested against every
enabled predicate rule of the feed in one projection; uniqueness rules log every
key sharing a value with another key in the batch.  The log is one table for all
feeds, partitioned by batch and feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.config import checkpoint_root
from dimloom.functions.columns import product_record_id, sales_hash_key
from dimloom.operators import dedup, quarantine, uniqueness
from dimloom.operators.profiling import column_profile
from dimloom.operators.rules import FAILED, breaks_any, rule_violations, with_failed_rules
from dimloom.sources import tables
from dimloom.sources.catalog import feed_rules_frame, load_rules, rule_by_id, validate_catalog
from dimloom.specs import CUSTOMER, PRODUCT, SALES, FeedSpec

LOG_COLUMNS = ["batch_id", "record_id", "table_name", "audit_rule_id", "description"]


@dataclass(frozen=True)
class UniqueRule:
    rule_id: str
    value: str
    key: str


@dataclass(frozen=True)
class AuditSpec:
    """How one feed is audited: its columns, record id and uniqueness rule."""

    feed: FeedSpec
    unique: UniqueRule | None

    def record_id(self) -> Column:
        if self.feed is CUSTOMER:
            return F.col("customer_id")
        if self.feed is PRODUCT:
            return product_record_id()
        return sales_hash_key()


CUSTOMER_AUDIT = AuditSpec(CUSTOMER, UniqueRule("unique_cust_01", "email", "customer_id"))
PRODUCT_AUDIT = AuditSpec(PRODUCT, UniqueRule("unique_prod_01", "sku", "product_id"))
SALES_AUDIT = AuditSpec(SALES, None)
AUDITS = {a.feed.table_name: a for a in (CUSTOMER_AUDIT, PRODUCT_AUDIT, SALES_AUDIT)}


def deduplicate(feed: DataFrame, audit: AuditSpec) -> DataFrame:
    """The batch's rows without repeats: the first-arrived copy, or one copy when there is no sequence."""
    spec = audit.feed
    if spec.seq:
        return dedup.keep_first(feed, spec.source_columns, spec.seq, within=["batch_id"])
    return dedup.keep_distinct(feed, spec.source_columns, within=["batch_id"])


def predicate_log(spark: SparkSession, rows: DataFrame, rules: DataFrame, audit: AuditSpec) -> DataFrame:
    """Log rows of the enabled predicate rules, with batch_id first.

    Copies of a row break the same rules.  Filtered on them, only failing rows are shuffled to remove repeats.
    """
    predicates = load_rules(spark, rules, audit.feed.table_name, kind="predicate")
    log = rule_violations(rows.where(breaks_any(predicates)), predicates, audit.record_id(), audit.feed.table_name, carry=["batch_id"])
    return log.select(*LOG_COLUMNS)


def unique_parts(spark: SparkSession, rows: DataFrame, rules: DataFrame, audit: AuditSpec):
    """The distinct (batch, value, key) pairs, the shared values, and the uniqueness rule."""
    u = audit.unique
    rule = rule_by_id(spark, rules, u.rule_id)
    pairs = uniqueness.value_key_pairs(rows, u.value, [u.key], ["batch_id"])
    shared = uniqueness.conflicts(pairs, u.value, ["batch_id"])
    return pairs, shared, rule


def unique_log(spark: SparkSession, rows: DataFrame, rules: DataFrame, audit: AuditSpec) -> DataFrame:
    """Log rows of the feed's uniqueness rule, when it is enabled."""
    u = audit.unique
    pairs, shared, rule = unique_parts(spark, rows, rules, audit)
    log = uniqueness.conflict_log(
        pairs, shared, u.value, u.key, ["batch_id"], audit.feed.table_name, rule.audit_rule_id, rule.description
    )
    if not rule.enabled:
        log = log.where(F.lit(False))
    return log.select(*LOG_COLUMNS)


def audit_log(spark: SparkSession, feed: DataFrame, rules: DataFrame, audit: AuditSpec) -> DataFrame:
    """The whole audit log of a feed: predicate violations and uniqueness conflicts, per batch.

    Uniqueness compares distinct pairs, which repeated rows cannot alter, so it reads the feed as it is.
    """
    log = predicate_log(spark, deduplicate(feed, audit), rules, audit)
    if audit.unique is not None:
        log = log.unionByName(unique_log(spark, feed, rules, audit))
    return log


def quarantined(spark: SparkSession, feed: DataFrame, rules: DataFrame, audit: AuditSpec) -> DataFrame:
    """Every deduplicated row breaking at least one enabled predicate rule, with the rule ids."""
    predicates = load_rules(spark, rules, audit.feed.table_name, kind="predicate")
    flagged = with_failed_rules(deduplicate(feed, audit), predicates)
    return flagged.where(F.size(F.col(FAILED)) > 0)


def passed(spark: SparkSession, feed: DataFrame, rules: DataFrame, audit: AuditSpec) -> DataFrame:
    """Deduplicated rows minus those breaking an enabled rule of error severity."""
    predicates = load_rules(spark, rules, audit.feed.table_name, kind="predicate")
    errors = [r for r in predicates if r.severity == "error"]
    flagged = with_failed_rules(deduplicate(feed, audit), errors)
    return flagged.where(F.size(F.col(FAILED)) == 0).drop(FAILED)


def batch_counts(spark: SparkSession, feed: DataFrame, rules: DataFrame, audit: AuditSpec) -> DataFrame:
    """Per batch: input rows, removed repeats, failing and passing rows.

    One grouping over the compared columns yields both the deduplicated rows and
    how many copies each had, so the feed is shuffled once.  Rules see the lowest
    sequence of the copies, as that row is the one kept.
    """
    spec = audit.feed
    group = ["batch_id", *spec.source_columns]
    kept = [F.min(spec.seq).alias(spec.seq)] if spec.seq else []
    grouped = feed.groupBy(*group).agg(F.count(F.lit(1)).alias("_copies"), *kept)
    predicates = load_rules(spark, rules, spec.table_name, kind="predicate")
    flagged = with_failed_rules(grouped, predicates)
    failing = F.size(F.col(FAILED)) > 0
    return flagged.groupBy("batch_id").agg(
        F.sum("_copies").cast("bigint").alias("input_rows"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("duplicates_removed"),
        F.count_if(failing).cast("bigint").alias("failed_rows"),
        F.count_if(~failing).cast("bigint").alias("passed_rows"),
    )


def run_feed_audit(spark: SparkSession, rows: DataFrame, rules: DataFrame, audit: AuditSpec, root: str, batch_id: int) -> None:
    """Audits one batch of a feed and replaces the batch in every output, also where nothing is left.

    Writes under ``root``: ``audit_log`` (partitioned by batch and feed), the
    feed's ``quarantine`` with failed rule ids, its ``shared_values`` (rows whose
    unique value another key holds too), its ``passed`` rows (minus rows breaking
    an error-severity rule) and its ``duplicate_counts`` per batch.
    """
    from dimloom.sources.store import replace_partition

    spec = audit.feed
    feed = spec.feed
    replace_partition(audit_log(spark, rows, rules, audit), f"{root}/audit_log", {"batch_id": batch_id, "table_name": spec.table_name})
    predicates = load_rules(spark, rules, spec.table_name, kind="predicate")
    unique = deduplicate(rows, audit)
    flagged = with_failed_rules(unique, predicates)
    replace_partition(flagged.where(F.size(F.col(FAILED)) > 0), f"{root}/quarantine/{feed}", {"batch_id": batch_id})
    errors = {r.audit_rule_id for r in predicates if r.severity == "error"}
    failed_error = F.size(F.array_intersect(F.col(FAILED), F.array(*[F.lit(e) for e in sorted(errors)]).cast("array<string>"))) > 0
    kept = flagged.where(~failed_error).drop(FAILED)
    if audit.unique is not None:
        _, shared, rule = unique_parts(spark, unique, rules, audit)
        shared = shared.where(F.lit(rule.enabled))
        held = uniqueness.rows_holding_conflicts(unique, shared, audit.unique.value, ["batch_id"])
        replace_partition(held, f"{root}/shared_values/{feed}", {"batch_id": batch_id})
        if rule.severity == "error":
            kept = uniqueness.rows_without_conflicts(kept, shared, audit.unique.value, ["batch_id"])
    replace_partition(kept, f"{root}/passed/{feed}", {"batch_id": batch_id})
    removed = dedup.removed_counts(rows, spec.source_columns, ["batch_id"]).withColumn("table_name", F.lit(spec.table_name))
    replace_partition(removed, f"{root}/duplicate_counts", {"batch_id": batch_id, "table_name": spec.table_name})


# Queries ---------------------------------------------------------------------


def _feed(spark: SparkSession, folder: str, audit: AuditSpec) -> DataFrame:
    return tables.read_table(spark, folder, audit.feed.table_name)


def rules_customer(spark: SparkSession, folder: str) -> DataFrame:
    """One log row per customer row and enabled predicate rule it breaks, repeats included."""
    predicates = load_rules(spark, tables.audit_rules(spark, folder), "customer_load", kind="predicate")
    return rule_violations(
        _feed(spark, folder, CUSTOMER_AUDIT), predicates, F.col("customer_id"), "customer_load", ["src_seq", "batch_id"]
    )


def rules_product(spark: SparkSession, folder: str) -> DataFrame:
    """One log row per product row and enabled predicate rule it breaks, repeats included."""
    predicates = load_rules(spark, tables.audit_rules(spark, folder), "product_load", kind="predicate")
    return rule_violations(
        _feed(spark, folder, PRODUCT_AUDIT), predicates, product_record_id(), "product_load", ["src_seq", "batch_id"]
    )


def rules_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One log row per sales line and enabled predicate rule it breaks, keyed by the product hash."""
    predicates = load_rules(spark, tables.audit_rules(spark, folder), "sales_load", kind="predicate")
    return rule_violations(
        _feed(spark, folder, SALES_AUDIT), predicates, sales_hash_key(), "sales_load", ["order_id", "batch_id"]
    )


def audit_customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The customer audit log of every batch."""
    return audit_log(spark, _feed(spark, folder, CUSTOMER_AUDIT), tables.audit_rules(spark, folder), CUSTOMER_AUDIT)


def audit_product_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The product audit log of every batch."""
    return audit_log(spark, _feed(spark, folder, PRODUCT_AUDIT), tables.audit_rules(spark, folder), PRODUCT_AUDIT)


def audit_sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The sales audit log of every batch."""
    return audit_log(spark, _feed(spark, folder, SALES_AUDIT), tables.audit_rules(spark, folder), SALES_AUDIT)


def quarantine_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated customer rows breaking an enabled rule, with the ids of the rules."""
    return quarantined(spark, _feed(spark, folder, CUSTOMER_AUDIT), tables.audit_rules(spark, folder), CUSTOMER_AUDIT)


def quarantine_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated product rows breaking an enabled rule, with the ids of the rules."""
    return quarantined(spark, _feed(spark, folder, PRODUCT_AUDIT), tables.audit_rules(spark, folder), PRODUCT_AUDIT)


def quarantine_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every deduplicated sales line breaking an enabled rule, with its hash key and rule ids."""
    rows = quarantined(spark, _feed(spark, folder, SALES_AUDIT), tables.audit_rules(spark, folder), SALES_AUDIT)
    return rows.select(*[c for c in rows.columns if c != FAILED], sales_hash_key().alias("hash_key"), FAILED)


def quarantine_customer_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The key-grain quarantine after every batch: each failing key's first failing row."""
    failing = quarantine_customer_rows(spark, folder)
    return quarantine.first_per_key(failing, ["customer_id"], "src_seq")


def audit_summary_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Violations and distinct records per feed, batch and rule, over the three feed audits."""
    logs = (
        audit_customer_feed(spark, folder)
        .unionByName(audit_product_feed(spark, folder))
        .unionByName(audit_sales_feed(spark, folder))
    )
    return logs.groupBy("table_name", "batch_id", "audit_rule_id").agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_distinct("record_id").alias("distinct_records"),
    )


def audit_rule_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each broken rule's violations in every batch, with the change from the batch before.

    The counts per rule and batch are stored first, since they give both the rules and their violations.
    """
    logs, batches = None, None
    rules = tables.audit_rules(spark, folder)
    for audit in AUDITS.values():
        feed, name = _feed(spark, folder, audit), F.lit(audit.feed.table_name).alias("table_name")
        log = audit_log(spark, feed, rules, audit)
        rows = deduplicate(feed, audit).groupBy("batch_id").agg(F.count(F.lit(1)).alias("audited_rows")).select(name, "*")
        logs = log if logs is None else logs.unionByName(log)
        batches = rows if batches is None else batches.unionByName(rows)
    checkpoint_root(spark)
    key = ["table_name", "audit_rule_id", "batch_id"]
    counts = logs.groupBy(*key).agg(F.count(F.lit(1)).alias("violations")).checkpoint()
    every = counts.select("table_name", "audit_rule_id").distinct().join(batches, "table_name")
    out = every.join(counts, key, "left").withColumn("violations", F.coalesce("violations", F.lit(0)))
    out = out.withColumn("violation_rate", F.col("violations") / F.col("audited_rows"))
    before = Window.partitionBy("table_name", "audit_rule_id").orderBy("batch_id")
    return out.select(
        *key,
        "violations",
        "audited_rows",
        "violation_rate",
        (F.col("violations") - F.lag("violations").over(before)).alias("violations_change"),
        (F.col("violation_rate") - F.lag("violation_rate").over(before)).alias("rate_change"),
    )


def batch_acceptance_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Input, removed, failing and passing rows and the pass ratio per feed and batch."""
    rules = tables.audit_rules(spark, folder)
    parts = []
    for audit in (CUSTOMER_AUDIT, PRODUCT_AUDIT, SALES_AUDIT):
        counts = batch_counts(spark, _feed(spark, folder, audit), rules, audit)
        parts.append(counts.select(F.lit(audit.feed.table_name).alias("table_name"), "*"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    remaining = F.col("input_rows") - F.col("duplicates_removed")
    return out.withColumn("pass_ratio", (F.col("passed_rows") / remaining).cast("double"))


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by within-batch deduplication, per feed and batch."""
    parts = []
    for audit in (CUSTOMER_AUDIT, PRODUCT_AUDIT, SALES_AUDIT):
        removed = dedup.removed_counts(_feed(spark, folder, audit), audit.feed.source_columns, ["batch_id"])
        parts.append(removed.select(F.lit(audit.feed.table_name).alias("table_name"), "batch_id", "removed"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dedup_customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows without within-batch repeats, keeping the first-arrived copy."""
    return deduplicate(_feed(spark, folder, CUSTOMER_AUDIT), CUSTOMER_AUDIT)


def dedup_product_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows without within-batch repeats, keeping the first-arrived copy."""
    return deduplicate(_feed(spark, folder, PRODUCT_AUDIT), PRODUCT_AUDIT)


def dedup_sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines without within-batch repeats."""
    return deduplicate(_feed(spark, folder, SALES_AUDIT), SALES_AUDIT)


def _shared_emails(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    rows = dedup_customer_feed(spark, folder)
    pairs = uniqueness.value_key_pairs(rows, "email", ["customer_id"], ["batch_id"])
    return rows, uniqueness.conflicts(pairs, "email", ["batch_id"])


def shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the emails held by more than one customer key."""
    return _shared_emails(spark, folder)[1]


def unique_email_check(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows for every customer key sharing an email with another key in its batch."""
    return unique_log(spark, dedup_customer_feed(spark, folder), tables.audit_rules(spark, folder), CUSTOMER_AUDIT)


def unique_sku_check(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows for every product sharing a SKU with another product in its batch."""
    return unique_log(spark, dedup_product_feed(spark, folder), tables.audit_rules(spark, folder), PRODUCT_AUDIT)


def quarantine_shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Every deduplicated customer row holding an email shared between keys in its batch."""
    rows, shared = _shared_emails(spark, folder)
    return uniqueness.rows_holding_conflicts(rows, shared, "email", ["batch_id"])


def email_claims(spark: SparkSession, dim: DataFrame, feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Which customer brought which email first in which batch; the stored dimension counts as batch 0."""
    fit = feed.where(~breaks_any(load_rules(spark, rules, CUSTOMER.table_name, kind="predicate")))
    rows = fit.select("email", "customer_id", "batch_id").unionByName(dim.select("email", "customer_id", F.lit(0).alias("batch_id")))
    return uniqueness.first_claims(rows, "email", "customer_id")


def emails_taken_before(spark: SparkSession, folder: str) -> DataFrame:
    """Emails that another customer had already brought in an earlier batch."""
    feed, dim = tables.customer_load(spark, folder), tables.dim_customer(spark, folder)
    claims = email_claims(spark, dim, feed, tables.audit_rules(spark, folder))
    return uniqueness.taken_earlier(claims, "email", "customer_id")


def enforce_unique_email(spark: SparkSession, folder: str) -> DataFrame:
    """Error mode of email uniqueness: deduplicated rows minus every row holding a shared email."""
    rows, shared = _shared_emails(spark, folder)
    return uniqueness.rows_without_conflicts(rows, shared, "email", ["batch_id"])


def normalized_email(col: str = "email") -> Column:
    """An email with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def shared_emails_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, ignoring case and surrounding spaces, held by several customers over the whole feed."""
    feed = tables.customer_load(spark, folder)
    pairs = (
        feed.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
        .select(normalized_email().alias("email_norm"), "customer_id")
        .where(F.col("email_norm") != "")
        .distinct()
    )
    # Emails with one owner are dropped before any list is built.
    shared = pairs.groupBy("email_norm").agg(F.count(F.lit(1)).alias("n_customers")).where(F.col("n_customers") > 1)
    return pairs.join(shared, "email_norm").groupBy("email_norm", "n_customers").agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids")
    )


def profile_feed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, distinct values, blanks and lengths of every source column, to see which rules a feed needs."""
    out = None
    for audit in AUDITS.values():
        rows = column_profile(_feed(spark, folder, audit), audit.feed.source_columns)
        rows = rows.select(F.lit(audit.feed.table_name).alias("table_name"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out


def select_feed_rules(spark: SparkSession, folder: str, feed: str = "Load_Schema.CUSTOMER_LOAD") -> DataFrame:
    """The enabled rules of one feed, named with any schema prefix and case."""
    return feed_rules_frame(tables.audit_rules(spark, folder), feed)


def load_rule_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog rule with its validity; an audit refuses enabled invalid rules."""
    return validate_catalog(spark, tables.audit_rules(spark, folder))
