"""Constraint checks run before a publish: keys, NOT NULL, CHECK domains, version invariants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.operators.sequence import hot_keys, hot_split, month_bucket, neighbours

DIM_CUSTOMER_NOT_NULL = [
    "customer_id",
    "account_status",
    "customer_type",
    "email",
    "dob",
    "phone_number",
    "city",
    "state",
    "country",
    "zipcode",
    "created_time",
    "update_time",
    "effective_start_date",
    "is_active",
    "hash_key",
]

DIM_CUSTOMER_CHECKS = [
    "not_null",
    "account_status_domain",
    "customer_type_domain",
    "gender_domain",
    "is_active_domain",
    "version_key",
    "current_count",
    "inactive_without_end",
    "current_with_end",
    "end_not_after_start",
    "overlap",
]


def unpivot_counts(counts: DataFrame, names: list[str]) -> DataFrame:
    """Turns a one-row frame of counts into one (check_name, violations) row per count."""
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations")) for n in names])
    return counts.select(F.inline(pairs))


def dim_customer_violations(dim: DataFrame) -> DataFrame:
    """Counts of every declared constraint and version invariant of the type 2 customer dimension."""
    not_null = None
    for c in DIM_CUSTOMER_NOT_NULL:
        not_null = F.col(c).isNull() if not_null is None else not_null | F.col(c).isNull()
    start, end, active = F.col("effective_start_date"), F.col("effective_end_date"), F.col("is_active")
    row_checks = {
        "not_null": not_null,
        "account_status_domain": ~F.col("account_status").isin(0, 1),
        "customer_type_domain": ~F.col("customer_type").isin("S", "P", "M"),
        "gender_domain": ~F.col("gender").isin("M", "F", "O"),
        "is_active_domain": ~active.isin(0, 1),
        "inactive_without_end": (active == 0) & end.isNull(),
        "current_with_end": (active == 1) & end.isNotNull(),
        "end_not_after_start": end <= start,
    }
    per_row = dim.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in row_checks.items()])
    version_key = (
        dim.groupBy("customer_id", "effective_start_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("version_key"))
    )
    current_count = (
        dim.groupBy("customer_id")
        .agg(F.count_if(active == 1).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("current_count"))
    )
    versions = dim.select("customer_id", "effective_start_date", "effective_end_date", "src_seq")
    hot = hot_keys(versions.select("customer_id"), ["customer_id"])
    split = None
    if hot:
        split = "_split"
        versions = versions.withColumn(split, hot_split(["customer_id"], hot, month_bucket(F.col("effective_start_date"))))
    linked = neighbours(
        versions, ["customer_id"], ["effective_start_date", "src_seq"], nxt=["effective_start_date"], split=split
    )
    overlap = linked.agg(
        F.count_if(
            F.col("_next").isNotNull()
            & (F.col("effective_end_date").isNull() | (F.col("effective_end_date") > F.col("_next.effective_start_date")))
        ).alias("overlap")
    )
    parts = (
        unpivot_counts(per_row, list(row_checks))
        .unionByName(unpivot_counts(version_key, ["version_key"]))
        .unionByName(unpivot_counts(current_count, ["current_count"]))
        .unionByName(unpivot_counts(overlap, ["overlap"]))
    )
    return parts


class ConstraintViolation(RuntimeError):
    """A table about to be published breaks its declared constraints."""


def require_clean(counts: DataFrame, checks: list[str] | None = None) -> None:
    """Raises when any of ``checks`` (all when None) has violations; the counts are a few rows."""
    bad = {r["check_name"]: r["violations"] for r in counts.collect() if r["violations"]}
    if checks is not None:
        bad = {k: v for k, v in bad.items() if k in checks}
    if bad:
        raise ConstraintViolation(f"constraint checks failed: {bad}")
