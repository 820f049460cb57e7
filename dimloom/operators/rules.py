"""Evaluation of predicate rules: every rule in one projection over one scan.

Each rule's stored SQL text becomes a Column.  All rules of a feed are evaluated
in a single ``select`` that gathers, per row, the ids of the rules it breaks, so
the feed is read once whatever the number of rules and nothing is shuffled.
A NULL predicate result is not a violation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.sources.catalog import Rule

FAILED = "failed_rules"


def _breaks(rule: Rule) -> Column:
    return F.coalesce(F.expr(rule.sql_constraint), F.lit(False))


def failed_rule_ids(rules: Sequence[Rule]) -> Column:
    """Sorted ids, without repeats, of the given rules a row breaks (empty when none)."""
    if not rules:
        return F.array().cast("array<string>")
    ids = F.array(*[F.when(_breaks(r), F.lit(r.audit_rule_id)) for r in rules])
    return F.array_sort(F.array_distinct(F.array_compact(ids)))


def with_failed_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Adds ``failed_rules``: the ids of the predicate rules the row breaks."""
    return df.withColumn(FAILED, failed_rule_ids(rules))


def breaks_any(rules: Sequence[Rule]) -> Column:
    """True when a row breaks at least one of the rules."""
    if not rules:
        return F.lit(False)
    cond = _breaks(rules[0])
    for r in rules[1:]:
        cond = cond | _breaks(r)
    return cond


def rule_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    record_id: Column,
    table_name: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One log row per (row, rule it breaks).

    Columns: record_id, table_name, audit_rule_id, description and the ``carry``
    columns of the row.  One projection and one explode; no shuffle.
    """
    carried = [F.col(c) for c in carry]
    if not rules:
        return df.select(
            record_id.cast("string").alias("record_id"),
            F.lit(table_name).alias("table_name"),
            F.lit(None).cast("string").alias("audit_rule_id"),
            F.lit(None).cast("string").alias("description"),
            *carried,
        ).where(F.lit(False))
    hits = F.array(
        *[
            F.when(_breaks(r), F.struct(F.lit(r.audit_rule_id).alias("id"), F.lit(r.description).alias("d")))
            for r in rules
        ]
    )
    exploded = df.select(
        record_id.cast("string").alias("record_id"),
        *carried,
        F.explode(F.array_compact(hits)).alias("_hit"),
    )
    return exploded.select(
        "record_id",
        F.lit(table_name).alias("table_name"),
        F.col("_hit.id").alias("audit_rule_id"),
        F.col("_hit.d").alias("description"),
        *carry,
    )


def passed_rows(df: DataFrame, rules: Sequence[Rule], severity: str | None = "error") -> DataFrame:
    """Rows that break no rule of the given severity (all rules when ``severity`` is None)."""
    chosen = [r for r in rules if severity is None or r.severity == severity]
    return df.where(~breaks_any(chosen))
