"""Values that must belong to one key only, such as a customer's email.

A value is in conflict when more than one distinct key holds it inside the same
scope (a batch).  Repeats under one key are fine; NULL values never conflict; a
NULL key counts as one key.  The distinct (scope, value, key) pairs are built
once and reused by the log, the quarantine and the error-mode filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_key_pairs(df: DataFrame, value: str, keys: Sequence[str], scope: Sequence[str]) -> DataFrame:
    """Distinct (scope, value, keys) with a non-NULL value.

    NULL values are filtered before the shuffle so that they cannot form a hot key.
    """
    return df.where(F.col(value).isNotNull()).select(*scope, value, *keys).distinct()


def conflicts(pairs: DataFrame, value: str, scope: Sequence[str]) -> DataFrame:
    """Per scope, the values held by more than one key, with ``n_keys``.

    Counting is a partial aggregation, so one value held by very many keys is
    pre-counted on every map task rather than gathered into one task.
    """
    counted = pairs.groupBy(*scope, value).agg(F.count(F.lit(1)).alias("n_keys"))
    return counted.where(F.col("n_keys") > 1)


def conflict_log(
    pairs: DataFrame,
    shared: DataFrame,
    value: str,
    key: str,
    scope: Sequence[str],
    table_name: str,
    rule_id: str,
    description: str | None,
) -> DataFrame:
    """One log row per distinct (scope, shared value, key); a NULL key is logged as ''."""
    joined = pairs.join(shared.select(*scope, value), on=[*scope, value], how="inner")
    return joined.select(
        *scope,
        F.coalesce(F.col(key), F.lit("")).alias("record_id"),
        F.lit(table_name).alias("table_name"),
        F.lit(rule_id).alias("audit_rule_id"),
        F.lit(description).cast("string").alias("description"),
    )


def rows_holding_conflicts(df: DataFrame, shared: DataFrame, value: str, scope: Sequence[str]) -> DataFrame:
    """Rows on every side of a conflict."""
    return df.join(shared.select(*scope, value), on=[*scope, value], how="left_semi").select(*df.columns)


def rows_without_conflicts(df: DataFrame, shared: DataFrame, value: str, scope: Sequence[str]) -> DataFrame:
    """Error mode: every row holding a conflicting value is removed; NULL values always stay."""
    return df.join(shared.select(*scope, value), on=[*scope, value], how="left_anti").select(*df.columns)


def first_claims(rows: DataFrame, value: str, key: str, batch: str = "batch_id") -> DataFrame:
    """The first batch in which each key brought each value; rows without either claim nothing."""
    whole = rows.where(F.col(value).isNotNull() & F.col(key).isNotNull())
    return whole.groupBy(value, key).agg(F.min(batch).alias(batch))


def taken_earlier(claims: DataFrame, value: str, key: str, batch: str = "batch_id") -> DataFrame:
    """Claims on a value that other keys claimed in an earlier batch, with the first of these and their number.

    Only one row for each value and batch is ordered in time, however many keys share the value.
    """
    before = Window.partitionBy("_value").orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    batches = claims.groupBy(F.col(value).alias("_value"), F.col(batch).alias("_batch")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(key).alias("_least")
    )
    earlier = batches.select(
        "_value",
        "_batch",
        F.min(F.struct("_batch", "_least")).over(before).alias("_first"),
        F.sum("_n").over(before).alias("earlier_holders"),
    ).where(F.col("_first").isNotNull())
    joined = claims.join(earlier, (F.col(value) == F.col("_value")) & (F.col(batch) == F.col("_batch")))
    return joined.select(
        batch, key, value, F.col("_first._least").alias("holder_id"), F.col("_first._batch").alias("holder_batch"), "earlier_holders"
    )
