"""Removal of repeated rows.

Rows equal on the compared columns (NULL equal to NULL) form a group; one row per
group survives.  Grouping is a hash aggregation with map-side partial merging, so
even a group holding a third of all rows is reduced to one row per map task
before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, cols: Sequence[str], seq: str, within: Sequence[str] = ()) -> DataFrame:
    """One row per group of rows equal on ``cols`` (inside each ``within`` group): the lowest ``seq``.

    Columns outside ``cols``, ``within`` and ``seq`` are taken from that same row.
    The result keeps the input's column order.
    """
    group = list(within) + [c for c in cols if c not in within]
    extras = [c for c in df.columns if c not in group and c != seq]
    aggs = [F.min(seq).alias(seq)] + [F.min_by(F.col(c), F.col(seq)).alias(c) for c in extras]
    return df.groupBy(*group).agg(*aggs).select(*df.columns)


def keep_distinct(df: DataFrame, cols: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """One row per distinct combination of ``within`` and ``cols``."""
    group = list(within) + [c for c in cols if c not in within]
    return df.select(*group).distinct().select(*[c for c in df.columns if c in group])


def removed_counts(df: DataFrame, cols: Sequence[str], within: Sequence[str]) -> DataFrame:
    """Per ``within`` group: rows minus distinct combinations of ``cols`` (the rows a dedup removes)."""
    group = list(within) + [c for c in cols if c not in within]
    per_group = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    return per_group.groupBy(*within).agg(F.sum(F.col("_n") - 1).cast("bigint").alias("removed"))
