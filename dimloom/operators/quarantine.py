"""Quarantine at key grain: one stored row per key, stored rows never replaced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """Per key (NULL counting as one key), the row with the lowest ``seq``.

    A min-by aggregation, merged map-side, so a key with very many rows is
    reduced on each map task before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    picked = df.groupBy(*keys).agg(F.min_by(row, F.col(seq)).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def insert_if_absent(stored: DataFrame, rows: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """The rows to append: each new key's first row, for keys without a stored row.

    Keys compare NULL-safely, so a NULL key is one key like any other.
    """
    candidates = first_per_key(rows, keys, seq)
    cond = None
    for k in keys:
        term = candidates[k].eqNullSafe(stored[k])
        cond = term if cond is None else cond & term
    return candidates.join(stored.select(*keys), cond, "left_anti")
