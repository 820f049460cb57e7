"""Type 1 dimension: one row per key holding its latest values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key, ``cols`` of the row that is greatest by ``order``.

    A max-by aggregation, merged on each map task, so the result never depends
    on how rows were split into batches.
    """
    keys = list(keys)
    rank = F.struct(*[F.col(c) for c in order])
    values = F.struct(*[F.col(c) for c in cols if c not in keys])
    picked = rows.groupBy(*keys).agg(F.max_by(values, rank).alias("_v"))
    return picked.select(*keys, "_v.*")


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The profile after a batch: new keys added, absent keys kept, older rows never winning.

    The stored rows carry their change time and sequence, so a late batch row
    older than the stored one loses.
    """
    cols = stored.columns
    return latest_per_key(stored.unionByName(batch.select(*cols)), keys, order, cols).select(*cols)
