"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.config import checkpoint_root

# Keys up to this count (at most some tens of megabytes) are broadcast; more are shuffled.
BROADCAST_KEYS = 1_000_000


def settled(df: DataFrame) -> DataFrame:
    """The same rows, stored once in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def counted_side(keys: DataFrame, limit: int = BROADCAST_KEYS) -> DataFrame:
    """A stored side of a join, marked for broadcast only when its row count is small."""
    return F.broadcast(keys) if keys.count() <= limit else keys


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among ``ids``, all columns and null ids kept."""
    gone = counted_side(settled(ids.select(F.col("doc_id").alias("gone"))))
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
