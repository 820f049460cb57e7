"""Neighbours in a per-key time order, and surrogate numbering without a global window.

``neighbours`` is one window pass partitioned by key: the previous and next row
of each row in the key's order.  Consecutive windows over the same key share the
shuffle, so a whole timeline (ties, repeats, ends) costs one exchange.  Keys
found to hold a large share of the rows are split further by month, so no single
task sorts a hot key's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.config import stored_rows


def hot_keys(df: DataFrame, keys: Sequence[str], share: float = 0.05, min_rows: int = 1_000_000) -> list[tuple]:
    """Keys holding at least ``share`` of all rows (and at least ``min_rows``).

    At most ``1 / share`` keys can qualify, so the list brought to the driver is
    bounded by the parameter, not by the data.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    total = df.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    hot = counts.join(F.broadcast(total), "_one").where(
        (F.col("_n") >= F.col("_total") * F.lit(share)) & (F.col("_n") >= F.lit(min_rows))
    )
    return [tuple(r[k] for k in keys) for r in hot.select(*keys).limit(int(1 / share) + 1).collect()]


def hot_split(keys: Sequence[str], hot: Sequence[tuple], bucket: Column) -> Column:
    """``bucket`` for rows of hot keys, NULL for every other row."""
    if not hot:
        return F.lit(None).cast("int")
    flag = None
    for values in hot:
        term = None
        for k, v in zip(keys, values):
            eq = F.col(k).eqNullSafe(F.lit(v))
            term = eq if term is None else term & eq
        flag = term if flag is None else flag | term
    return F.when(flag, bucket)


def month_bucket(ts: Column) -> Column:
    """A bucket that grows with time: months since year 0."""
    return (F.year(ts) * 12 + F.month(ts)).cast("int")


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    prev: Sequence[str] = (),
    nxt: Sequence[str] = (),
    split: str | None = None,
) -> DataFrame:
    """Adds ``_prev`` and ``_next``: structs of ``prev`` / ``nxt`` of the adjacent rows of the same key.

    Rows are ordered by ``order`` (ascending).  ``_prev`` is NULL on a key's
    first row and ``_next`` on its last.

    ``split`` names a column that is NULL for ordinary keys and, for hot keys, a
    bucket that never decreases along the order.  Windows then run per (key,
    bucket), so a hot key is spread over as many tasks as it has buckets; the
    first and last row of each bucket take their neighbour across the edge from
    a per-bucket summary of the hot keys only, which is collected (its size is
    bounded by the number of hot keys times their buckets) and broadcast back.
    """
    parts = [*keys, split] if split else list(keys)
    w = Window.partitionBy(*parts).orderBy(*order)
    pv = F.struct(*[F.col(c) for c in prev]) if prev else None
    nv = F.struct(*[F.col(c) for c in nxt]) if nxt else None
    out = df
    if prev:
        out = out.withColumn("_prev", F.lag(pv).over(w))
    if nxt:
        out = out.withColumn("_next", F.lead(nv).over(w))
    if not split:
        return out
    rank = F.struct(*[F.col(c) for c in order])
    aggs = []
    if prev:
        aggs.append(F.max_by(pv, rank).alias("_last"))
    if nxt:
        aggs.append(F.min_by(nv, rank).alias("_first"))
    summary = df.where(F.col(split).isNotNull()).groupBy(*keys, split).agg(*aggs)
    spark = df.sparkSession
    collected = spark.createDataFrame(summary.collect(), summary.schema)
    sw = Window.partitionBy(*keys).orderBy(split)
    edge_cols = [F.col(k).alias(f"_e_{k}") for k in keys] + [F.col(split).alias("_e_split")]
    if prev:
        edge_cols.append(F.lag("_last").over(sw).alias("_p_edge"))
    if nxt:
        edge_cols.append(F.lead("_first").over(sw).alias("_n_edge"))
    edges = F.broadcast(collected.select(*edge_cols))
    cond = out[split] == edges["_e_split"]
    for k in keys:
        cond = cond & out[k].eqNullSafe(edges[f"_e_{k}"])
    joined = out.join(edges, cond, "left")
    cols = [F.col(c) for c in df.columns]
    if prev:
        cols.append(F.coalesce(F.col("_prev"), F.col("_p_edge")).alias("_prev"))
    if nxt:
        cols.append(F.coalesce(F.col("_next"), F.col("_n_edge")).alias("_next"))
    return joined.select(*cols)


def number_rows(
    df: DataFrame, order: Sequence[Column], start: int = 1, name: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """Numbers rows consecutively from ``start`` in a total order, without a global window.

    The rows are range-partitioned on the order and sorted inside each partition;
    each partition numbers its own rows, and a per-partition offset, the count of
    rows in the partitions before it, is added.  Only one count per partition
    reaches the driver, never a data row.

    The sorted rows are stored with their places first: the counts and the numbers must come
    from the same ranges, and a second range partitioning could draw other ones.
    ``partitions`` is the number of ranges, the session's shuffle partitions by default.
    """
    # A per-row tie-breaker ends the order, so that even a large group of
    # identical rows can be cut between range partitions; it only orders rows
    # that the given order cannot tell apart.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    full = [*order, F.col("_tie").asc()]
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = tied.repartitionByRange(parts, *full).sortWithinPartitions(*full)
    # The generated id holds the partition number in its upper bits and the
    # row's position inside the sorted partition in its lower 33 bits.
    mid = F.monotonically_increasing_id()
    tagged = stored_rows(
        ranged.withColumn("_mid", mid).select(
            *df.columns,
            F.shiftright(F.col("_mid"), 33).alias("_part"),
            (F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("_local"),
        )
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .cast("bigint")
        .alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), on="_part", how="inner")
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("bigint").alias(name),
    )


def number_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Numbers rows 1, 2, ... inside each ``group`` value in ``order``, without a window per group.

    Rows are numbered globally in (group, order) by :func:`number_rows`; each
    group's first number is subtracted.  The groups are few, such as batches: their first
    numbers are broadcast.
    """
    numbered = number_rows(df, [F.col(group).asc_nulls_first(), *order], name="_n")
    first = numbered.groupBy(group).agg(F.min("_n").alias("_first"))
    out = numbered.join(F.broadcast(first), on=group)
    return out.select(*df.columns, (F.col("_n") - F.col("_first") + 1).cast("bigint").alias(name))
