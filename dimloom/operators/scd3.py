"""Type 3 product dimension: current attributes with the previous different price alongside."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.config import ntz
from dimloom.functions.columns import fingerprint
from dimloom.operators.sequence import hot_split, month_bucket, neighbours


def current_with_last_price(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    seq: str,
    price: str = "price",
    last_price: str = "last_price",
) -> DataFrame:
    """Per key, the latest row by (time, seq); ``last_price`` becomes the price of the
    latest earlier row whose price differs from the current one, or the row's own
    ``last_price`` when no earlier price differs.

    The latest row of each price is picked first, merged on each map task, so a key with
    very many rows is a row for each of its prices when the prices are put in order.
    """
    keys = list(keys)
    order = F.struct(F.col(time), F.col(seq))
    others = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys, F.col(price).alias("_price")).agg(F.max_by(F.struct(*others), order).alias("_row"), F.max(order).alias("_order"))
    newest = Window.partitionBy(*keys).orderBy(F.col("_order").desc())
    ranked = latest.withColumn("_place", F.row_number().over(newest)).withColumn("_prior", F.lead("_price").over(newest))
    values = [F.coalesce("_prior", f"_row.{c}").alias(c) if c == last_price else F.col(f"_row.{c}") for c in others]
    return ranked.where(F.col("_place") == 1).select(*keys, *values)


def product_dimension(rows: DataFrame, load_time: dt.datetime) -> DataFrame:
    """One row per (product_id, sku): current attributes, previous price, load time and hash key."""
    current = current_with_last_price(rows, ["product_id", "sku"], "created_time", "src_seq")
    cols = [c for c in current.columns if c not in ("src_seq", "batch_id")]
    return current.select(
        *cols,
        ntz(load_time).alias("update_time"),
        fingerprint(current, ["product_id", "sku", "price"]).alias("hash_key"),
    )


def price_periods(
    rows: DataFrame, keys: Sequence[str], time: str, seq: str, price: str = "price", hot: Sequence[tuple] = ()
) -> DataFrame:
    """Every price period per key: valid_from, valid_to, price and previous_price.

    At one time only the highest sequence counts; a row whose price differs from
    the previous counted row's, and the first row, start a period.
    """
    keys = list(keys)
    ties = rows.groupBy(*keys, time).agg(F.max_by(F.col(price), F.col(seq)).alias(price))
    split = "_split" if hot else None
    if hot:
        ties = ties.withColumn(split, hot_split(keys, hot, month_bucket(F.col(time))))
        ties = ties.repartition(*[F.col(k) for k in keys], F.col(split))
    else:
        ties = ties.repartition(*[F.col(k) for k in keys])
    with_prev = neighbours(ties, keys, [time], prev=[price], split=split)
    starts = with_prev.where(F.col("_prev").isNull() | ~F.col(f"_prev.{price}").eqNullSafe(F.col(price)))
    starts = starts.select(
        *keys, time, price, F.col(f"_prev.{price}").alias("previous_price"), *([split] if split else [])
    )
    with_next = neighbours(starts, keys, [time], nxt=[time], split=split)
    return with_next.select(
        *keys,
        F.col(time).alias("valid_from"),
        F.col(f"_next.{time}").alias("valid_to"),
        F.col(price),
        F.col("previous_price"),
    )
