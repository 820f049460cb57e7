"""Exact money arithmetic for sales measures.

Money is decimal(9,2).  Products are computed exactly and cast back to
decimal(9,2); under ANSI mode a value beyond 9,999,999.99 in magnitude raises
instead of returning a wrong row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(9,2)"


def line_amount(quantity: Column, unit_amount: Column) -> Column:
    return (quantity.cast("decimal(10,0)") * unit_amount).cast(MONEY)


def with_measures(df: DataFrame) -> DataFrame:
    """Adds sales_value, sales_cost and margin; a NULL operand gives NULL."""
    value = line_amount(F.col("quantity"), F.col("unit_price"))
    cost = line_amount(F.col("quantity"), F.col("unit_cost"))
    return (
        df.withColumn("sales_value", value)
        .withColumn("sales_cost", cost)
        .withColumn("margin", (F.col("sales_value") - F.col("sales_cost")).cast(MONEY))
    )
