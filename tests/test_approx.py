"""Approximate dashboards stay within their stated error of the exact answers."""

import os

from pyspark.sql import functions as F

from dimloom.plans import reports
from dimloom.sources import tables


def test_distinct_customers_within_five_percent(spark, sf_small):
    sales = tables.sales_load(spark, sf_small).where(F.col("sales_timestamp").isNotNull())
    exact = {
        r["month"]: r["n"]
        for r in sales.groupBy(F.date_format("sales_timestamp", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    approx = {r["month"]: r["approx_customers"] for r in reports.approx_distinct_customers_by_month(spark, sf_small).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_rank_error(spark, sf_small):
    sales = tables.sales_load(spark, sf_small).where(
        F.col("sales_timestamp").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    )
    values = {}
    for r in sales.select(
        F.date_format("sales_timestamp", "yyyy-MM").alias("m"), (F.col("quantity") * F.col("unit_price")).cast("double").alias("v")
    ).collect():
        values.setdefault(r["m"], []).append(r["v"])
    for r in reports.approx_sales_value_quantiles(spark, sf_small).collect():
        ordered = sorted(values[r["month"]])
        n = len(ordered)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i for i, v in enumerate(ordered, start=1) if v == got]
            assert positions, (r["month"], q, got)
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_heavy_customers_bounds(spark, sf_small):
    sales = tables.sales_load(spark, sf_small)
    n = sales.count()
    counts = {r["customer_id"]: r["count"] for r in sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count().collect()}
    got = {r["customer_id"]: r["approx_lines"] for r in reports.approx_heavy_customers(spark, sf_small).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n for c in got)
    assert all(abs(got[c] - counts[c]) <= 0.01 * counts[c] for c in got)
