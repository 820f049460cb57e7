"""Withdrawn batches, released rows, repaired dimensions and the publish gate."""

import os

import duckdb
from pyspark.sql import functions as F

from dimloom.operators.constraints import dim_customer_violations
from dimloom.plans import audits, corrections, products, reports, sales
from dimloom.sources import tables
from dimloom.specs import DIM_CUSTOMER_COLUMNS


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_row_changes_count_repeated_rows(spark):
    before = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (None, "d")], "v int, hash_key string")
    after = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (2, "z")], "v int, hash_key string")
    assert tuple(corrections.row_changes(before, after).first()) == (4, 4, 1, 1)
    assert tuple(corrections.row_changes(before.limit(0), after.limit(0)).first()) == (0, 0, 0, 0)


def test_withdrawing_a_batch(spark, sf_tiny):
    for row in corrections.withdraw_batch(spark, sf_tiny, batch_id=-5).collect():
        assert row.rows_before == row.rows_after and row.removed_rows == row.added_rows == 0
    rows = {r.table_name: r for r in corrections.withdraw_batch(spark, sf_tiny).collect()}
    assert len(rows) == 4
    assert all(r.rows_after == r.rows_before - r.removed_rows + r.added_rows for r in rows.values())
    assert rows["fact_sales"].removed_rows == sales.fact_measures(spark, sf_tiny).where("batch_id = 12").count()


def test_history_before_the_first_batch_is_the_stored_one(spark, sf_tiny):
    stored = tables.dim_customer(spark, sf_tiny).select(*DIM_CUSTOMER_COLUMNS)
    assert same_rows(corrections.customer_history_as_of_batch(spark, sf_tiny, 0), stored)


def test_only_changed_rules_release_rows(spark, sf_small):
    rules = tables.audit_rules(spark, sf_small)
    changes = "change_id bigint, audit_rule_id string, sql_constraint string, enabled boolean"
    off = [(1, "check_sales_01", "quantity > 0", True), (2, "check_sales_01", None, False)]
    feed, audit = tables.sales_load(spark, sf_small), audits.SALES_AUDIT
    same = corrections.changed_rules(rules, spark.createDataFrame([], changes))
    assert same_rows(same, rules)
    assert corrections.released_rows(spark, feed, rules, same, audit).isEmpty()
    later = corrections.changed_rules(rules, spark.createDataFrame(off, changes))
    released = corrections.released_rows(spark, feed, rules, later, audit)
    assert same_rows(released, audits.quarantined(spark, feed, rules, audit))


def test_repaired_dimension_passes_every_check(spark, sf_small):
    stored = tables.dim_customer(spark, sf_small)
    fixed = corrections.repaired(stored)
    assert [r for r in dim_customer_violations(fixed).collect() if r.violations] == []
    assert same_rows(corrections.repaired(fixed), fixed)
    assert fixed.count() + corrections.with_damage(stored).where("reason IS NOT NULL").count() == stored.count()


def test_publish_gate_accounts_for_every_line(spark, sf_small, tmp_path):
    by_batch = {r.batch_id: r for r in sales.publish_clean_sales(spark, sf_small).collect()}
    assert all(r.lines == r.held_lines + r.published_lines for r in by_batch.values())
    lines = sales.fact_measures(spark, sf_small)
    for _ in range(2):  # a rerun replaces the batch
        sales.publish_sales_batch(spark, lines, str(tmp_path), 12)
    published = spark.read.parquet(os.path.join(tmp_path, "fact_sales"))
    assert published.count() == by_batch[12].published_lines
    assert published.where(sales.lacks_value()).isEmpty()
    assert spark.read.parquet(os.path.join(tmp_path, "held_sales")).count() == by_batch[12].held_lines


def test_rule_trend_adds_up(spark, sf_small):
    trend = audits.audit_rule_trend(spark, sf_small)
    ends = trend.groupBy("table_name", "audit_rule_id").agg(
        F.sum("violations_change").alias("change"),
        (F.max_by("violations", "batch_id") - F.min_by("violations", "batch_id")).alias("between"),
        F.sum("violations").alias("violations"),
    )
    assert ends.where("change != between OR violations = 0").isEmpty()
    total = audits.audit_summary_by_batch(spark, sf_small).agg(F.sum("violations")).first()[0]
    assert trend.agg(F.sum("violations")).first()[0] == total


def test_discounts_match_sql(spark, sf_small):
    fact = sales.fact_measures(spark, sf_small).toArrow()
    prices = products.product_price_history(spark, sf_small).toArrow()
    dim = products.load_dim_product(spark, sf_small).toArrow()
    want = duckdb.sql("""
        SELECT strftime(f.sales_timestamp, '%Y-%m'), d.brand_name, count(*),
               count(*) FILTER (p.price IS NOT NULL AND f.quantity IS NOT NULL),
               sum(f.sales_value) FILTER (p.price IS NOT NULL AND f.quantity IS NOT NULL),
               sum(f.quantity * p.price)
        FROM fact f
        LEFT JOIN prices p ON p.product_id = f.product_id AND p.sku = f.product_sku
             AND p.valid_from <= f.sales_timestamp AND (p.valid_to IS NULL OR p.valid_to > f.sales_timestamp)
        LEFT JOIN dim d ON d.product_id = f.product_id AND d.sku = f.product_sku
        GROUP BY ALL""").fetchall()
    got = [tuple(r)[:6] for r in reports.discount_by_brand(spark, sf_small).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_discounts_sum_by_month_and_brand_at_once(spark, sf_tiny, tmp_path):
    # Made up for the test: one product with a price from February 2023, and one that is unknown.
    product = tables.product_load(spark, sf_tiny).limit(1).withColumns({
        "product_id": F.lit("p"), "sku": F.lit("s"), "brand_name": F.lit("b"), "price": F.lit(10).cast("decimal(9,2)"),
        "created_time": F.lit("2023-02-01").cast("timestamp_ntz"),
    })
    moments = [("p", "2023-01-31"), ("p", "2023-02-01"), ("p", "2023-02-02"), ("p", None), ("q", "2023-02-02")]
    lines = spark.createDataFrame(moments, "product_id string, moment string").join(
        F.broadcast(tables.sales_load(spark, sf_tiny).drop("product_id").limit(1)), how="cross"
    )
    lines = lines.withColumns({
        "product_sku": F.lit("s"), "sales_timestamp": F.col("moment").cast("timestamp_ntz"),
        "quantity": F.lit(2), "unit_price": F.lit(9).cast("decimal(9,2)"),
    }).drop("moment")
    for name, rows in (("product_load", product), ("sales_load", lines), ("audit_rules", tables.audit_rules(spark, sf_tiny).limit(0))):
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    out = reports.discount_by_brand(spark, str(tmp_path))
    got = {(r["month"], r["brand_name"]): tuple(None if x is None else int(x) for x in r[2:]) for r in out.collect()}
    assert got == {
        ("2023-01", "b"): (1, 0, None, None, None),
        ("2023-02", "b"): (2, 2, 36, 40, 4),
        (None, "b"): (1, 0, None, None, None),
        ("2023-02", None): (1, 0, None, None, None),
    }
    # Sums by product would be nearly as many as the lines, in the memory of each task.
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    sums = [line for line in plan.splitlines() if "Aggregate [" in line and "sum(" in line]
    assert len(sums) == 1 and "product" not in sums[0].split("]")[0]


def test_acceptance_counts_take_rules_on_the_sequence(spark, sf_tiny):
    rules, feed = tables.audit_rules(spark, sf_tiny), tables.customer_load(spark, sf_tiny)
    rule = rules.where("audit_rule_id = 'check_cust_01'").withColumn("sql_constraint", F.lit("src_seq % 2 = 0")).withColumn("enabled", F.lit(True))
    counts = audits.batch_counts(spark, feed, rule, audits.CUSTOMER_AUDIT)
    want = audits.deduplicate(feed, audits.CUSTOMER_AUDIT).groupBy("batch_id").agg(F.count_if(F.col("src_seq") % 2 == 0).alias("n"))
    assert same_rows(counts.select("batch_id", "failed_rows"), want)
