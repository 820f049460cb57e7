"""Keys split over several tasks give exactly the results of the single-task path."""

import os

from pyspark.sql import functions as F

from dimloom.config import LOAD_TIME
from dimloom.operators.scd2 import merge_batch, rebuild_history
from dimloom.operators.scd3 import price_periods
from dimloom.operators.sequence import hot_keys
from dimloom.plans import customers, products
from dimloom.sources import tables


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_key_detection(spark):
    # One key holds half of the rows.
    df = spark.range(0, 2000).select(F.when(F.col("id") % 2 == 0, F.lit("HOT")).otherwise(F.col("id").cast("string")).alias("k"))
    assert hot_keys(df, ["k"], share=0.05, min_rows=10) == [("HOT",)]
    assert hot_keys(df, ["k"], share=0.05, min_rows=5000) == []


def test_split_history_equals_whole(spark, data_root):
    folder = os.path.join(data_root, "odd")
    feed, rules = tables.customer_load(spark, folder), tables.audit_rules(spark, folder)
    changes = customers.accepted_changes(spark, feed, rules)
    busiest = [(r["customer_id"],) for r in changes.groupBy("customer_id").count().orderBy(F.desc("count")).limit(30).collect()]
    assert same(rebuild_history(changes, load_time=LOAD_TIME), rebuild_history(changes, load_time=LOAD_TIME, hot=busiest))
    target = tables.dim_customer(spark, folder)
    stored_keys = [(r["customer_id"],) for r in target.groupBy("customer_id").count().orderBy(F.desc("count")).limit(30).collect()]
    batch = customers.customer_batch(spark, folder, 1)
    plain = merge_batch(target, batch, load_time=LOAD_TIME)
    split = merge_batch(target, batch, load_time=LOAD_TIME, hot=busiest + stored_keys)
    assert same(plain, split)


def test_split_price_periods_equal_whole(spark, data_root):
    folder = os.path.join(data_root, "odd")
    accepted = products.accepted_products(spark, tables.product_load(spark, folder), tables.audit_rules(spark, folder))
    keys = ["product_id", "sku"]
    busiest = [tuple(r[k] for k in keys) for r in accepted.groupBy(*keys).count().orderBy(F.desc("count")).limit(20).collect()]
    plain = price_periods(accepted, keys, "created_time", "src_seq")
    split = price_periods(accepted, keys, "created_time", "src_seq", hot=busiest)
    assert same(plain, split)
