"""Withdrawn batches and released rows, each followed through the nightly loads after them."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from dimloom.config import scratch_path
from dimloom.plans import amendments, corrections, nightly
from dimloom.sources import buckets
from dimloom.sources.buckets import BucketTable, refresh

MART = ["dim_customer", "dim_customer_profile", "dim_product", "fact_sales", "held_sales", "first_failures_customer", "email_holders", "taken_emails"]


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def redelivered(inputs, batch, name):
    """The newest files once more, under another batch and name."""
    files = inputs.feed_files.withColumn("batch_id", F.lit(batch)).withColumn("file_name", F.concat(F.lit(name), "file_name"))
    return replace(inputs, feed_files=inputs.feed_files.unionByName(files.select(*inputs.feed_files.columns)))


def test_withdrawal_and_release_reach_the_next_loads(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKETS", 2)  # few rows
    inputs = nightly.Inputs.from_folder(spark, sf_tiny)
    wrong = nightly.latest_batch(inputs.feed_files)
    following = redelivered(inputs, wrong + 1, "next-")  # every row repeats one of the wrong batch
    root, clean = scratch_path(spark, "amended"), scratch_path(spark, "clean")
    nightly.run_batch(spark, inputs, root, wrong)
    assert amendments.withdraw(spark, inputs, root, wrong)
    assert not amendments.withdraw(spark, inputs, root, wrong)
    nightly.run_batch(spark, following, root, wrong + 1)
    nightly.run_batch(spark, following, clean, wrong + 1)
    got, want = nightly.warehouse_tables(spark, root), nightly.warehouse_tables(spark, clean)
    assert [name for name in MART if not same_rows(got[name], want[name])] == []
    assert got["landing_customer"].where(f"batch_id = {wrong}").isEmpty()

    # Sales may have any quantity from now on, so the lines held for it go to the next load.
    off = [(1, "check_sales_01", None, False)]
    relaxed = corrections.changed_rules(inputs.rules, spark.createDataFrame(off, "change_id bigint, audit_rule_id string, sql_constraint string, enabled boolean"))
    held = got["quarantine_sales"].where(F.col("batch_id") <= wrong).checkpoint()
    released = amendments.release(spark, relaxed, root)
    assert released >= held.count() > 0
    assert amendments.release(spark, relaxed, root) == 0
    assert nightly.warehouse_tables(spark, root)["quarantine_sales"].isEmpty()
    before = got["fact_sales"].unionByName(got["held_sales"], allowMissingColumns=True).groupBy("batch_id").count().collect()

    # A corrected delivery of the withdrawn batch loads as usual, and takes the released lines up.
    corrected = replace(redelivered(inputs, wrong, "corrected-"), rules=relaxed)
    assert nightly.run_batch(spark, corrected, root, wrong) == list(nightly.STEPS)
    nightly.run_batch(spark, corrected, root, wrong, steps=["fact_sales"], rerun=True)
    after = nightly.warehouse_tables(spark, root)
    lines = after["fact_sales"].unionByName(after["held_sales"], allowMissingColumns=True)
    counts = {r["batch_id"]: r["count"] for r in lines.groupBy("batch_id").count().collect()}
    assert counts.pop(wrong) > 0
    assert sum(counts.values()) == sum(r["count"] for r in before) + released
    assert lines.select("sales_line_number").distinct().count() == lines.count()
    assert set(r["file_name"][:10] for r in after["landing_sales"].where(f"batch_id = {wrong}").select("file_name").distinct().collect()) == {"corrected-"}


def test_a_publish_rewrites_only_touched_buckets(spark):
    table = BucketTable(spark, scratch_path(spark, "buckets"), ["id"], buckets=16)
    assert table.read() is None
    rows = spark.createDataFrame([(i if i else None, "old") for i in range(200)], "id int, v string")
    table.publish(rows)
    first, seen = table.folders(), table.read()
    for key in (7, None):
        keys = spark.createDataFrame([(key,)], "id int")
        refresh(table, keys, lambda keys: keys.withColumn("v", F.lit("new")))
    moved = [b for b, v in table.folders().items() if v != first[b]]
    assert 1 <= len(moved) <= 2
    assert {r["id"] for r in table.read().where("v = 'new'").collect()} == {7, None} and table.read().count() == 200
    assert seen.where("v = 'new'").isEmpty()  # a reader keeps the version it began with

    def refuse(rows):
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError, match="refused"):
        refresh(table, keys, lambda keys: keys.withColumn("v", F.lit("bad")), refuse)
    with pytest.raises(ValueError, match="outside"):
        table.publish(rows, only=[0])
    assert table.read().where("v = 'bad'").isEmpty()
    # A bucket may run empty, and so may the table.
    table.publish(rows.limit(0))
    assert table.read().columns == ["id", "v"] and table.read().isEmpty()
