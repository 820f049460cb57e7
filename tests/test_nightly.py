"""The nightly load: its dimension equals loading every change at once, and reruns change nothing."""

import os

from dimloom.config import LOAD_TIME, scratch_path
from dimloom.operators.scd2 import CUSTOMER_SCD2, merge_batch
from dimloom.operators.constraints import dim_customer_violations
from dimloom.plans import audits, nightly
from dimloom.plans.corrections import repaired
from dimloom.specs import DIM_CUSTOMER_COLUMNS


def test_nightly_dimension_and_rerun(spark, sf_tiny):
    inputs = nightly.Inputs.from_folder(spark, sf_tiny)
    batch = nightly.latest_batch(inputs.feed_files)
    root = scratch_path(spark, "nightly-test")
    assert nightly.run_batch(spark, inputs, root, batch) == list(nightly.STEPS)
    wh = nightly.Warehouse(root)
    got = wh.keyed(spark, "dim_customer").read().select(*DIM_CUSTOMER_COLUMNS)
    changes = nightly.accepted_customers(spark, nightly.change_log(spark, wh, inputs, "customer"), inputs.rules)
    want = merge_batch(inputs.dim_customer, changes, CUSTOMER_SCD2, LOAD_TIME, with_action=False)
    want = repaired(want.select(*DIM_CUSTOMER_COLUMNS))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert dim_customer_violations(got).where("violations > 0").isEmpty()

    stored = nightly.warehouse_tables(spark, root)
    assert stored["audit_rules"].count() == inputs.rules.count()
    # One failing row per customer, the first one over the history and the batch.
    failing = audits.quarantined(spark, inputs.customer_load, inputs.rules, audits.CUSTOMER_AUDIT)
    held = stored["quarantine_customer"]
    assert held.count() == failing.count() + held.where(f"batch_id = {batch}").count()
    keys = held.select("customer_id").distinct()
    first = stored["first_failures_customer"]
    assert first.count() == keys.count() == first.select("customer_id").distinct().count()
    landed = stored["landing_customer"]
    assert landed.where("hash_key_dim_customer IS NULL").isEmpty() and not landed.isEmpty()
    # The batch's fact lines and the held ones add up to what its audit passed on.
    rules = audits.load_rules(spark, inputs.rules, "sales_load", kind="predicate")
    lines = nightly.keep_distinct(stored["landing_sales"], nightly.SALES.source_columns, within=["batch_id"])
    accepted = lines.where(~nightly.breaks_any(rules)).count()
    assert accepted == sum(stored[name].where(f"batch_id = {batch}").count() for name in ("fact_sales", "held_sales"))
    shared = stored["shared_values_customer"].select("email").distinct()
    logged = stored["audit_log"].where(f"audit_rule_id = 'unique_cust_01' AND batch_id = {batch}")
    assert shared.isEmpty() == logged.isEmpty()

    before = {name: df.count() for name, df in nightly.warehouse_tables(spark, root).items()}
    assert nightly.run_batch(spark, inputs, root, batch) == []
    after = {name: df.count() for name, df in nightly.warehouse_tables(spark, root).items()}
    assert before == after
