"""Column profiles, declared constraints, recalled rows and dimension changes against plain SQL and the jobs they follow from."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from dimloom.operators.constraints import ConstraintViolation
from dimloom.operators.declared import Constraint, read_constraints, require_declared, violation_counts
from dimloom.operators.temporal import as_known
from dimloom.plans import audits, corrections, customers, products, reports, sales
from dimloom.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_profiles_match_sql(spark, folder):
    got = {(r[0], r[1]): tuple(r)[2:] for r in audits.profile_feed_columns(spark, folder).collect()}
    assert len(got) == 41
    for (table, column), profile in got.items():
        source = f"read_parquet('{folder}/{table}.parquet')"
        want = duckdb.sql(f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {source}").fetchall()[0]
        text = duckdb.sql(f"SELECT {column} FROM {source}").types[0] == "VARCHAR"
        want += duckdb.sql(
            f"""SELECT count(*) FILTER ({column} = ''), count(*) FILTER ({column} LIKE ' %' OR {column} LIKE '% '),
                       min(length({column})), max(length({column})) FROM {source}"""
        ).fetchall()[0] if text else (None,) * 4
        assert profile == want, (table, column)


def test_declared_constraints_match_sql(spark, folder):
    built = {
        "dim_customer_profile": reports.load_customer_profile,
        "dim_customer": customers.backfill_dim_customer,
        "dim_product": products.load_dim_product,
        "fact_sales": sales.load_fact_sales,
    }
    got = {tuple(r)[:3]: r["violations"] for r in reports.declared_constraints(spark, folder).collect()}
    catalog = read_constraints(reports.MART_CONSTRAINTS)
    assert len(got) == len(catalog) == 54
    con = duckdb.connect()
    for name, build in built.items():
        con.register(name, build(spark, folder).toArrow())
    for c in catalog:
        column = c.column_name
        sql = {
            "not_null": f"SELECT count(*) - count({column}) FROM {c.table_name}",
            "check": f"SELECT count(*) FILTER (NOT {column} {c.detail}) FROM {c.table_name}",
            "primary_key": f"SELECT (SELECT count(*) FROM {c.table_name}) - (SELECT count(*) FROM (SELECT DISTINCT {column} FROM {c.table_name}))",
            "unique": f"SELECT count(*) FROM (SELECT {column} FROM {c.table_name} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(DISTINCT {c.detail}) > 1)",
        }[c.constraint_type]
        assert got[c.table_name, c.constraint_type, column] == con.execute(sql).fetchone()[0], c


def test_each_kind_of_constraint_can_fail(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (3, None, "z")], "id int, v string, owner string")
    empty = rows.limit(0)
    cases = [("not_null", "id", "", 1), ("check", "id", "IN (1, 2)", 1), ("primary_key", "id, v", "", 1), ("unique", "v", "owner", 1)]
    for kind, column, detail, want in cases:
        rule = Constraint("t", kind, column, detail, "block")
        assert violation_counts(rows, [rule]).first()["violations"] == want
        assert violation_counts(empty, [rule]).first()["violations"] == 0
        with pytest.raises(ConstraintViolation, match=kind):
            require_declared(rows, [rule])
    require_declared(rows, [Constraint("t", "not_null", "id")])  # only reported
    with pytest.raises(ValueError, match="unknown"):
        violation_counts(rows, [Constraint("t", "other", "id")])


def test_dimension_changes_lead_from_one_state_to_the_next(spark, folder):
    for batch in (1, 18):
        before, after = (corrections.customer_history_as_of_batch(spark, folder, b).drop("hash_key") for b in (batch - 1, batch))
        changes = corrections.dim_customer_changes(spark, folder, batch)
        added, removed = (changes.where(F.col("change") == side).select(*before.columns) for side in ("added", "removed"))
        rows = [Counter(map(tuple, df.collect())) for df in (before, after, added, removed)]
        assert rows[2] == rows[1] - rows[0] and rows[3] == rows[0] - rows[1] and rows[2]
    assert corrections.dim_customer_changes(spark, folder, -7).isEmpty()


def test_rows_are_recalled_only_by_changed_rules(spark, folder):
    rules, feed = tables.audit_rules(spark, folder), tables.sales_load(spark, folder)
    assert corrections.recalled_rows(spark, feed, rules, rules, audits.SALES_AUDIT).isEmpty()
    strict = spark.createDataFrame([(1, "check_sales_01", "sales_date_key IS NULL OR quantity > 3", True)], "change_id bigint, audit_rule_id string, sql_constraint string, enabled boolean")
    later = corrections.changed_rules(rules, strict)
    recalled = corrections.recalled_rows(spark, feed, rules, later, audits.SALES_AUDIT)
    lines = audits.deduplicate(feed, audits.SALES_AUDIT)
    held = lines.where("sales_date_key IS NOT NULL AND customer_id IS NOT NULL AND quantity > 3")
    assert recalled.count() == held.count() > 0
    keys = ["table_name", "record_id", "order_id", "src_seq", "batch_id", "created_time"]
    again = corrections.recall_failed_rows(spark, folder).select(*keys, F.array_size("failed_rules").alias("n"))
    assert again.where("n = 0").isEmpty()
    # A row that was passed before cannot be one that the quarantine releases.
    seq = again.where("src_seq IS NOT NULL").select("table_name", "src_seq")
    assert seq.intersect(corrections.quarantine_release(spark, folder).select("table_name", "src_seq")).isEmpty()


def test_past_knowledge_matches_a_plain_search(spark):
    day = "timestamp_ntz'2024-01-01' + make_dt_interval"
    rows = spark.range(400).selectExpr(
        "pmod(hash(id), 5) AS k", f"{day}(pmod(hash(id, 1), 90)) AS t", "id AS s", f"{day}(pmod(hash(id, 2), 120)) AS seen", "cast(id AS string) AS v"
    )
    versions = as_known(rows, "k", "t", "s", "seen", ["v"]).collect()
    changes = rows.collect()
    for r in changes[::7]:
        moment = r["t"]
        known = [(c["t"], c["s"], c["v"]) for c in changes if c["k"] == r["k"] and c["t"] <= moment and c["seen"] <= moment]
        found = [x["v"] for x in versions if x["k"] == r["k"] and x["start"] <= moment and (x["end"] is None or x["end"] > moment)]
        assert found == ([max(known)[2]] if known else [])
