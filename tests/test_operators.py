"""Small hand-built cases for the operators, including odd rows (NULLs, ties, repeats)."""

# Every customer, email, product and price below is made up for the tests.

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from dimloom.functions.columns import address_parts, fingerprint, sales_hash_key
from dimloom.functions.money import with_measures
from dimloom.operators import components, dedup, quarantine, uniqueness
from dimloom.operators.rules import rule_violations, with_failed_rules
from dimloom.operators.scd1 import upsert
from dimloom.operators.scd3 import current_with_last_price, price_periods
from dimloom.operators.sequence import number_rows, number_within
from dimloom.sources.catalog import InvalidRuleError, Rule, feed_rules_frame, load_rules, validate_catalog


def test_sales_hash_key_shape(spark):
    df = spark.createDataFrame([("a", "bc"), (None, "x"), ("p", None)], "product_id string, product_sku string")
    got = [r[0] for r in df.select(sales_hash_key()).collect()]
    assert got == ["90015098-3cd2-4fb0-d696-3f7d28e17f72", None, None]


def test_fingerprint_keeps_boundaries_and_nulls(spark):
    df = spark.createDataFrame(
        [("ab", "c"), ("a", "bc"), ("a", None), (None, "a"), ("", None), (None, None)], "x string, y string"
    )
    digests = [r[0] for r in df.select(fingerprint(df, ["x", "y"])).collect()]
    assert None not in digests
    assert len(set(digests)) == 6


def test_address_parts(spark):
    df = spark.createDataFrame(
        [("1 Main|Town",), (None,), ("1 Main, Town, ST",), ("a|b|c|d|e|f",)], "address string"
    )
    rows = address_parts(df).select("city", "state", "country", "zipcode").collect()
    assert tuple(rows[0]) == ("Town", "", "", "")
    assert tuple(rows[1]) == (None, None, None, None)
    assert tuple(rows[2]) == ("", "", "", "")
    assert tuple(rows[3]) == ("b", "c", "d", "e")


RANGE_RULE = Rule("r_score", "score", "score range", "credit_score NOT BETWEEN 0 AND 800", "customer_load", "predicate", "warn", True)
TYPE_RULE = Rule("r_type", "type", "type domain", "customer_type NOT IN ('S', 'P', 'M')", "customer_load", "predicate", "warn", True)


def test_rule_violations_null_is_no_break(spark):
    df = spark.createDataFrame(
        [("a", -1, "S"), ("b", 0, "S"), ("c", 800, "S"), ("d", 801, "S"), ("e", None, "S")],
        "customer_id string, credit_score int, customer_type string",
    )
    log = rule_violations(df, [RANGE_RULE], F.col("customer_id"), "customer_load")
    assert sorted(r["record_id"] for r in log.collect()) == ["a", "d"]


def test_two_rules_two_log_rows_one_quarantined_row(spark):
    df = spark.createDataFrame([(None, 900, "x")], "customer_id string, credit_score int, customer_type string")
    log = rule_violations(df, [RANGE_RULE, TYPE_RULE], F.col("customer_id"), "customer_load")
    assert sorted(r["audit_rule_id"] for r in log.collect()) == ["r_score", "r_type"]
    assert all(r["record_id"] is None for r in log.collect())
    flagged = with_failed_rules(df, [TYPE_RULE, RANGE_RULE]).collect()
    assert [list(r["failed_rules"]) for r in flagged] == [["r_score", "r_type"]]


def test_dedup_keeps_lowest_sequence_and_counts(spark):
    df = spark.createDataFrame(
        [("a", None, 3, 1), ("a", None, 1, 1), ("a", None, 2, 1), ("a", None, 4, 2)],
        "k string, v string, src_seq bigint, batch_id int",
    )
    kept = dedup.keep_first(df, ["k", "v"], "src_seq", within=["batch_id"]).orderBy("batch_id").collect()
    assert [(r["src_seq"], r["batch_id"]) for r in kept] == [(1, 1), (4, 2)]
    removed = {r["batch_id"]: r["removed"] for r in dedup.removed_counts(df, ["k", "v"], ["batch_id"]).collect()}
    assert removed == {1: 2, 2: 0}


def test_uniqueness_repeats_and_null_values(spark):
    df = spark.createDataFrame(
        [("C1", "e@x", 1), ("C1", "e@x", 1), ("C2", None, 1), ("C3", None, 1)],
        "customer_id string, email string, batch_id int",
    )
    pairs = uniqueness.value_key_pairs(df, "email", ["customer_id"], ["batch_id"])
    assert uniqueness.conflicts(pairs, "email", ["batch_id"]).count() == 0


def test_uniqueness_log_and_error_mode(spark):
    df = spark.createDataFrame(
        [("C1", "e@x", 1, 10), ("C1", "e@x", 1, 11), ("C2", "e@x", 1, 12), (None, "e@x", 2, 13), ("C9", "e@x", 2, 14),
         ("C5", None, 1, 15)],
        "customer_id string, email string, batch_id int, src_seq bigint",
    )
    pairs = uniqueness.value_key_pairs(df, "email", ["customer_id"], ["batch_id"])
    shared = uniqueness.conflicts(pairs, "email", ["batch_id"])
    log = uniqueness.conflict_log(pairs, shared, "email", "customer_id", ["batch_id"], "customer_load", "u1", "d")
    assert sorted((r["batch_id"], r["record_id"]) for r in log.collect()) == [(1, "C1"), (1, "C2"), (2, ""), (2, "C9")]
    kept = uniqueness.rows_without_conflicts(df, shared, "email", ["batch_id"])
    assert [r["src_seq"] for r in kept.collect()] == [15]
    held = uniqueness.rows_holding_conflicts(df, shared, "email", ["batch_id"])
    assert held.count() == 5 and held.columns == df.columns


def test_key_grain_quarantine_never_replaces(spark):
    stored = spark.createDataFrame([("K1", 5)], "k string, s bigint")
    rows = spark.createDataFrame([("K1", 1), ("K2", 9), ("K2", 3), (None, 7), (None, 2)], "k string, s bigint")
    added = quarantine.insert_if_absent(stored, rows, ["k"], "s")
    assert sorted((r["k"] or "", r["s"]) for r in added.collect()) == [("", 2), ("K2", 3)]


def test_profile_ignores_older_rows(spark):
    schema = "customer_id string, credit_score int, created_time int, src_seq bigint"
    stored = spark.createDataFrame([("C1", 700, 5, 50), ("C2", 600, 1, 10)], schema)
    batch = spark.createDataFrame([("C1", 100, 3, 99), ("C3", 500, 4, 98)], schema)
    out = {r["customer_id"]: r["credit_score"] for r in upsert(stored, batch, ["customer_id"], ["created_time", "src_seq"]).collect()}
    assert out == {"C1": 700, "C2": 600, "C3": 500}


def _prices(spark, prices, last=None):
    rows = [("P1", "S1", Decimal(p), last, dt.datetime(2020, 1, 1 + i), i) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "product_id string, sku string, price decimal(9,2), last_price decimal(9,2), created_time timestamp_ntz, src_seq bigint")


def test_type3_previous_different_price(spark):
    a = current_with_last_price(_prices(spark, ["10", "12", "12"]), ["product_id", "sku"], "created_time", "src_seq").collect()[0]
    assert (a["price"], a["last_price"]) == (Decimal("12.00"), Decimal("10.00"))
    b = current_with_last_price(_prices(spark, ["10", "12", "15"]), ["product_id", "sku"], "created_time", "src_seq").collect()[0]
    assert (b["price"], b["last_price"]) == (Decimal("15.00"), Decimal("12.00"))
    c = current_with_last_price(_prices(spark, ["10", "10"], Decimal("9")), ["product_id", "sku"], "created_time", "src_seq").collect()[0]
    assert c["last_price"] == Decimal("9.00")


def test_price_periods(spark):
    periods = price_periods(_prices(spark, ["10", "12", "12", "10"]), ["product_id", "sku"], "created_time", "src_seq")
    got = [(str(r["price"]), None if r["previous_price"] is None else str(r["previous_price"]), r["valid_to"] is None)
           for r in periods.orderBy("valid_from").collect()]
    assert got == [("10.00", None, False), ("12.00", "10.00", False), ("10.00", "12.00", True)]


def test_measures_exact_and_overflow(spark):
    df = spark.createDataFrame([(3, Decimal("19.99"), Decimal("12.50")), (-1, Decimal("2.00"), None)],
                               "quantity int, unit_price decimal(9,2), unit_cost decimal(9,2)")
    rows = with_measures(df).collect()
    assert (rows[0]["sales_value"], rows[0]["sales_cost"], rows[0]["margin"]) == (Decimal("59.97"), Decimal("37.50"), Decimal("22.47"))
    assert (rows[1]["sales_value"], rows[1]["sales_cost"], rows[1]["margin"]) == (Decimal("-2.00"), None, None)
    big = spark.createDataFrame([(2, Decimal("5000000.00"), Decimal("1.00"))], "quantity int, unit_price decimal(9,2), unit_cost decimal(9,2)")
    with pytest.raises(Exception):
        with_measures(big).collect()


def test_number_rows_consecutive_over_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("g"), (F.col("id") * 13 % 1000).alias("v")).repartition(5)
    numbered = number_rows(df, [F.col("v").asc()], name="n")
    rows = numbered.orderBy("n").collect()
    assert [r["n"] for r in rows] == list(range(1, 1001))
    assert [r["v"] for r in rows] == sorted(r["v"] for r in rows)
    within = number_within(df, "g", [F.col("v").asc()], name="n").collect()
    for g in range(7):
        ns = sorted(r["n"] for r in within if r["g"] == g)
        assert ns == list(range(1, len(ns) + 1))


def test_connected_components_chain(spark):
    # A chain a-b-c-d plus a separate pair and a self loop.
    edges = spark.createDataFrame(
        [("d", "c"), ("b", "c"), ("a", "b"), ("x", "y"), ("z", "z")], "src string, dst string"
    )
    comps = {r["node"]: r["component"] for r in components.connected_components(spark, edges).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


CATALOG_SCHEMA = "audit_rule_id string, audit_rule_name string, description string, sql_constraint string, table_name string, kind string, severity string, enabled boolean"


def test_catalog_validation(spark):
    rows = [
        ("ok", "n", "d", "credit_score < 0", "customer_load", "predicate", "warn", True),
        ("unknown_col", "n", "d", "no_such_column = 1", "customer_load", "predicate", "warn", True),
        ("not_bool", "n", "d", "credit_score + 1", "customer_load", "predicate", "warn", True),
        ("aggregate", "n", "d", "count(*) > 1", "customer_load", "predicate", "warn", True),
        ("dup", "n", "d", None, "customer_load", "duplicate", "error", True),
        ("dup", "n", "d", None, "customer_load", "duplicate", "error", False),
        ("bad_table", "n", "d", "x = 1", "orders", "predicate", "warn", False),
        ("off", "n", "d", "credit_score < 0", "customer_load", "predicate", "warn", False),
    ]
    rules = spark.createDataFrame(rows, CATALOG_SCHEMA)
    valid = {(r["audit_rule_id"], r["enabled"]): r["valid"] for r in validate_catalog(spark, rules).collect()}
    assert valid[("ok", True)] and valid[("off", False)]
    assert not any(valid[(k, True)] for k in ("unknown_col", "not_bool", "aggregate", "dup"))
    assert not valid[("bad_table", False)]
    with pytest.raises(InvalidRuleError):
        load_rules(spark, rules, "customer_load", kind="predicate")
    good = spark.createDataFrame([rows[0], rows[7]], CATALOG_SCHEMA)
    assert [r.audit_rule_id for r in load_rules(spark, good, "Load_Schema.CUSTOMER_LOAD")] == ["ok"]
    assert [r["audit_rule_id"] for r in feed_rules_frame(good, "x.Customer_Load").collect()] == ["ok"]


def test_sql_function_md5_uuid(spark):
    from dimloom.functions.columns import register_sql_functions

    register_sql_functions(spark)
    row = spark.sql("SELECT md5_uuid('abc') AS u, md5_uuid(NULL) AS n").collect()[0]
    assert (row["u"], row["n"]) == ("90015098-3cd2-4fb0-d696-3f7d28e17f72", None)


def test_line_numbers_are_distinct_when_all_columns_are_written(spark, sf_small, tmp_path):
    from dimloom.plans import sales

    sales.load_fact_sales(spark, sf_small).write.parquet(str(tmp_path / "fact"))
    fact = spark.read.parquet(str(tmp_path / "fact"))
    assert fact.select("sales_line_number").distinct().count() == fact.count()
    spans = fact.groupBy("batch_id").agg(F.min("sales_line_number").alias("a"), F.max("sales_line_number").alias("b"))
    ends = [(r["a"], r["b"]) for r in spans.orderBy("batch_id").collect()]
    assert all(earlier[1] < later[0] for earlier, later in zip(ends, ends[1:]))


def test_numbers_within_groups_join_without_a_shuffle(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(20).select((F.col("id") % 2).alias("g"), F.col("id").alias("v"))
        plan = number_within(df, "g", [F.col("v").asc()])._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan
