"""Reports over the loaded mart: history, sales by time, customer and product, identity clusters."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.config import FIRST_BATCH_MONTH, LOAD_TIME, checkpoint_root, ntz
from dimloom.functions.columns import fingerprint
from dimloom.operators import components, temporal
from dimloom.operators.constraints import dim_customer_violations
from dimloom.operators.declared import read_constraints, violation_counts
from dimloom.operators.scd1 import latest_per_key
from dimloom.plans import customers, products, sales
from dimloom.plans.audits import normalized_email
from dimloom.sources import tables
from dimloom.specs import CUSTOMER_TRACKED, PROFILE_COLUMNS

# Customer history ------------------------------------------------------------


def profile_of(accepted: DataFrame) -> DataFrame:
    """Per customer, the scoring attributes of its latest accepted change."""
    accepted = accepted.where(F.col("customer_id").isNotNull() & F.col("created_time").isNotNull())
    cols = PROFILE_COLUMNS + ["created_time", "src_seq"]
    return latest_per_key(accepted, ["customer_id"], ["created_time", "src_seq"], cols).select(*cols)


def load_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The type 1 profile of every customer."""
    feed, rules = tables.customer_load(spark, folder), tables.audit_rules(spark, folder)
    return profile_of(customers.accepted_changes(spark, feed, rules))


def customer_snapshot_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2023, 7, 1)) -> DataFrame:
    """Every customer as they stood at ``as_of``."""
    versions = customers.backfill_dim_customer(spark, folder)
    cols = CUSTOMER_TRACKED + ["effective_start_date", "effective_end_date"]
    return temporal.as_of(versions, as_of).select(*cols)


def key_time_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted customer changes sharing a key and a change time, and the sequence the history keeps."""
    accepted = customers.accepted_changes(spark, tables.customer_load(spark, folder), tables.audit_rules(spark, folder))
    accepted = accepted.where(F.col("customer_id").isNotNull() & F.col("created_time").isNotNull())
    fp = fingerprint(accepted, CUSTOMER_TRACKED)
    return (
        accepted.withColumn("_fp", fp)
        .groupBy("customer_id", "created_time")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("_fp").alias("distinct_values"),
            F.max("src_seq").alias("kept_src_seq"),
        )
        .where(F.col("n_rows") > 1)
    )


def most_changed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 customers with the most versions in the rebuilt history."""
    counts = customers.backfill_dim_customer(spark, folder).groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions"))
    top = counts.orderBy(F.col("versions").desc(), F.col("customer_id").asc()).limit(100)
    w = Window.orderBy(F.col("versions").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "versions")


def active_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers per country and state in the rebuilt history."""
    current = customers.backfill_dim_customer(spark, folder).where(F.col("is_active") == 1)
    return current.groupBy("country", "state").agg(F.count(F.lit(1)).alias("customers"))


def dim_customer_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the stored customer dimension's constraints, one row per check."""
    return dim_customer_violations(tables.dim_customer(spark, folder))


# The constraints declared for the mart's tables; add a row to have one more checked.
MART_CONSTRAINTS = os.path.join(os.path.dirname(__file__), "constraints.csv")


def declared_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """How often each declared constraint is violated in the four mart tables built from the feeds."""
    checkpoint_root(spark)
    mart = {
        "dim_customer_profile": load_customer_profile,
        "dim_customer": customers.backfill_dim_customer,
        "dim_product": products.load_dim_product,
        "fact_sales": sales.load_fact_sales,
    }
    catalog, out = read_constraints(MART_CONSTRAINTS), None
    for name, build in mart.items():
        # Stored once, as row constraints and each key read the table.
        counts = violation_counts(build(spark, folder).checkpoint(), [c for c in catalog if c.table_name == name])
        out = counts if out is None else out.unionByName(counts)
    return out.drop("severity")


def email_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customers linked, directly or through others, by sharing a normalized email.

    Each email links its customers to the smallest of them (a star, never all
    pairs), and the connected components of those links are the clusters.
    """
    feed = tables.customer_load(spark, folder)
    pairs = (
        feed.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
        .select(normalized_email().alias("email_norm"), "customer_id")
        .where(F.col("email_norm") != "")
        .distinct()
    )
    hub = pairs.groupBy("email_norm").agg(F.min("customer_id").alias("hub"))
    edges = pairs.join(hub, on="email_norm").select(F.col("customer_id").alias("src"), F.col("hub").alias("dst"))
    comps = components.connected_components(spark, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = comps.join(sizes, on="component").where(F.col("cluster_size") > 1)
    return out.select(F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size")


# Sales -------------------------------------------------------------------------


def sales_with_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact line with the customer version valid at the moment of the sale."""
    fact = sales.fact_measures(spark, folder)
    versions = customers.backfill_dim_customer(spark, folder)
    joined = temporal.point_in_time_join(
        fact, versions, "customer_id", "sales_timestamp", "customer_id", ["customer_type", "city", "country"]
    )
    return joined.select(
        "sales_date_key",
        "customer_id",
        "product_id",
        "product_sku",
        "order_id",
        "unit_price",
        "unit_cost",
        "quantity",
        "sales_timestamp",
        "created_time",
        "batch_id",
        "sales_value",
        F.col("_v_start").alias("version_start"),
        F.col("_v_customer_type").alias("customer_type"),
        F.col("_v_city").alias("city"),
        F.col("_v_country").alias("country"),
    )


def monthly_sales_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per month split by the customer type valid when each sale happened."""
    lines = sales_with_customer_version(spark, folder)
    return lines.groupBy(F.date_format("sales_timestamp", "yyyy-MM").alias("month"), "customer_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_value").alias("sales_value"),
    )


def restated_monthly_sales(spark: SparkSession, folder: str, months: int = 36) -> DataFrame:
    """How late sales and late customer changes altered each month since it was first reported.

    A month was reported on the night its own batch arrived, from what was delivered by then.
    """
    arrived = F.expr(f"cast(add_months(date'{FIRST_BATCH_MONTH}', batch_id - 1) as timestamp_ntz)")
    month = F.date_format("sales_timestamp", "yyyy-MM").alias("month")
    first, day = F.lit(FIRST_BATCH_MONTH), F.to_date("sales_timestamp")
    fact = sales.fact_measures(spark, folder).where((day >= first) & (day < F.add_months(first, months)))
    changes = customers.accepted_changes(spark, tables.customer_load(spark, folder), tables.audit_rules(spark, folder))
    changes = changes.where(F.col("customer_id").isNotNull() & F.col("created_time").isNotNull()).withColumn("_arrived", arrived)
    known = temporal.as_known(changes, "customer_id", "created_time", "src_seq", "_arrived", ["customer_type"])
    final = customers.backfill_dim_customer(spark, folder).withColumnsRenamed({"effective_start_date": "start", "effective_end_date": "end"})
    sides = []
    for name, lines, versions in (
        ("reported", fact.where(F.trunc("sales_timestamp", "month") >= F.to_date(arrived)), known),
        ("restated", fact, final),
    ):
        joined = temporal.point_in_time_join(lines, versions, "customer_id", "sales_timestamp", "customer_id", ["customer_type"], "start", "end")
        sums = joined.groupBy(month, F.col("_v_customer_type").alias("customer_type"))
        sides.append(sums.agg(F.count(F.lit(1)).alias(f"{name}_lines"), F.sum("sales_value").cast("decimal(19,2)").alias(f"{name}_value")))
    # Each side has one row for a group, so the sum only brings the two together.
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("month", "customer_type")
    totals = both.agg(
        *[F.coalesce(F.sum(f"{s}_lines"), F.lit(0)).cast("bigint").alias(f"{s}_lines") for s in ("reported", "restated")],
        *[F.sum(f"{s}_value").cast("decimal(19,2)").alias(f"{s}_value") for s in ("reported", "restated")],
    )
    change = F.coalesce("restated_value", F.lit(0).cast("decimal(19,2)")) - F.coalesce("reported_value", F.lit(0).cast("decimal(19,2)"))
    return totals.withColumn("value_change", change.cast("decimal(20,2)"))


def sales_by_calendar_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales value, margin and weekend lines per calendar month through the date dimension.

    The calendar has one row per day of the sales span and is broadcast.
    """
    fact = sales.fact_measures(spark, folder)
    cal = sales.sales_calendar(spark, folder).select("date_key", "year", "month", "month_name", "is_weekend")
    joined = fact.join(F.broadcast(cal), fact["sales_date_key"] == cal["date_key"], "inner")
    return joined.groupBy("year", "month", "month_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_weekend")).alias("weekend_lines"),
        F.sum("sales_value").alias("sales_value"),
        F.sum("margin").alias("margin"),
    )


def margin_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Sales value and margin per brand and category of the current product dimension."""
    fact = sales.fact_measures(spark, folder)
    dim = products.load_dim_product(spark, folder).select(
        F.col("product_id").alias("_pid"), F.col("sku").alias("_sku"), "brand_name", "product_category"
    )
    joined = fact.join(dim, (fact["product_id"] == dim["_pid"]) & (fact["product_sku"] == dim["_sku"]), "left")
    out = joined.groupBy("brand_name", "product_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_value").alias("sales_value"),
        F.sum("margin").alias("margin"),
    )
    ratio = F.when(F.col("sales_value") != 0, F.col("margin").cast("double") / F.col("sales_value").cast("double"))
    return out.withColumn("margin_ratio", ratio)


def _branded_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every price period with its product's brand, and before the first one a period without a price.

    So each moment of a known product falls into one period, and one join finds brand and price.
    """
    keys = ["product_id", "sku"]
    prices = products.product_price_history(spark, folder).select(*keys, "valid_from", "valid_to", "price")
    before = prices.groupBy(*keys).agg(F.min("valid_from").alias("valid_to"))
    before = before.withColumns({"valid_from": ntz(dt.datetime.min), "price": F.lit(None).cast("decimal(9,2)")})
    brands = products.load_dim_product(spark, folder).select(*keys, "brand_name")
    return prices.unionByName(before).join(brands, keys)


def discount_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """What each brand sold for against its list price at the moment of sale, per month.

    Lines take brand and price from one join and are summed by month and brand at once, so
    that a task keeps few sums.
    """
    fact = sales.fact_measures(spark, folder).withColumns({
        "_product": _product_key("product_id", "product_sku"),
        # A sale at an unknown time has a brand but no price.
        "_moment": F.greatest("sales_timestamp", ntz(dt.datetime.min)),
    })
    prices = _branded_prices(spark, folder).withColumn("_product", _product_key("product_id", "sku"))
    priced = temporal.point_in_time_join(
        fact, prices, "_product", "_moment", "_product", ["price", "brand_name"], start="valid_from", end="valid_to"
    )
    has_price = F.col("_v_price").isNotNull() & F.col("quantity").isNotNull() & F.col("sales_timestamp").isNotNull()
    out = priced.groupBy(
        F.date_format("sales_timestamp", "yyyy-MM").alias("month"), F.col("_v_brand_name").alias("brand_name")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(has_price).alias("priced_lines"),
        F.sum(F.when(has_price, F.col("sales_value"))).cast("decimal(19,2)").alias("sales_value"),
        F.sum(F.when(has_price, F.col("quantity").cast("decimal(10,0)") * F.col("_v_price")))
        .cast("decimal(19,2)")
        .alias("list_value"),
    )
    return out.withColumn("discount", (F.col("list_value") - F.col("sales_value")).cast("decimal(20,2)"))


def _product_key(product_id: str, sku: str):
    """Both parts of a product's key as one value, NULL when either is missing."""
    both = F.struct(F.col(product_id).alias("product_id"), F.col(sku).alias("sku"))
    return F.when(F.col(product_id).isNotNull() & F.col(sku).isNotNull(), both)


def top_customers_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the 20 customers with the highest sales value.

    Totals are a partial aggregation; the per-year ranking keeps at most 20 rows
    per year on every task before the final exchange.
    """
    fact = sales.fact_measures(spark, folder).where(
        F.col("customer_id").isNotNull() & F.col("sales_timestamp").isNotNull() & F.col("sales_value").isNotNull()
    )
    totals = fact.groupBy(F.year("sales_timestamp").alias("year"), "customer_id").agg(
        F.sum("sales_value").alias("sales_value")
    )
    w = Window.partitionBy("year").orderBy(F.col("sales_value").desc(), F.col("customer_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 20)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "customer_id", "sales_value")


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: lines, distinct products, value, first sale time and distinct customers."""
    fact = sales.fact_measures(spark, folder)
    return fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        F.sum("sales_value").alias("order_value"),
        F.min("sales_timestamp").alias("first_sale"),
        F.count_distinct("customer_id").alias("customers"),
    )


def late_rows_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and batch: rows, rows that took effect before the batch's month, and the largest lag in days."""
    parts = []
    for name in ("customer_load", "product_load", "sales_load"):
        feed = tables.read_table(spark, folder, name).select("batch_id", "created_time")
        month_start = F.add_months(F.lit(FIRST_BATCH_MONTH), F.col("batch_id") - 1).cast("timestamp_ntz")
        late = F.col("created_time") < month_start
        lag_micros = F.timestamp_diff("MICROSECOND", F.col("created_time"), month_start)
        lag_days = F.floor(lag_micros / F.lit(86_400_000_000))
        counted = feed.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
            F.max(F.when(late, lag_days)).cast("int").alias("max_lag_days"),
        )
        parts.append(counted.select(F.lit(name).alias("table_name"), "batch_id", "rows", "late_rows", "max_lag_days"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Approximate dashboards --------------------------------------------------------


def _line_value():
    return (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("double")


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buying customers per month (HyperLogLog++, 1% relative error)."""
    feed = tables.sales_load(spark, folder).where(F.col("sales_timestamp").isNotNull())
    return feed.groupBy(F.date_format("sales_timestamp", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("approx_customers")
    )


def approx_sales_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line value per month (rank error 1e-4)."""
    feed = tables.sales_load(spark, folder).where(
        F.col("sales_timestamp").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    )
    q = feed.groupBy(F.date_format("sales_timestamp", "yyyy-MM").alias("month")).agg(
        F.percentile_approx(_line_value(), [0.5, 0.9, 0.99], 10000).alias("_q")
    )
    return q.select("month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_heavy_customers(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all sales lines, with their line counts.

    Counts are merged map-side, so the shuffle carries one row per customer and
    map task whatever the skew; the counts are exact, well inside the tolerance.
    """
    feed = tables.sales_load(spark, folder).select("customer_id")
    total = feed.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    counts = feed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_c"))
    heavy = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), on="_one")
    return heavy.where(F.col("_c") >= F.lit(share) * F.col("_n")).select(
        "customer_id", F.col("_c").cast("double").alias("approx_lines")
    )
