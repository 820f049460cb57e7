"""Declared schemas of the feeds and of the mart, as configuration for the operators.

The operators take column names as arguments; the retail feeds below are one
configuration of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(9, 2)
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class FeedSpec:
    """A landing feed: its declared source columns, their length limits and keys."""

    table_name: str
    feed: str
    columns: tuple[tuple[str, T.DataType], ...]
    max_lengths: dict[str, int] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    seq: str | None = "src_seq"

    @property
    def source_columns(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])


CUSTOMER = FeedSpec(
    table_name="customer_load",
    feed="customer",
    columns=(
        ("customer_id", T.StringType()),
        ("account_status", T.IntegerType()),
        ("customer_type", T.StringType()),
        ("name", T.StringType()),
        ("gender", T.StringType()),
        ("email", T.StringType()),
        ("dob", T.DateType()),
        ("phone_number", T.StringType()),
        ("address", T.StringType()),
        ("customer_class", T.IntegerType()),
        ("customer_band", T.StringType()),
        ("credit_score", T.IntegerType()),
        ("income_level", T.IntegerType()),
        ("customer_occupation_category", T.StringType()),
        ("created_time", TS),
    ),
    # Declared column widths of the customer landing table, in characters.
    max_lengths={
        "customer_id": 100,
        "customer_type": 1,
        "name": 100,
        "gender": 1,
        "phone_number": 20,
        "customer_band": 1,
        "customer_occupation_category": 20,
    },
    key=("customer_id",),
)

PRODUCT = FeedSpec(
    table_name="product_load",
    feed="product",
    columns=(
        ("product_id", T.StringType()),
        ("sku", T.StringType()),
        ("name", T.StringType()),
        ("product_description", T.StringType()),
        ("package_type", T.StringType()),
        ("product_category", T.StringType()),
        ("product_size", T.StringType()),
        ("product_unit_size_desc", T.StringType()),
        ("package_weight", T.IntegerType()),
        ("package_weight_unit", T.StringType()),
        ("package_color_code", T.IntegerType()),
        ("brand_name", T.StringType()),
        ("price", MONEY),
        ("last_price", MONEY),
        ("status", T.IntegerType()),
        ("created_time", TS),
    ),
    # Declared column widths of the product landing table, in characters.
    max_lengths={
        "product_id": 20,
        "sku": 50,
        "name": 20,
        "package_type": 20,
        "product_category": 20,
        "product_size": 20,
        "product_unit_size_desc": 30,
        "package_weight_unit": 5,
        "brand_name": 50,
    },
    key=("product_id", "sku"),
)

SALES = FeedSpec(
    table_name="sales_load",
    feed="sales",
    columns=(
        ("sales_date_key", T.IntegerType()),
        ("customer_id", T.StringType()),
        ("product_id", T.StringType()),
        ("product_sku", T.StringType()),
        ("order_id", T.StringType()),
        ("unit_price", MONEY),
        ("unit_cost", MONEY),
        ("quantity", T.IntegerType()),
        ("sales_timestamp", TS),
        ("created_time", TS),
    ),
    # Declared column widths of the sales landing table, in characters.
    max_lengths={"customer_id": 100, "product_id": 20, "product_sku": 50, "order_id": 30},
    key=("hash_key",),
    seq=None,
)

FEEDS = {spec.table_name: spec for spec in (CUSTOMER, PRODUCT, SALES)}
FEEDS_BY_NAME = {spec.feed: spec for spec in (CUSTOMER, PRODUCT, SALES)}

# The twelve values the customer history tracks, in fingerprint order.
CUSTOMER_TRACKED = [
    "customer_id",
    "account_status",
    "customer_type",
    "name",
    "gender",
    "email",
    "dob",
    "phone_number",
    "city",
    "state",
    "country",
    "zipcode",
]

# Columns of the stored type 2 customer dimension, in table order.
DIM_CUSTOMER_COLUMNS = CUSTOMER_TRACKED + [
    "created_time",
    "update_time",
    "effective_start_date",
    "effective_end_date",
    "is_active",
    "hash_key",
    "src_seq",
]

# Scoring attributes of the type 1 customer profile.
PROFILE_COLUMNS = [
    "customer_id",
    "account_status",
    "customer_class",
    "customer_band",
    "credit_score",
    "income_level",
    "customer_occupation_category",
]

SALES_FACT_COLUMNS = [
    "sales_line_number",
    "sales_date_key",
    "customer_id",
    "product_id",
    "product_sku",
    "order_id",
    "unit_price",
    "unit_cost",
    "quantity",
    "sales_value",
    "sales_cost",
    "margin",
    "sales_timestamp",
    "created_time",
    "update_time",
    "batch_id",
]
