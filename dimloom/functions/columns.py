"""Column expressions derived from a feed's own values: address parts, digests, keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADDRESS_PARTS = ("city", "state", "country", "zipcode")


def as_text(c: Column, dtype: T.DataType) -> Column:
    """The plain text form of a value: integers in decimal, dates as yyyy-MM-dd."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def address_parts(df: DataFrame, col: str = "address", sep: str = "|", names: Sequence[str] = ADDRESS_PARTS) -> DataFrame:
    """Adds fields 2.. of a packed address as columns.

    A missing field is '' and a NULL address gives NULL parts; only the single
    separator character splits, and nothing is trimmed.
    """
    cols = [F.split_part(F.col(col), F.lit(sep), F.lit(i + 2)).alias(n) for i, n in enumerate(names)]
    return df.select("*", *cols)


def fingerprint(df: DataFrame, cols: Sequence[str]) -> Column:
    """A NULL-safe digest of values in order.

    The values become a JSON array of their text forms, so NULL stays distinct
    from '' and field boundaries count; equal digests mean equal values.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [as_text(F.col(c), types[c]) for c in cols]
    return F.md5(F.to_json(F.array(*parts)))


def uuid_text(hex32: Column) -> Column:
    """Shows a 32-digit hexadecimal digest in the 8-4-4-4-12 form of a UUID."""
    return F.regexp_replace(hex32, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def concat_digest(df: DataFrame, cols: Sequence[str]) -> Column:
    """MD5 of the values' text forms run together, as a UUID; NULL when any is NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return uuid_text(F.md5(F.concat(*[as_text(F.col(c), types[c]) for c in cols])))


def sales_hash_key(product_id: str = "product_id", product_sku: str = "product_sku") -> Column:
    """The sales audit key: MD5 of product id and SKU run together, in UUID form."""
    return uuid_text(F.md5(F.concat(F.col(product_id), F.col(product_sku))))


def product_record_id() -> Column:
    """Product id and SKU joined by ', ', skipping NULL parts."""
    return F.concat_ws(", ", F.col("product_id"), F.col("sku"))


def register_sql_functions(spark) -> None:
    """Registers ``md5_uuid(text)`` for SQL, rule predicates included.

    It is a SQL-bodied function, so Spark inlines it into the plan like any
    built-in expression; no Python runs per row.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION md5_uuid(s STRING) RETURNS STRING "
        "RETURN regexp_replace(md5(s), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '$1-$2-$3-$4-$5')"
    )
