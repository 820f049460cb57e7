"""The data-quality rule catalog: rules stored as rows, validated before use.

A predicate rule holds a SQL boolean expression over a feed's columns that is
true when a row violates the rule.  Duplicate and uniqueness rules carry no
expression; their column lists come from the feed specification.

The catalog is configuration, not data: it holds a handful of authored rules,
so it is collected to the driver and turned into one Column expression per rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import PySparkException

from dimloom.specs import FEEDS, FeedSpec

TABLE_NAMES = ("customer_load", "product_load", "sales_load")
KINDS = ("predicate", "duplicate", "unique")
SEVERITIES = ("warn", "error")

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("audit_rule_id", T.StringType()),
        T.StructField("audit_rule_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("sql_constraint", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    audit_rule_id: str
    audit_rule_name: str | None
    description: str | None
    sql_constraint: str | None
    table_name: str
    kind: str
    severity: str
    enabled: bool


class InvalidRuleError(ValueError):
    """An enabled rule that an audit would use does not pass validation."""


def feed_columns(spec: FeedSpec) -> T.StructType:
    """The columns a rule of the feed may refer to: its source columns and batch metadata."""
    fields = list(spec.schema.fields)
    if spec.seq:
        fields.append(T.StructField(spec.seq, T.LongType()))
    fields.append(T.StructField("batch_id", T.IntegerType()))
    return T.StructType(fields)


_VERDICTS: dict[tuple[str, str], bool] = {}


def predicate_is_valid(spark: SparkSession, table_name: str, predicate: str | None) -> bool:
    """True when ``predicate`` is a row-level SQL boolean over the table's columns.

    Spark's analyzer decides: the expression is planned as a filter over an empty
    frame of the feed's schema, which rejects unknown columns, non-boolean results,
    aggregates and window functions without running a job.  The verdict depends
    only on the text and the declared schema, so it is remembered.
    """
    spec = FEEDS.get(table_name)
    if spec is None or predicate is None:
        return False
    key = (table_name, predicate)
    if key not in _VERDICTS:
        empty = spark.createDataFrame([], feed_columns(spec))
        try:
            empty.filter(F.expr(predicate)).schema
            _VERDICTS[key] = True
        except (PySparkException, ValueError):
            _VERDICTS[key] = False
    return _VERDICTS[key]


def validate_catalog(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """One row per catalog row with ``valid`` telling whether an audit may use it."""
    id_counts = rules.groupBy("audit_rule_id").agg(F.count(F.lit(1)).alias("_n"))
    checked = rules.join(id_counts, on="audit_rule_id", how="left")
    predicates = {
        (r["table_name"], r["sql_constraint"])
        for r in rules.where(F.col("kind") == "predicate").select("table_name", "sql_constraint").distinct().collect()
    }
    verdicts = [(t, p, predicate_is_valid(spark, t, p)) for t, p in predicates]
    verdict_df = spark.createDataFrame(
        verdicts,
        "v_table string, v_predicate string, v_ok boolean",
    )
    checked = checked.join(
        F.broadcast(verdict_df),
        (checked["table_name"].eqNullSafe(verdict_df["v_table"]))
        & (checked["sql_constraint"].eqNullSafe(verdict_df["v_predicate"])),
        "left",
    )
    valid = (
        F.col("audit_rule_id").isNotNull()
        & (F.col("_n") == 1)
        & F.col("table_name").isin(*TABLE_NAMES)
        & F.col("kind").isin(*KINDS)
        & F.col("severity").isin(*SEVERITIES)
        & F.when(F.col("kind") == "predicate", F.coalesce(F.col("v_ok"), F.lit(False))).otherwise(
            F.col("sql_constraint").isNull()
        )
    )
    return checked.select(
        "audit_rule_id",
        "table_name",
        "kind",
        "severity",
        "enabled",
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def feed_rules_frame(rules: DataFrame, table: str) -> DataFrame:
    """The enabled rules of one feed, given its name with any schema prefix and case."""
    remainder = table.rsplit(".", 1)[-1]
    return rules.where(
        F.coalesce(F.col("enabled"), F.lit(False)) & (F.lower(F.col("table_name")) == F.lit(remainder.lower()))
    ).select("audit_rule_id", "audit_rule_name", "description", "sql_constraint", "kind", "severity")


def _to_rule(r) -> Rule:
    return Rule(
        r["audit_rule_id"],
        r["audit_rule_name"],
        r["description"],
        r["sql_constraint"],
        r["table_name"],
        r["kind"],
        r["severity"],
        bool(r["enabled"]),
    )


def _rule_is_valid(spark: SparkSession, rule: Rule, id_count: int) -> bool:
    if rule.audit_rule_id is None or id_count != 1:
        return False
    if rule.table_name not in TABLE_NAMES or rule.kind not in KINDS or rule.severity not in SEVERITIES:
        return False
    if rule.kind == "predicate":
        return predicate_is_valid(spark, rule.table_name, rule.sql_constraint)
    return rule.sql_constraint is None


def load_rules(spark: SparkSession, rules: DataFrame, table: str, kind: str | None = None) -> list[Rule]:
    """The enabled rules of one feed, in id order; an enabled invalid rule stops the audit.

    ``table`` may carry a schema prefix and any case.  The catalog is read with
    one small collect, and each predicate is checked by Spark's analyzer.
    """
    remainder = table.rsplit(".", 1)[-1].lower()
    catalog = [_to_rule(r) for r in rules.select(*[f.name for f in CATALOG_SCHEMA.fields]).collect()]
    counts: dict[str | None, int] = {}
    for r in catalog:
        counts[r.audit_rule_id] = counts.get(r.audit_rule_id, 0) + 1
    chosen = [
        r
        for r in catalog
        if r.enabled and (r.table_name or "").lower() == remainder and (kind is None or r.kind == kind)
    ]
    bad = [r.audit_rule_id for r in chosen if not _rule_is_valid(spark, r, counts[r.audit_rule_id])]
    if bad:
        raise InvalidRuleError(f"enabled rules failed validation: {sorted(map(str, bad))}")
    return sorted(chosen, key=lambda r: r.audit_rule_id)


def rule_by_id(spark: SparkSession, rules: DataFrame, rule_id: str) -> Rule:
    """One rule by id; an unknown id is an error rather than a silent no-op."""
    rows = rules.where(F.col("audit_rule_id") == rule_id).collect()
    if len(rows) != 1:
        raise InvalidRuleError(f"rule {rule_id!r} is missing from the catalog or not unique")
    return _to_rule(rows[0])


def store_catalog(rules: DataFrame, path: str) -> None:
    """Stores the catalog where every audit job reads it from."""
    rules.select(*[f.name for f in CATALOG_SCHEMA.fields]).write.mode("overwrite").parquet(path)
