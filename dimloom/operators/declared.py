"""Constraints declared as rows of a catalog, counted for a whole table at a time.

A catalog row names a table, a constraint type and a column:

* ``not_null``: the column has a value in every row;
* ``check``: a value satisfies ``detail``, the rest of a SQL comparison such as ``IN (0, 1)``;
* ``primary_key``: no two rows agree in the columns listed, NULL being a value like any other;
* ``unique``: a value belongs to one ``detail`` only, such as an email to one customer.

``severity`` is ``block`` where a violation stops a publish, otherwise ``report``.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.operators.constraints import ConstraintViolation
from dimloom.operators.uniqueness import conflicts, value_key_pairs


@dataclass(frozen=True)
class Constraint:
    table_name: str
    constraint_type: str
    column_name: str
    detail: str = ""
    severity: str = "report"


def read_constraints(path: str) -> list[Constraint]:
    with open(path, encoding="utf-8", newline="") as file:
        return [Constraint(**row) for row in csv.DictReader(file)]


def violation_counts(table: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """One row for each constraint with its number of violations.

    All row constraints are counted in one pass; each key is one partially aggregated
    grouping.  A ``primary_key`` counts the rows beyond the first of each key, ``unique``
    the values that several owners hold.
    """
    by_row, parts = {}, []
    for i, c in enumerate(constraints):
        if c.constraint_type == "not_null":
            by_row[i] = F.col(c.column_name).isNull()
        elif c.constraint_type == "check":
            by_row[i] = F.expr(f"{c.column_name} IS NOT NULL AND NOT ({c.column_name} {c.detail})")
        elif c.constraint_type == "primary_key":
            rows = table.groupBy(*[k.strip() for k in c.column_name.split(",")]).count()
            parts.append(rows.agg(F.lit(i).alias("i"), F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("violations")))
        elif c.constraint_type == "unique":
            shared = conflicts(value_key_pairs(table, c.column_name, [c.detail], []), c.column_name, [])
            parts.append(shared.agg(F.lit(i).alias("i"), F.count(F.lit(1)).alias("violations")))
        else:
            raise ValueError(f"unknown constraint type {c.constraint_type!r}")
    if by_row:
        counts = table.agg(*[F.count_if(v).alias(f"_{i}") for i, v in by_row.items()])
        parts.append(counts.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"_{i}").alias("violations")) for i in by_row]))))
    names = F.array(*[F.struct(*[F.lit(getattr(c, n)).alias(n) for n in ("table_name", "constraint_type", "column_name", "severity")]) for c in constraints])
    found = reduce(DataFrame.unionByName, parts).select(names[F.col("i")].alias("_c"), F.col("violations").cast("bigint").alias("violations"))
    return found.select("_c.*", "violations")


def require_declared(table: DataFrame, constraints: Sequence[Constraint]) -> None:
    """Raises when a blocking constraint has violations."""
    blocking = [c for c in constraints if c.severity == "block"]
    bad = violation_counts(table, blocking).where(F.col("violations") > 0).collect() if blocking else []
    if bad:
        raise ConstraintViolation("; ".join(f"{r.table_name}.{r.column_name} {r.constraint_type}: {r.violations}" for r in bad))
