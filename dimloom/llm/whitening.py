"""Whitened embeddings: vectors on their leading principal components, each with variance one.

Vectors are rounded to whole steps of 1/256, so sums and deviations are exact integers and
come out alike whatever the order of rows.  Every different vector counts once for the
covariance, which many copies of one vector would otherwise dominate.  Tasks sum the
products of centred vectors; only that matrix, whose size is the number of dimensions,
reaches the driver, where its eigenvectors are found.  They are sent back to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.eigen import leading_components
from dimloom.llm.frames import settled

STEPS = 256
COMPONENTS = 4

RESULT = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole_steps(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, x): each vector in whole steps, without vectors that lack a finite entry.

    A vector shorter than the longest one lacks entries.
    """
    entry = F.col("_v")
    rows = vectors.select("vec_id", F.transform(column, lambda c: c.cast("double")).alias("_v"))
    size = rows.agg(F.max(F.size(entry))).first()[0] or 0
    broken = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = rows.where(entry.isNotNull() & (F.size(entry) == size) & ~broken)
    return whole.select("vec_id", F.transform(entry, lambda c: F.floor(c * STEPS)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _summed_products(rows: DataFrame, vectors) -> np.ndarray:
    """The sum of v v' over all rows, where ``vectors`` turns an array of ``x`` into centred rows v."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                v = vectors(_matrix(batch.column("x")))
                total = v.T @ v if total is None else total + v.T @ v
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total))), "products": pa.array(list(total))})

    def summed(parts: pa.Table) -> pa.Table:
        total = _matrix(parts["products"].combine_chunks()).sum(axis=0)
        return pa.table({"i": parts["i"][:1], "products": pa.array([total])})

    schema = "i bigint, products array<double>"
    lines = rows.select("x").mapInArrow(products, schema).groupBy("i").applyInArrow(summed, schema).collect()
    total = np.array([line["products"] for line in sorted(lines)])
    return (total + total.T) / 2


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each whole vector and component: its coordinate, and how far it lies from the mean.

    ``n`` is the number of different vectors, ``deviation`` the exact sum of (n x - sum)^2
    over the dimensions, ``whitened`` the centred vector's coordinate on the component over
    the component's standard deviation, ``explained`` the component's share of the
    variance.  ``identity_error`` tells how far the covariance of the coordinates is from
    the identity.  Components without variance are left out: a table whose vectors are all
    alike, and an empty one, give no rows.  Repeated rows stay; further columns are not read.
    """
    spark = vectors.sparkSession
    rows = settled(whole_steps(vectors))
    distinct = settled(rows.select("x").distinct())
    size = (distinct.select(F.size("x")).first() or [0])[0]
    sums = distinct.select(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(size)]).first() if size else [0]
    n, totals = sums[0], np.array(sums[1:], dtype=np.int64)
    if n < 2:
        return spark.createDataFrame([], RESULT)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - totals) / n

    covariance = _summed_products(distinct, centred) / n
    values, axes = leading_components(covariance, components)
    some = values > np.trace(covariance) * size * np.finfo(float).eps
    values, axes = values[some], axes[:, some]
    if not len(values):
        return spark.createDataFrame([], RESULT)
    scaled = axes / np.sqrt(values)
    spread = _summed_products(distinct, lambda x: centred(x) @ scaled) / n
    identity_error = float(np.abs(spread - np.eye(len(values))).max())

    def measure(x: pa.Array) -> pa.Array:
        v = _matrix(x)
        parts = [pa.array((v * v).sum(axis=1)), pa.array(v @ totals), pa.array(list(centred(v) @ scaled), pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(parts, names=["squares", "cross", "whitened"])

    measured = F.arrow_udf(measure, "struct<squares:bigint,cross:bigint,whitened:array<double>>")("x")
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)])
    # n^2 x'x - 2 n x's + s's, which a 64-bit number may not hold.
    count, squares, cross = (c.cast("decimal(20,0)") for c in (F.lit(n), F.col("_m.squares"), F.col("_m.cross")))
    constant = F.lit(str(sum(int(t) ** 2 for t in totals))).cast("decimal(38,0)")
    deviation = count * (count * squares - 2 * cross) + constant
    return (
        rows.select("vec_id", measured.alias("_m"))
        .select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("_m.whitened").alias("_at", "whitened"))
        .select(
            "vec_id",
            (F.col("_at") + 1).alias("component"),
            F.lit(n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("_at")].alias("explained"),
            F.lit(identity_error).alias("identity_error"),
        )
    )
