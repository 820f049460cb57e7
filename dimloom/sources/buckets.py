"""Keyed tables stored in hash buckets, so that a publish rewrites only what changed.

A publish writes the buckets it touches into a new version folder.  One manifest row then
names the folder that holds each bucket, old ones included.  Readers follow the newest
manifest row, so they see a publish wholly or not at all, and a publish stopped before its
manifest row leaves no trace.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimloom.sources.store import exists

BUCKETS = 64
MANIFEST = "version int, buckets int, folders map<int,int>, columns string"


def matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """A semi or anti join on all columns of ``keys``; NULL equals NULL."""
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys.columns])
    return rows.join(keys.select(*[F.col(c).alias(f"_key_{c}") for c in keys.columns]), same, how)


class BucketTable:
    """A table whose rows of one key share a bucket.

    ``buckets`` counts for the first publish; choose it so that one bucket is a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int | None = None):
        self.spark, self.root, self.keys, self.buckets = spark, root, list(keys), buckets or BUCKETS

    def _manifest(self):
        path = os.path.join(self.root, "_manifest")
        return self.spark.read.parquet(path).orderBy(F.desc("version")).first() if exists(self.spark, path) else None

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(count)).cast("int")

    def published(self) -> bool:
        return self._manifest() is not None

    def folders(self) -> dict[int, int]:
        """The version folder that holds each bucket with rows."""
        newest = self._manifest()
        return dict(newest["folders"]) if newest else {}

    def _count(self) -> int:
        newest = self._manifest()
        return newest["buckets"] if newest else self.buckets

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets in which rows of these keys stand or would stand."""
        return sorted(r[0] for r in keys.select(self._bucket(self._count())).distinct().collect())

    def read(self, only: Sequence[int] | None = None) -> DataFrame | None:
        """The newest published rows, of some buckets if given; None before the first publish."""
        newest = self._manifest()
        if newest is None:
            return None
        data = os.path.join(self.root, "data")
        chosen = {b: v for b, v in newest["folders"].items() if only is None or b in only}
        schema = StructType.fromJson(json.loads(newest["columns"]))
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[os.path.join(data, f"version={v}", f"bucket={b}") for b, v in chosen.items()])

    def publish(self, rows: DataFrame, only: Sequence[int] | None = None, check: Callable[[DataFrame], None] | None = None) -> int:
        """Makes ``rows`` the whole content of the buckets ``only`` (of the table when None) and returns the version.

        ``check`` may raise to refuse the rows before readers see them: they are written to a
        folder of their own, which no manifest row names yet.
        """
        newest, count = self._manifest(), self._count()
        version = newest["version"] + 1 if newest else 1
        folder = os.path.join(self.root, "data", f"version={version}")
        placed = rows.withColumn("bucket", self._bucket(count))
        placed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
        written = self.spark.read.schema(placed.schema).parquet(folder)
        filled = {r[0] for r in written.select("bucket").distinct().collect()}
        if only is not None and not filled <= set(only):
            raise ValueError(f"rows outside the buckets being published: {sorted(filled - set(only))}")
        if check:
            check(written.drop("bucket"))
        folders = {b: v for b, v in self.folders().items() if only is not None and b not in only}
        folders |= {b: version for b in filled}
        entry = self.spark.createDataFrame([(version, count, folders, rows.schema.json())], MANIFEST)
        entry.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "_manifest"))
        return version


def refresh(table: BucketTable, keys: DataFrame | None, rebuild: Callable[[DataFrame | None], DataFrame], check: Callable[[DataFrame], None] | None = None) -> None:
    """Rebuilds the rows of some keys and publishes their buckets alone.

    ``rebuild`` gives the rows of the keys it gets, all rows for None.  The first publish builds all.
    """
    if keys is None or not table.published():
        table.publish(rebuild(None), check=check)
        return
    buckets = table.buckets_of(keys)
    if buckets:
        rows = rebuild(keys)
        kept = matching(table.read(buckets), keys, "left_anti")
        table.publish(kept.unionByName(rows.select(*kept.columns)), buckets, check)
