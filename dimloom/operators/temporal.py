"""Time-validity lookups against a type 2 dimension's half-open [start, end) versions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.config import ntz


def as_of(versions: DataFrame, moment: dt.datetime, start: str = "effective_start_date", end: str = "effective_end_date") -> DataFrame:
    """The versions valid at ``moment``: start at or before it, end NULL or after it."""
    m = ntz(moment)
    return versions.where((F.col(start) <= m) & (F.col(end).isNull() | (F.col(end) > m)))


SALTS = 8


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    fact_time: str,
    version_key: str,
    take: Sequence[str],
    start: str = "effective_start_date",
    end: str = "effective_end_date",
    prefix: str = "_v_",
) -> DataFrame:
    """Attaches to each fact the version of its key valid at the fact's time.

    An equi-join on the key with the validity interval as a join condition, kept
    as a left join so facts are never dropped; since versions of a key never
    overlap, a fact matches at most one version and is never repeated.  Facts of
    one key are spread over SALTS parts by their time, and the much fewer versions are
    repeated for each part, so a key with a large share of the facts is no single task.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    v = versions.select(
        salts.alias(f"{prefix}salt"),
        F.col(version_key).alias(f"{prefix}key"),
        F.col(start).alias(f"{prefix}start"),
        F.col(end).alias(f"{prefix}end"),
        *[F.col(c).alias(f"{prefix}{c}") for c in take],
    )
    t = F.col(fact_time)
    cond = (
        (facts[fact_key] == v[f"{prefix}key"])
        & (F.pmod(F.xxhash64(facts[fact_time]), F.lit(SALTS)).cast("int") == v[f"{prefix}salt"])
        & (v[f"{prefix}start"] <= t)
        & (v[f"{prefix}end"].isNull() | (v[f"{prefix}end"] > t))
    )
    return facts.join(v, cond, "left").drop(f"{prefix}salt")


def as_known(changes: DataFrame, key: str, time: str, seq: str, known: str, take: Sequence[str]) -> DataFrame:
    """What was known of each key at every moment: ``take`` with half-open [start, end) versions.

    A change that took effect at ``time`` and arrived at ``known`` counts from the later of the
    two.  From then on the known value is that of the latest change by (time, seq), so a late
    change that a newer one had already replaced alters nothing.  A lookup at a moment in a
    past month therefore sees neither later changes nor later arrivals, and one table of
    versions answers for all past states.

    Keys are split by month, and each month begins with the best change of the months before
    it, so a key with very many changes is several tasks.
    """
    best = F.struct(F.col(time), F.col(seq), *[F.col(c) for c in take])
    rows = changes.select(F.col(key), F.greatest(time, known).alias("start"), best.alias("_best"))
    rows = rows.groupBy(key, "start").agg(F.max("_best").alias("_best")).withColumn("_month", F.trunc("start", "month"))
    months = Window.partitionBy(key).orderBy("_month")
    edges = rows.groupBy(key, "_month").agg(F.max("_best").alias("_top"), F.min("start").alias("_first"))
    edges = edges.select(
        F.col(key).alias("_key"),
        F.col("_month").alias("_at"),
        F.max("_top").over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.lead("_first").over(months).alias("_later"),
    )
    within = Window.partitionBy(key, "_month").orderBy("start")
    joined = rows.join(edges, (F.col(key) == F.col("_key")) & (F.col("_month") == F.col("_at")))
    value = F.greatest(F.max("_best").over(within), F.col("_earlier"))
    return joined.select(
        key, "start", F.coalesce(F.lead("start").over(within), F.col("_later")).alias("end"), value.alias("_value")
    ).select(key, "start", "end", *[F.col(f"_value.{c}").alias(c) for c in take])
