"""Type 2 slowly changing dimension: versions of a key over time.

One timeline engine serves both the incremental merge of a batch into a stored
dimension and the full rebuild of history from a retained change log:

1. Batch rows with a NULL key or time are rejected.
2. Rows of keys without batch rows keep all their values.  For the other keys, stored
   versions (at their start) and batch rows (at their change time) form one
   timeline ordered by time, stored first, then sequence.  A stored version that
   ends before the next stored one starts leaves a gap marker at its end.
3. At one time only the highest sequence stays, except that a stored version
   beats batch rows carrying its own tracked values (a replay changes nothing).
4. An entry repeating the tracked values of the entry before it, with no gap in
   between, is dropped.
5. Each entry ends where the next entry or gap begins; the last one is current.

Rows carry an ``action`` label telling where they came from: ``history``,
``expired``, ``untouched``, ``unchanged``, ``new_version`` or ``new_key``.

Stored and batch rows are exchanged once, on the key.  Windows that share this exchange
find out which keys the batch touches and which the dimension knows, place the gap markers
and build the timeline.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.config import ntz
from dimloom.functions.columns import fingerprint
from dimloom.operators.sequence import hot_split, month_bucket, neighbours
from dimloom.specs import CUSTOMER_TRACKED, DIM_CUSTOMER_COLUMNS

GAP, STORED, BATCH = 0, 1, 2

ACTIONS = ("history", "expired", "untouched", "unchanged", "new_version", "new_key")


@dataclass(frozen=True)
class Scd2Spec:
    """Names of the key, the tracked values, the change time and the sequence."""

    key: str = "customer_id"
    tracked: tuple[str, ...] = tuple(CUSTOMER_TRACKED)
    time: str = "created_time"
    seq: str = "src_seq"
    columns: tuple[str, ...] = tuple(DIM_CUSTOMER_COLUMNS)


CUSTOMER_SCD2 = Scd2Spec()


def _valid_changes(changes: DataFrame, spec: Scd2Spec) -> DataFrame:
    return changes.where(F.col(spec.key).isNotNull() & F.col(spec.time).isNotNull())


STORED_VALUES = (
    "struct<created_time:timestamp_ntz,update_time:timestamp_ntz,hash_key:string,src_seq:bigint,is_active:int,effective_end_date:timestamp_ntz>"
)


def _entries(rows: DataFrame, spec: Scd2Spec, kind: int, time: str, seq: str, stored: Column) -> DataFrame:
    return rows.select(
        spec.key,
        *[c for c in spec.tracked if c != spec.key],
        F.col(time).alias("_t"),
        F.lit(kind).alias("_kind"),
        F.col(seq).alias("_s"),
        fingerprint(rows, spec.tracked).alias("_fp"),
        stored.cast(STORED_VALUES).alias("_stored"),
        F.lit(True).alias("_touched"),
    )


def _batch_entries(changes: DataFrame, spec: Scd2Spec) -> DataFrame:
    return _entries(changes, spec, BATCH, spec.time, spec.seq, F.lit(None))


def _stored_entries(stored: DataFrame, spec: Scd2Spec) -> DataFrame:
    values = F.struct("created_time", "update_time", "hash_key", "src_seq", "is_active", "effective_end_date")
    return _entries(stored, spec, STORED, "effective_start_date", "src_seq", values)


def _placed(entries: DataFrame, key: str, hot: Sequence[tuple]) -> tuple[DataFrame, str | None]:
    """The entries exchanged on the key, hot keys also by month, and the column that splits them."""
    if not hot:
        return entries.repartition(F.col(key)), None
    entries = entries.withColumn("_split", hot_split([key], hot, month_bucket(F.col("_t"))))
    return entries.repartition(F.col(key), F.col("_split")), "_split"


def _with_flags(entries: DataFrame, key: str, split: str | None) -> DataFrame:
    """Sets ``_touched`` (the batch has rows of the key) and ``_known`` (the dimension has)."""
    whole = Window.partitionBy(key, *([split] if split else []))
    flags = {"_touched": BATCH, "_known": STORED}
    found = {name: F.max(F.col("_kind") == kind).over(whole) for name, kind in flags.items()}
    if split:
        # No task sees a hot key whole; there are at most a few of them.
        hot = entries.where(F.col(split).isNotNull()).groupBy(key).agg(F.collect_set("_kind").alias("kinds")).collect()
        for name, kind in flags.items():
            found[name] = F.when(F.col(split).isNull(), found[name]).otherwise(F.col(key).isin([r[key] for r in hot if kind in r["kinds"]]))
    return entries.withColumns(found)


def _with_gaps(entries: DataFrame, key: str, split: str | None) -> DataFrame:
    """Adds a marker at the end of each stored version that ends before the next stored one starts."""
    linked = neighbours(entries, [key, "_kind"], ["_t", "_s"], nxt=["_t"], split=split)
    end = F.col("_stored.effective_end_date")
    gap = F.col("_touched") & end.isNotNull() & (F.col("_next").isNull() | (end < F.col("_next._t")))
    both = F.when(gap, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    rows = linked.withColumn("_marker", F.explode(both))
    marker = F.col("_marker")
    return rows.withColumns(
        {
            "_t": F.when(marker, end).otherwise(F.col("_t")),
            "_kind": F.when(marker, GAP).otherwise(F.col("_kind")),
            "_s": F.when(~marker, F.col("_s")),
            "_fp": F.when(~marker, F.col("_fp")),
        }
    ).drop("_marker", "_next")


def _timeline(entries: DataFrame, key: str, split: str | None) -> DataFrame:
    """Resolves ties, collapses repeats and sets each entry's end; gap markers are dropped.

    Entries of untouched keys stay as they are.
    """
    touched, gap = F.col("_touched"), F.col("_kind") == GAP
    at_time = Window.partitionBy(key, *([split] if split else []), "_t", gap)
    ranked = entries.withColumn("_newest_fp", F.max_by("_fp", "_s").over(at_time)).withColumn(
        "_rank",
        F.row_number().over(
            at_time.orderBy(
                F.when(F.col("_fp") == F.col("_newest_fp"), 0).otherwise(1),
                F.col("_kind").asc(),
                F.col("_s").desc(),
            )
        ),
    )
    items = ranked.where(gap | ~touched | (F.col("_rank") == 1)).drop("_newest_fp", "_rank")
    order = ["_t", "_kind", "_s"]
    with_prev = neighbours(items, [key], order, prev=["_fp", "_kind"], split=split)
    repeat = touched & ~gap & F.col("_prev").isNotNull() & (F.col("_prev._kind") != GAP) & (F.col("_prev._fp") == F.col("_fp"))
    kept = with_prev.where(~repeat).drop("_prev")
    with_next = neighbours(kept, [key], order, nxt=["_t"], split=split)
    end = F.when(touched, F.col("_next._t")).otherwise(F.col("_stored.effective_end_date"))
    return with_next.where(~gap).withColumn("_end", end)


def _versions(timeline: DataFrame, spec: Scd2Spec, load_time: dt.datetime, with_action: bool) -> DataFrame:
    end = F.col("_end")
    stored = F.col("_kind") == STORED
    is_active = F.when(~F.col("_touched"), F.col("_stored.is_active")).when(end.isNull(), 1).otherwise(0)
    cols = {
        "created_time": F.when(stored, F.col("_stored.created_time")).otherwise(F.col("_t")),
        "update_time": F.when(stored, F.col("_stored.update_time")).otherwise(ntz(load_time)),
        "effective_start_date": F.col("_t"),
        "effective_end_date": end,
        "is_active": is_active,
        "hash_key": F.when(stored, F.col("_stored.hash_key")).otherwise(F.col("_fp")),
        "src_seq": F.when(stored, F.col("_stored.src_seq")).otherwise(F.col("_s")),
    }
    out = [F.col(c) if c in spec.tracked else cols[c].alias(c) for c in spec.columns]
    if with_action:
        action = (
            F.when(~F.col("_touched") & (F.col("_stored.is_active") == 1), "untouched")
            .when(~F.col("_touched") | (stored & (F.col("_stored.is_active") == 0)), "history")
            .when(stored & end.isNotNull(), "expired")
            .when(stored, "unchanged")
            .when(F.col("_known"), "new_version")
            .otherwise("new_key")
        )
        out.append(action.alias("action"))
    return timeline.select(*out)


def rebuild_history(
    changes: DataFrame,
    spec: Scd2Spec = CUSTOMER_SCD2,
    load_time: dt.datetime | None = None,
    hot: Sequence[tuple] = (),
) -> DataFrame:
    """The whole history of every key from its change rows, in any arrival order.

    ``changes`` holds the key, the tracked values, the change time and the
    sequence.  Batching does not matter: each key's history depends only on the
    set of its rows.
    """
    from dimloom.config import LOAD_TIME

    lt = load_time or LOAD_TIME
    entries = _placed(_batch_entries(_valid_changes(changes, spec), spec), spec.key, hot)
    return _versions(_timeline(entries[0], spec.key, entries[1]), spec, lt, with_action=False)


def merge_batch(
    target: DataFrame,
    batch: DataFrame,
    spec: Scd2Spec = CUSTOMER_SCD2,
    load_time: dt.datetime | None = None,
    with_action: bool = True,
    hot: Sequence[tuple] = (),
) -> DataFrame:
    """The next state of a stored dimension after one batch, with an ``action`` per row.

    Rows of keys absent from the batch pass through with ``history`` or ``untouched``.
    ``hot`` lists keys holding a large share of the rows; their timelines are split by
    month over several tasks.
    """
    from dimloom.config import LOAD_TIME

    lt = load_time or LOAD_TIME
    entries = _stored_entries(target, spec).unionByName(_batch_entries(_valid_changes(batch, spec), spec))
    entries, split = _placed(entries, spec.key, hot)
    entries = _with_gaps(_with_flags(entries, spec.key, split), spec.key, split)
    if split:  # a marker may belong to a later month than its version
        entries, split = _placed(entries, spec.key, hot)
    return _versions(_timeline(entries, spec.key, split), spec, lt, with_action=with_action)


def merge_into_clean(
    target: DataFrame, batch: DataFrame, spec: Scd2Spec = CUSTOMER_SCD2, load_time: dt.datetime | None = None
) -> DataFrame:
    """``merge_batch`` for a target this merge built: gap-free, collapsed, one current row per key.

    Such a target passes through the timeline unchanged, so no key needs to be told apart.
    """
    from dimloom.config import LOAD_TIME

    lt = load_time or LOAD_TIME
    entries = _stored_entries(target, spec).unionByName(_batch_entries(_valid_changes(batch, spec), spec))
    return _versions(_timeline(entries.repartition(F.col(spec.key)), spec.key, None), spec, lt, with_action=False)


def changed_current(target: DataFrame, batch: DataFrame, spec: Scd2Spec = CUSTOMER_SCD2) -> DataFrame:
    """Stored current versions whose key has a batch row with different tracked values."""
    k = spec.key
    changes = _valid_changes(batch, spec)
    batch_fp = changes.select(F.col(k).alias("_bk"), fingerprint(changes, spec.tracked).alias("_bfp")).distinct()
    current = target.where(F.col("is_active") == 1)
    current = current.withColumn("_fp", fingerprint(current, spec.tracked))
    cond = (current[k] == batch_fp["_bk"]) & (current["_fp"] != batch_fp["_bfp"])
    return current.join(batch_fp, cond, "left_semi").select(*spec.columns)
