"""Random change sets: the rebuilt history obeys the version laws and equals a plain model."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimloom.operators.scd2 import merge_batch, rebuild_history
from dimloom.specs import DIM_CUSTOMER_COLUMNS

BASE = dt.datetime(2021, 1, 1)
LOAD = dt.datetime(2025, 2, 1)
SCHEMA = (
    "customer_id string, account_status int, customer_type string, name string, gender string, email string, "
    "dob date, phone_number string, city string, state string, country string, zipcode string, "
    "created_time timestamp_ntz, src_seq bigint"
)

# Made-up change rows: (key, day, value, sequence); the value letter drives the tracked name.
changes_strategy = st.lists(
    st.tuples(st.sampled_from(["K1", "K2"]), st.integers(0, 90), st.sampled_from(["A", "B", None]), st.integers(0, 10**6)),
    min_size=1,
    max_size=14,
    unique_by=lambda c: c[3],
)


def frame(spark, changes):
    rows = [
        (k, 1, "S", v, "F", "e", dt.date(1980, 1, 1), "5", "c", "s", "x", "1", BASE + dt.timedelta(days=d * 11), seq)
        for k, d, v, seq in changes
    ]
    return spark.createDataFrame(rows, SCHEMA)


def model(changes):
    """The history rule written plainly: ties keep the highest sequence, repeats collapse."""
    out = {}
    for key in {c[0] for c in changes}:
        at = {}
        for k, d, v, seq in changes:
            if k == key and (d not in at or seq > at[d][1]):
                at[d] = (v, seq)
        kept = []
        for d in sorted(at):
            if not kept or kept[-1][1] != at[d][0]:
                kept.append((d, at[d][0]))
        out[key] = [(d, v, kept[i + 1][0] if i + 1 < len(kept) else None) for i, (d, v) in enumerate(kept)]
    return out


def observed(df):
    out = {}
    for r in df.collect():
        start = (r["effective_start_date"] - BASE).days // 11
        end = None if r["effective_end_date"] is None else (r["effective_end_date"] - BASE).days // 11
        out.setdefault(r["customer_id"], []).append((start, r["name"], end, r["is_active"]))
    return {k: sorted(v) for k, v in out.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(changes=changes_strategy, split=st.integers(0, 14))
def test_rebuild_laws_and_batching(spark, changes, split):
    history = rebuild_history(frame(spark, changes), load_time=LOAD)
    got = observed(history)
    expected = model(changes)
    assert {k: [(d, v, e) for d, v, e, _ in rows] for k, rows in got.items()} == expected
    for rows in got.values():
        assert sum(1 for r in rows if r[3] == 1) == 1
        assert all((r[2] is None) == (r[3] == 1) for r in rows)
        assert all(a[1] != b[1] for a, b in zip(rows, rows[1:]))
    # Merging a first part and then the rest gives the same history when the rest is later.
    ordered = sorted(changes, key=lambda c: (c[1], c[3]))
    first, rest = ordered[:split], ordered[split:]
    if first and rest and max(c[1] for c in first) < min(c[1] for c in rest):
        stored = rebuild_history(frame(spark, first), load_time=LOAD)
        merged = merge_batch(stored, frame(spark, rest), load_time=LOAD, with_action=False)
        assert observed(merged.select(*DIM_CUSTOMER_COLUMNS)) == got
