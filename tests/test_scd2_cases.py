"""Hand-built timelines for the type 2 merge: one key per case, letters stand for tracked values."""

# Every customer, email, product and price below is made up for the tests.

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimloom.operators.scd2 import changed_current, merge_batch, rebuild_history
from dimloom.specs import DIM_CUSTOMER_COLUMNS

BASE = dt.datetime(2020, 1, 1)
LOAD = dt.datetime(2025, 2, 1)


def at(t):
    return BASE + dt.timedelta(days=t) if t is not None else None


def tracked(letter):
    # Letters are tracked-value sets; "N" has a NULL name.
    return {
        "customer_id": "K1",
        "account_status": 1,
        "customer_type": "S",
        "name": None if letter == "N" else f"name-{letter}",
        "gender": "F",
        "email": "k1@example.com",
        "dob": dt.date(1980, 1, 1),
        "phone_number": "555",
        "city": "c",
        "state": "s",
        "country": "x",
        "zipcode": "1",
    }


def target_frame(spark, versions):
    rows = []
    for i, (letter, start, end) in enumerate(versions):
        row = tracked(letter)
        row.update(
            created_time=at(start),
            update_time=at(start),
            effective_start_date=at(start),
            effective_end_date=at(end),
            is_active=1 if end is None else 0,
            hash_key=f"old-{letter}",
            src_seq=100 + i,
        )
        rows.append(tuple(row[c] for c in DIM_CUSTOMER_COLUMNS))
    schema = (
        "customer_id string, account_status int, customer_type string, name string, gender string, email string, "
        "dob date, phone_number string, city string, state string, country string, zipcode string, "
        "created_time timestamp_ntz, update_time timestamp_ntz, effective_start_date timestamp_ntz, "
        "effective_end_date timestamp_ntz, is_active int, hash_key string, src_seq bigint"
    )
    return spark.createDataFrame(rows, schema)


def batch_frame(spark, changes, first_seq=1000):
    cols = list(tracked("A")) + ["created_time", "src_seq"]
    rows = []
    for i, (letter, t) in enumerate(changes):
        row = tracked(letter)
        row.update(created_time=at(t), src_seq=first_seq + i)
        rows.append(tuple(row[c] for c in cols))
    schema = (
        "customer_id string, account_status int, customer_type string, name string, gender string, email string, "
        "dob date, phone_number string, city string, state string, country string, zipcode string, "
        "created_time timestamp_ntz, src_seq bigint"
    )
    return spark.createDataFrame(rows, schema)


def letter_of(name):
    return "N" if name is None else name.split("-")[1]


def timeline(df):
    out = []
    for r in df.orderBy("effective_start_date").collect():
        start = (r["effective_start_date"] - BASE).days
        end = None if r["effective_end_date"] is None else (r["effective_end_date"] - BASE).days
        out.append((letter_of(r["name"]), start, end))
    return out


CASES = [
    ("untouched", [("A", 1, None)], [], [("A", 1, None)]),
    ("unchanged", [("A", 1, None)], [("A", 5)], [("A", 1, None)]),
    ("one change", [("A", 1, None)], [("B", 5)], [("A", 1, 5), ("B", 5, None)]),
    ("two changes", [("A", 1, None)], [("B", 5), ("C", 7)], [("A", 1, 5), ("B", 5, 7), ("C", 7, None)]),
    ("new key", [], [("A", 5)], [("A", 5, None)]),
    ("reopened key", [("A", 1, 3)], [("B", 5)], [("A", 1, 3), ("B", 5, None)]),
    ("null attribute", [("A", 1, None)], [("N", 5)], [("A", 1, 5), ("N", 5, None)]),
    ("new key, two rows", [], [("A", 5), ("B", 7)], [("A", 5, 7), ("B", 7, None)]),
    ("repeat, then change", [("A", 1, None)], [("A", 3), ("B", 5)], [("A", 1, 5), ("B", 5, None)]),
    ("change, then revert", [("A", 1, None)], [("B", 3), ("A", 5)], [("A", 1, 3), ("B", 3, 5), ("A", 5, None)]),
    ("late, no history", [("A", 5, None)], [("B", 3)], [("B", 3, 5), ("A", 5, None)]),
    ("late, with history", [("Z", 1, 5), ("A", 5, None)], [("B", 3)], [("Z", 1, 3), ("B", 3, 5), ("A", 5, None)]),
    ("tie", [("A", 1, None)], [("B", 5), ("C", 5)], [("A", 1, 5), ("C", 5, None)]),
    ("repeated change", [("A", 1, None)], [("B", 5), ("B", 7)], [("A", 1, 5), ("B", 5, None)]),
]


@pytest.mark.parametrize("name,stored,changes,expected", CASES, ids=[c[0] for c in CASES])
def test_merge_case(spark, name, stored, changes, expected):
    merged = merge_batch(target_frame(spark, stored), batch_frame(spark, changes), load_time=LOAD)
    assert timeline(merged) == expected
    current = merged.where(F.col("is_active") == 1).count()
    assert current == sum(1 for v in expected if v[2] is None)


def test_replay_changes_nothing(spark):
    stored = target_frame(spark, [("A", 1, 5), ("B", 5, 7), ("C", 7, None)])
    # The batch repeats the rows that built the stored versions, with their own sequences.
    replay = batch_frame(spark, [("B", 5), ("C", 7)], first_seq=101)
    merged = merge_batch(stored, replay, load_time=LOAD)
    assert timeline(merged) == [("A", 1, 5), ("B", 5, 7), ("C", 7, None)]
    assert {r["action"] for r in merged.collect()} == {"history", "unchanged"}
    assert merged.select(*DIM_CUSTOMER_COLUMNS).exceptAll(stored).count() == 0


def test_actions_label_sources(spark):
    stored = target_frame(spark, [("Z", 1, 5), ("A", 5, None)])
    merged = merge_batch(stored, batch_frame(spark, [("B", 8)]), load_time=LOAD)
    got = {(letter_of(r["name"]), r["action"]) for r in merged.collect()}
    assert got == {("Z", "history"), ("A", "expired"), ("B", "new_version")}
    fresh = merge_batch(target_frame(spark, []), batch_frame(spark, [("A", 2)]), load_time=LOAD)
    assert [r["action"] for r in fresh.collect()] == ["new_key"]


def test_rebuild_ignores_arrival_order(spark):
    changes = [("A", 1), ("B", 3), ("A", 5), ("A", 6), ("C", 9)]
    forward = rebuild_history(batch_frame(spark, changes), load_time=LOAD)
    backward = rebuild_history(batch_frame(spark, list(reversed(changes)), first_seq=2000), load_time=LOAD)
    assert timeline(forward) == timeline(backward) == [("A", 1, 3), ("B", 3, 5), ("A", 5, 9), ("C", 9, None)]


def test_rejects_null_key_or_time(spark):
    rows = batch_frame(spark, [("A", 1)]).unionByName(
        batch_frame(spark, [("B", 2)]).withColumn("created_time", F.lit(None).cast("timestamp_ntz"))
    )
    history = rebuild_history(rows, load_time=LOAD)
    assert timeline(history) == [("A", 1, None)]


def test_changed_current(spark):
    stored = target_frame(spark, [("A", 1, None)])
    assert changed_current(stored, batch_frame(spark, [("A", 3)])).count() == 0
    assert changed_current(stored, batch_frame(spark, [("B", 3)])).count() == 1
