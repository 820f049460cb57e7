"""Each job with a DuckDB statement of its result must return exactly those rows."""

import decimal
import glob
import math
import os

import duckdb
import pytest

from dimloom.plans import audits, customers, products, reports, sales

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "dimloom", "plans")
TABLES = ["customer_load", "dim_customer", "product_load", "sales_load", "audit_rules", "feed_files"]
MODULES = [audits, customers, products, reports, sales]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            return fn
    raise KeyError(name)


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "None"
    if isinstance(v, (list, tuple)):
        return str(tuple(norm(x) for x in v))
    if hasattr(v, "asDict"):
        return str(tuple(norm(x) for x in v))
    if isinstance(v, (decimal.Decimal, float)):
        return f"{float(v):.6f}"
    return str(v)


NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    with open(os.path.join(SQL_DIR, name + ".sql"), encoding="utf-8") as fh:
        cur = con.execute(fh.read())
    expected_cols = [d[0] for d in cur.description]
    expected = sorted(tuple(norm(v) for v in row) for row in cur.fetchall())
    df = job(name)(spark, folder)
    assert df.columns == expected_cols
    got = sorted(tuple(norm(v) for v in row) for row in df.collect())
    assert got == expected
