"""CSV landing: quoting, NULL versus empty text, and whole-file rejection."""

import datetime as dt

from dimloom.sources import csv_feed

HEADER = "sales_date_key,customer_id,product_id,product_sku,order_id,unit_price,unit_cost,quantity,sales_timestamp,created_time"
FILES_SCHEMA = "file_name string, feed string, batch_id int, received_time timestamp_ntz, content string"


def files(spark, items):
    rows = [(name, "sales", 37, dt.datetime(2025, 2, 1, 0, i), text) for i, (name, text) in enumerate(items)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_quoting_and_nulls(spark):
    # Made-up sales lines for the test.
    text = (
        "\ufeff" + HEADER + "\r\n"
        "20250101,,P1,\"\",O1,1.005,0.5,2,2025-01-01 10:00:00,2025-01-01 11:00:00\r\n"
        "20250102,\"C \"\"big\"\"\",P2,S2,\"O\n2\",3,1,-1,2025-01-02 10:00:00,2025-01-02 11:00:00\n"
    )
    landed, rejected = csv_feed.land(files(spark, [("good.csv", text)]), "sales")
    assert rejected.count() == 0
    rows = {r["record_no"]: r for r in landed.collect()}
    assert rows[1]["customer_id"] is None and rows[1]["product_sku"] == ""
    assert str(rows[1]["unit_price"]) == "1.01"
    assert rows[1]["hash_key"] is not None
    assert rows[2]["customer_id"] == 'C "big"' and rows[2]["order_id"] == "O\n2"
    assert rows[2]["quantity"] == -1
    assert rows[2]["created_time"] == dt.datetime(2025, 1, 2, 11, 0)


def test_rejections_report_first_offence(spark):
    good = "20250101,C1,P1,S1,O1,1.00,0.50,2,2025-01-01 10:00:00,2025-01-01 11:00:00\n"
    bad_number = HEADER + "\n" + good + "20250101,C1,P1,S1,O1,1.00,0.50, 2,2025-01-01 10:00:00,2025-01-01 11:00:00\n"
    bad_count = HEADER + "\n" + good + good + "20250101,C1\n"
    too_long = HEADER + "\n" + "20250101,C1,P1,S1," + "O" * 31 + ",1.00,0.50,2,2025-01-01 10:00:00,2025-01-01 11:00:00\n"
    bad_date = HEADER + "\n" + "20250101,C1,P1,S1,O1,1.00,0.50,2,2025-02-30 10:00:00,2025-01-01 11:00:00\n"
    fine = HEADER + "\n" + good
    df = files(spark, [("n.csv", bad_number), ("c.csv", bad_count), ("l.csv", too_long), ("d.csv", bad_date), ("f.csv", fine)])
    landed, rejected = csv_feed.land(df, "sales")
    got = {r["file_name"]: (r["bad_record"], r["bad_column"], r["bad_value"]) for r in rejected.collect()}
    assert got == {
        "n.csv": (2, "quantity", " 2"),
        "c.csv": (3, None, None),
        "l.csv": (1, "order_id", "O" * 31),
        "d.csv": (1, "sales_timestamp", "2025-02-30 10:00:00"),
    }
    assert {r["file_name"] for r in landed.collect()} == {"f.csv"}


def test_long_text_lands_and_trailing_line_break_is_no_integer(spark):
    # Made-up product and sales records for the test.
    columns = [name for name, _ in csv_feed.FEEDS_BY_NAME["product"].columns]
    values = ["x" * 140_000 if name == "product_description" else "" for name in columns]
    text = ",".join(columns) + "\n" + ",".join(values) + "\n"
    rows = [("long.csv", "product", 37, dt.datetime(2025, 2, 1), text)]
    landed, rejected = csv_feed.land(spark.createDataFrame(rows, FILES_SCHEMA), "product")
    assert rejected.count() == 0 and len(landed.first()["product_description"]) == 140_000
    line = HEADER + '\n"20250101\n",C,P,S,O,1,1,1,2025-01-01 10:00:00,2025-01-01 11:00:00\n'
    landed, rejected = csv_feed.land(files(spark, [("break.csv", line)]), "sales")
    assert landed.count() == 0 and rejected.first()["bad_column"] == "sales_date_key"
