"""Comparing whole tables by their contents."""

from dimloom.plans.nightly import contents


def test_contents_tell_different_tables_apart(spark):
    schema = "a int, b int, c array<string>"
    rows = [(1, None, ["x"]), (1, None, ["x"]), (None, 2, None)]
    first = contents(spark.createDataFrame(rows, schema))
    assert contents(spark.createDataFrame(rows[::-1], schema).repartition(3)) == first
    for other in (rows[:2], rows[1:] * 2, [(None, 1, ["x"]), *rows[1:]], [rows[0], rows[2], rows[2]], [(1, None, [None, "x"]), *rows[1:]]):
        assert contents(spark.createDataFrame(other, schema)) != first
    assert contents(spark.createDataFrame([], schema)) == (0, 0, 0)
