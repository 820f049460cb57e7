"""Column profiles: NULLs, distinct values, blanks and lengths of every column at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row for each column, all counts exact.

    The table is read once and grouped once, by column and value, so a frequent value is
    counted on each map task and columns with many values spread over all tasks.  Blanks,
    padding and lengths are those of string columns, NULL for others.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    values = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value, is_text = F.col("value"), F.col("column_name").isin(*text)

    def rows(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    out = values.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        rows(value.isNull()).alias("null_rows"),
        F.count("value").alias("distinct_values"),
        rows(value == "").alias("empty_rows"),
        rows(value.startswith(" ") | value.endswith(" ")).alias("padded_rows"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
    )
    own = ["empty_rows", "padded_rows", "min_length", "max_length"]
    return out.select("column_name", "rows", "null_rows", "distinct_values", *[F.when(is_text, F.col(c)).alias(c) for c in own])
