"""Landing of raw CSV feed files against the declared schemas.

Raw files arrive as rows (file name, feed, batch, received time, whole text).
Landing has two steps:

1. Each file's text is split into records and fields.  This is the only Python
   step: an Arrow-batched ``mapInPandas`` runs the standard library's CSV reader
   over each file, so a quoted field may hold commas, doubled quotes and line
   breaks, a bare empty field is NULL and a quoted empty field is ''.
2. Everything else is Spark expressions: every field is converted to its
   declared type without trimming, checked against its length limit, and the
   first offending record and column of each file are found with one grouped
   min-by.  A file with any offending record lands nothing.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.config import checkpoint_root
from dimloom.functions.columns import sales_hash_key
from dimloom.specs import FEEDS_BY_NAME, FeedSpec

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("received_time", T.TimestampNTZType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

BYTE_ORDER_MARK = "\ufeff"

# The record splitter runs in Python workers; shipping this module's functions
# by value lets executors run it without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _split_file(text: str) -> list[list[str | None] | None]:
    """Records after the header; a record the reader cannot finish becomes None."""
    if text.startswith(BYTE_ORDER_MARK):
        text = text[len(BYTE_ORDER_MARK) :]
    csv.field_size_limit(sys.maxsize)  # the setting belongs to the process, here a worker
    reader = csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL, strict=True)
    out: list[list[str | None] | None] = []
    try:
        for fields in reader:
            out.append(fields)
    except csv.Error:
        out.append(None)
    return out[1:]


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for file_name, feed, batch_id, received, content in pdf.itertuples(index=False, name=None):
            records = enumerate(_split_file(content or ""), start=1)
            rows = [(file_name, feed, batch_id, received, no, fields) for no, fields in records]
            yield pd.DataFrame(rows, columns=[f.name for f in RECORD_SCHEMA.fields])


def split_records(files: DataFrame) -> DataFrame:
    """One row per record of every file, with its 1-based number after the header.

    Landing reads the records several times, so store them first.  Files are dealt over the
    tasks one by one, as one stored part may hold them all.
    """
    raw = files.select("file_name", "feed", "batch_id", "received_time", "content")
    return raw.repartition("file_name").mapInPandas(_records, RECORD_SCHEMA)


# Field conversion --------------------------------------------------------------

_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _convert(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, ok) for one raw field; NULL converts to NULL and is fine."""
    if isinstance(dtype, T.StringType):
        return raw, F.lit(True)
    if isinstance(dtype, T.IntegerType):
        typed = F.when(raw.rlike(_INT), raw.try_cast("int"))
        return typed, typed.isNotNull()
    if isinstance(dtype, T.DecimalType):
        typed = F.when(raw.rlike(_DECIMAL), raw.try_cast(dtype.simpleString()))
        return typed, typed.isNotNull()
    if isinstance(dtype, T.DateType):
        valid = raw.rlike(_DATE) & F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")).isNotNull()
        typed = F.when(valid, F.to_date(raw, "yyyy-MM-dd"))
        return typed, typed.isNotNull()
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        # Validity is checked with the zoned parser, which never fails on a
        # local-time gap; the value is parsed without any zone.
        valid = raw.rlike(_TIMESTAMP) & F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
        typed = F.when(valid, F.to_timestamp_ntz(raw, F.lit("yyyy-MM-dd HH:mm:ss")))
        return typed, typed.isNotNull()
    raise TypeError(f"no conversion for {dtype}")


def typed_records(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Adds the typed columns and ``_error``: the first offending column and value of a record.

    ``_error`` is NULL for a good record; for a wrong field count it holds NULL
    column and value.
    """
    n = len(spec.columns)
    fields = F.col("fields")
    typed_cols = []
    problems = []
    for i, (name, dtype) in enumerate(spec.columns):
        raw = F.when(F.size(fields) == n, F.get(fields, i))
        typed, ok = _convert(raw, dtype)
        limit = spec.max_lengths.get(name)
        if limit is not None:
            ok = ok & (F.length(raw) <= limit)
        bad = raw.isNotNull() & ~F.coalesce(ok, F.lit(False))
        problems.append(F.when(bad, F.struct(F.lit(name).alias("bad_column"), raw.alias("bad_value"))))
        typed_cols.append(typed.alias(name))
    wrong_count = fields.isNull() | (F.size(fields) != n)
    count_error = F.struct(F.lit(None).cast("string").alias("bad_column"), F.lit(None).cast("string").alias("bad_value"))
    first_bad = F.get(F.array_compact(F.array(*problems)), 0)
    error = F.when(wrong_count, count_error).otherwise(first_bad)
    return records.select("*", *typed_cols, error.alias("_error"))


def rejected_files(typed: DataFrame) -> DataFrame:
    """Per failing file: its first offending record, column and value."""
    bad = typed.where(F.col("_error").isNotNull())
    first = bad.groupBy("file_name", "feed", "batch_id").agg(
        F.min_by(F.struct(F.col("record_no"), F.col("_error")), F.col("record_no")).alias("_first")
    )
    return first.select(
        "file_name",
        "feed",
        "batch_id",
        F.col("_first.record_no").alias("bad_record"),
        F.col("_first._error.bad_column").alias("bad_column"),
        F.col("_first._error.bad_value").alias("bad_value"),
    )


def land_records(records: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(landed rows, rejected files) of the split records of one feed's files.

    Landed rows carry the typed source columns (and, for sales, the product hash
    key), then file_name, record_no and batch_id.
    """
    spec = FEEDS_BY_NAME[feed]
    typed = typed_records(records.where(F.col("feed") == feed), spec)
    rejected = rejected_files(typed)
    good = typed.join(rejected.select("file_name"), on="file_name", how="left_anti")
    extra = [sales_hash_key().alias("hash_key")] if feed == "sales" else []
    landed = good.select(*spec.source_columns, *extra, "file_name", "record_no", "batch_id")
    return landed, rejected


def land(files: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """``land_records`` of one feed's files, each split once."""
    checkpoint_root(files.sparkSession)
    return land_records(split_records(files.where(F.col("feed") == feed)).checkpoint(), feed)


def all_rejected(files: DataFrame) -> DataFrame:
    """Rejected files of every feed."""
    parts = []
    for feed, spec in FEEDS_BY_NAME.items():
        typed = typed_records(split_records(files.where(F.col("feed") == feed)), spec)
        parts.append(rejected_files(typed))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
