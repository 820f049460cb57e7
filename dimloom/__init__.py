"""dimloom: a Spark-native loader and data-quality engine for a retail sales mart.

The library lands raw CSV feeds against declared schemas, audits them with rules
stored as data, quarantines and logs failures, removes duplicates, finds values
shared between keys, maintains type 1, 2 and 3 slowly changing dimensions, appends
an immutable sales fact and generates a calendar dimension.  Every operator is a
plain function from DataFrames to DataFrames built on Spark's own functions.
"""

__all__ = ["config", "specs"]
