"""Near-duplicate documents by min-max hashing.

Every permutation of a document's shingle set gives two signature values, its
minimum and its maximum, so 64 permutations fill a signature of 128 values.
Documents that agree on a band of four values are candidates; at a similarity of
0.75 a pair misses all 32 bands with a probability of about five in a million.
Candidates are confirmed on their full shingle sets.

Large groups cost no quadratic work.  Documents with equal sets are folded into
one first.  Within a bucket each document is compared with the bucket's first and
last document only; what these links join needs no further comparison, and the
remaining groups of a bucket are then compared with each other in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.frames import counted_side, settled, without_ids
from dimloom.llm.words import mix, shingles, word_blocks
from dimloom.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75  # per cent of the union
PERMUTATIONS = 64
BANDS = 32

_MULTIPLIERS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_SET_SALTS = (np.uint64(0x2545F4914F6CDD1D), np.uint64(0xD6E8FEB86659FD93))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _band_keys(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of band keys for each text that has shingles."""
    low = np.empty((PERMUTATIONS, len(starts)), dtype=np.uint64)
    high = np.empty_like(low)
    for i, factor in enumerate(_MULTIPLIERS):
        permuted = values * factor
        np.minimum.reduceat(permuted, starts, out=low[i])
        np.maximum.reduceat(permuted, starts, out=high[i])
    # A band takes two minima and two maxima, each from another permutation.
    parts = (low[:BANDS], low[BANDS:], np.roll(high[:BANDS], 7, axis=0), np.roll(high[BANDS:], 13, axis=0))
    keys = np.arange(BANDS, dtype=np.uint64)[:, None]
    for part in parts:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + part)
    return keys.T


def _signature(texts: pa.Array) -> pa.Array:
    counts = np.zeros(len(texts), dtype=np.int64)
    sets = np.zeros((2, len(texts)), dtype=np.uint64)
    rows, bands = [], []
    for block in word_blocks(texts):
        values, offsets = shingles(block, SHINGLE_WORDS)
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            continue
        for row in full:
            own = _distinct(values[offsets[row] : offsets[row + 1]])
            at = block.first_row + row
            counts[at] = len(own)
            for k, salt in enumerate(_SET_SALTS):
                sets[k, at] = mix(own ^ salt).sum(dtype=np.uint64)
        rows.append(block.first_row + full)
        bands.append(_band_keys(values, offsets[full]))
    lengths = np.zeros(len(texts), dtype=np.int64)
    if rows:
        lengths[np.concatenate(rows)] = BANDS
    keys = np.concatenate(bands).ravel() if bands else np.empty(0, np.uint64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            pa.array(counts),
            pa.array(sets[0].view(np.int64)),
            pa.array(sets[1].view(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64))),
        ],
        names=["n_shingles", "set_a", "set_b", "bands"],
    )


def _shingle_set(texts: pa.Array) -> pa.Array:
    lengths = np.zeros(len(texts), dtype=np.int64)
    parts = []
    for block in word_blocks(texts):
        values, offsets = shingles(block, SHINGLE_WORDS)
        for row in np.flatnonzero(np.diff(offsets)):
            own = _distinct(values[offsets[row] : offsets[row + 1]])
            lengths[block.first_row + row] = len(own)
            parts.append(own)
    flat = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def signature(text: Column) -> Column:
    """Struct of the shingle count, a 128-bit hash of the shingle set, and the band keys."""
    kind = "struct<n_shingles: bigint, set_a: bigint, set_b: bigint, bands: array<bigint>>"
    return F.arrow_udf(_signature, kind)(text)


def shingle_set(text: Column) -> Column:
    """The distinct shingles of a text, as sorted hashes."""
    return F.arrow_udf(_shingle_set, "array<bigint>")(text)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (src, dst) whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("src"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("dst"), F.col("shingles").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - both
    return pairs.join(left, "src").join(right, "dst").where(100 * both >= MIN_SIMILARITY * union).select("src", "dst")


def _star_pairs(buckets: DataFrame) -> DataFrame:
    """Each bucket member with the bucket's first and last member."""
    ends = F.explode(F.array("first", "last"))
    pairs = buckets.select("id", ends.alias("end")).where(F.col("id") != F.col("end"))
    return pairs.select(F.least("id", "end").alias("src"), F.greatest("id", "end").alias("dst")).distinct()


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """An index (band, id, n, place) of each document's rarest shingles.

    Two sets with a similarity of at least 0.75 share a shingle among the first
    quarter of each, whatever the common order.  In order of frequency, a passage
    that many documents quote comes last and makes no candidates.
    """
    rows = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("band"))
    often = rows.groupBy("band").agg(F.count(F.lit(1)).alias("_f")).where("_f > 1")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.coalesce("_f", F.lit(1)), "band"))
    rows = rows.join(often, "band", "left").withColumn("_place", place)
    first = F.col("n") - F.ceil(F.col("n") * MIN_SIMILARITY / 100) + 1
    return rows.where((F.col("_place") <= first) & (F.col("_f") > 1)).select("band", "id", "n", F.col("_place").alias("place"))


def _open_members(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Bucket members whose bucket still holds several groups, with the bucket's largest group."""
    named = groups.select(F.col("node").alias("id"), F.col("component").alias("_c"))
    members = buckets.join(named, "id", "left").withColumn("group", F.coalesce("_c", "id")).drop("_c")
    sizes = members.groupBy("band", "group").agg(F.count(F.lit(1)).alias("_size"))
    main = sizes.groupBy("band").agg(F.max_by("group", F.struct("_size", "group")).alias("main"), F.count(F.lit(1)).alias("_k"))
    return members.join(main.where("_k > 1").drop("_k"), "band")


def _open_pairs(members: DataFrame) -> DataFrame:
    """Pairs that share a rare shingle and that no link has joined yet, directly or through others.

    The largest group of a shingle is not compared with itself, so the number of pairs
    follows the documents outside it.  What two sets share comes at or after their first
    common shingle, so pairs whose first one comes too late for the similarity are left out.
    """
    a, b = (members.select("band", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "n", "place", "group", "main")]) for side in "ab")
    rest = F.least(F.expr("a_n - a_place + 1"), F.expr("b_n - b_place + 1"))
    pairs = a.where("a_group != a_main").join(b, "band").where(
        (F.col("a_group") != F.col("b_group"))
        & ((F.col("b_group") == F.col("b_main")) | (F.col("a_id") < F.col("b_id")))
        & ((100 + MIN_SIMILARITY) * rest >= MIN_SIMILARITY * (F.col("a_n") + F.col("b_n")))
    )
    return pairs.select(F.least("a_id", "b_id").alias("src"), F.greatest("a_id", "b_id").alias("dst")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least 0.75.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (true for that smallest document).  Only ``doc_id`` and ``text``
    are read, so further columns may have any name.  Null and empty texts, and texts
    of white space, have no shingles and are linked with nothing.  Texts that differ
    only in ASCII case or spacing have equal sets.  Rows that repeat a doc_id are
    versions of one document and share its links; a row without doc_id has neither a
    component nor a decision.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    signed = settled(texts.select("doc_id", signature(F.col("text")).alias("_s")).select("doc_id", "_s.*"))

    key = ["n_shingles", "set_a", "set_b"]
    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    folded = full.groupBy(*key).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    folded = settled(folded)

    banded = folded.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    ends = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    buckets = settled(banded.join(ends.where("first < last"), "band"))

    wanted = counted_side(settled(buckets.select(F.col("id").alias("doc_id")).distinct()))
    sets = texts.join(wanted, "doc_id").select(F.col("doc_id").alias("id"), shingle_set(F.col("text")).alias("shingles"))
    sets = settled(sets)

    links = settled(_confirmed(_star_pairs(buckets), sets))
    groups = settled(connected_components(spark, links))
    unsettled = sets.join(_open_members(buckets, groups).select("id").distinct(), "id")
    index = settled(_open_members(_rare_shingles(unsettled), groups))
    more = settled(_confirmed(_open_pairs(index), sets))
    if not more.isEmpty():
        groups = connected_components(spark, links.unionByName(more))

    named = groups.select(F.col("node").alias("id"), "component")
    named = folded.select(*key, "id").join(named, "id", "left").select(*key, F.coalesce("component", "id").alias("_c"))
    out = signed.drop("bands").join(named, key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_c", "doc_id"))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The documents without near copies of a document that has a smaller doc_id, all columns kept."""
    return without_ids(docs, near_duplicates(docs).where("NOT kept").select("doc_id"))
