"""Removal of passages that repeat line by line, found by winnowing.

From each line on, and back from each line, as many lines as hold fifty words form a window,
and the smallest line hash of the window is elected as its fingerprint.  Two texts that share a
run of at least fifty words in whole lines share the windows of that run, so they elect the
same lines (S. Schleimer, D. Wilkerson and A. Aiken, "Winnowing: local algorithms for document
fingerprinting", 2003).  A small index of the elected lines tells which of them are elected in
more than one place.  Only the windows of these are compared, by a hash of all their lines; the
others are never shuffled while the index is small enough to broadcast.  The windows that start in a run reach its first line and those that
end in it reach its last, so together they cover the whole run.  The run stays where it comes
first, by doc_id and position.  A copy that overlaps the first place of its own text, as in a line
repeated over and over, does not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.frames import counted_side, settled
from dimloom.llm.quality_rules import bound

MIN_WORDS = 50
BROADCAST_LINES = 2_000_000
_WORD = r"[^\x20\x09-\x0D]+"


def _windows(text: Column) -> Column:
    """The windows of a text: first and last line, elected line with its place, and a hash of all lines."""

    def counted(line: Column, at: Column) -> Column:
        words = F.regexp_count(line, F.lit(_WORD))
        return F.struct(at.alias("at"), words.alias("words"), F.xxhash64(line).alias("hash"))

    lines = F.filter(F.transform(F.split(text, "\n"), counted), lambda x: x["words"] > 0)

    def of(near: Column, back: bool) -> Column:
        # Lines are taken until they hold enough words; every line has at least one.
        none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
        taken = F.aggregate(
            near,
            none,
            lambda a, x: F.when(a["words"] >= MIN_WORDS, a).otherwise(
                F.struct((a["words"] + x["words"]).alias("words"), (a["lines"] + 1).alias("lines"))
            ),
        )

        def window(size: Column) -> Column:
            hashes = F.transform(F.slice(near, F.lit(1), size["lines"]), lambda x: x["hash"])
            start, end = near[0], near[size["lines"] - 1]
            return F.struct(
                (end if back else start)["at"].alias("first"),
                (start if back else end)["at"].alias("last"),
                F.array_min(F.transform(F.slice(near, F.lit(1), size["lines"]), lambda x: F.struct(x["hash"], x["at"]))).alias("elected"),
                F.xxhash64(F.reverse(hashes) if back else hashes).alias("content"),
                # A window back from a line that is needed to reach fifty words is also one from its first line on.
                (size["words"] - start["words"] if back else size["words"]).alias("words"),
            )

        return bound(taken, window)

    def both(rows: Column) -> Column:
        onwards = F.transform(rows, lambda _, i: of(F.slice(rows, i + 1, MIN_WORDS), False))
        upside = F.reverse(rows)
        return F.concat(onwards, bound(upside, lambda r: F.transform(r, lambda _, i: of(F.slice(r, i + 1, MIN_WORDS), True))))

    return F.filter(bound(lines, both), lambda w: w["words"] >= MIN_WORDS)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, version, first, last) of every window that occurred before.

    ``version`` is a hash of the text and tells apart rows that share a doc_id.
    """
    found = docs.select("doc_id", F.xxhash64("text").alias("version"), F.explode(_windows(F.col("text"))).alias("w"))
    spot = F.xxhash64("doc_id", "version", "w.elected.at").alias("spot")
    found = settled(found.select("doc_id", "version", "w.first", "w.last", "w.elected.hash", spot, "w.content"))
    index = found.groupBy("hash").agg(F.min("spot").alias("one"), F.max("spot").alias("other")).where("one != other")
    found = found.join(counted_side(settled(index.select("hash"))), "hash", "left_semi")
    place = F.struct("doc_id", "version", "first", "last")
    origin = found.groupBy("content").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin != latest")
    later = found.join(origin.drop("latest"), "content").where(place > F.col("origin"))
    same = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("version") == F.col("origin.version"))
    return later.where(~(same & (F.col("first") <= F.col("origin.last")))).select("doc_id", "version", "first", "last")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with later copies of repeated passages cut from ``text``; all columns kept.

    ``n_removed_lines`` is added.  Null texts stay null.  Passages of fewer than fifty words
    stay, as do blank lines that no passage encloses.  Rows that are equal in doc_id and text count as one document
    and get the same result.  A column n_removed_lines of the input is replaced.
    """
    cut = repeated_windows(docs.select("doc_id", "text").where("text IS NOT NULL"))
    lines = F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last"))))
    cut = settled(cut.groupBy("doc_id", "version").agg(lines.alias("cut")))
    n_lines = cut.agg(F.sum(F.size("cut") + 4)).first()[0] or 0  # an id and a version are as large as four numbers
    # The input stays in one column, so that its names cannot clash with others.
    rows = docs.drop("n_removed_lines").select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("version"))
    joined = rows.join(F.broadcast(cut) if n_lines <= BROADCAST_LINES else cut, same, "left")

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("cut"))
        return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")

    text = F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(bound(F.split("row.text", "\n"), rest))
    removed = F.coalesce(F.size("cut"), F.lit(0)).cast("bigint").alias("n_removed_lines")
    return joined.select(F.col("row").withField("text", text).alias("row"), removed).select("row.*", "n_removed_lines")


def cleaned_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text without repeated passages, and n_removed_lines of every document."""
    return without_repeated_lines(docs.select("doc_id", "text"))


def keep_new_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut, without those of which nothing is left."""
    out = without_repeated_lines(docs).where(r"n_removed_lines = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    return out.select(*docs.columns)
