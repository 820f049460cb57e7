"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document.  The ledger keeps the measurements and one
bit for each failed rule; a policy is a set of bits, so verdicts under any policy, and what
each rule changes, follow from the ledger without reading a text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WINDOW = 5

# Bit number -> (name, condition that fails a document).
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 10"),
    ("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("word_length", "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 15 * n_words)"),
    ("repeated_lines", "n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines"),
    ("capitals", "n_capitals >= 20 AND 10 * n_capitals > 3 * word_chars"),
)

# Each version of the policy names the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols"),
    "v2": ("few_words", "repeated_phrases", "symbols", "word_length", "repeated_lines", "capitals"),
}


def policy_mask(version: str) -> int:
    """The failure bits that a policy counts."""
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in POLICIES[version])


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found at least twice in the text."""

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[hashes[i + k] for k in range(WINDOW)])
        )

    def covered(places: Column) -> Column:
        # Each repeated window adds the words up to the next one, five at most.
        steps = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeats(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def shared(rows: Column) -> Column:
            same = F.filter(rows, lambda r, k: F.get(rows, k + 1)["h"].eqNullSafe(r["h"]) | F.get(rows, k - 1)["h"].eqNullSafe(r["h"]))
            return bound(F.array_sort(F.transform(same, lambda r: r["i"])), covered)

        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(bound(placed, shared))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(bound(hashes, lambda h: bound(windows(h), repeats)))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements of every text; null counts as empty."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bound(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")
        ),
    )
    line_counts = bound(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    out = text.select(
        "doc_id",
        counts.alias("_w"),
        line_counts.alias("_l"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[A-ZÀ-ÖØ-Þ]")).alias("n_capitals"),
    )
    names = {"n_words": "_w.n_words", "word_chars": "_w.word_chars", "n_symbols": "n_symbols", "n_lines": "_l.n"}
    names |= {"n_dup_lines": "_l.dup", "n_repeat_words": "_w.n_repeat_words", "n_capitals": "n_capitals"}
    return out.select("doc_id", *[F.col(v).cast("bigint").alias(k) for k, v in names.items()])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and its failure bits in ``failed``.

    Null and empty texts measure zero and fail for their few words.  Repeated rows are
    measured alike and stay; only ``doc_id`` and ``text`` are read.
    """
    bits = [F.when(F.expr(condition), 1 << bit).otherwise(0) for bit, (_, condition) in enumerate(RULES)]
    failed = bits[0]
    for one in bits[1:]:
        failed = failed.bitwiseOR(one)
    return measured(docs).withColumn("failed", failed)


def verdicts(ledger: DataFrame, version: str = "v2") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept`` under a policy."""
    base, own = policy_mask("base"), policy_mask("base") | policy_mask(version)
    return ledger.withColumns(
        {"base_failed": F.col("failed").bitwiseAND(base) != 0, "kept": F.col("failed").bitwiseAND(own) == 0}
    )


def ablations(ledger: DataFrame, version: str = "v2") -> DataFrame:
    """For each rule of a policy: documents that fail it, and those kept if it were dropped."""
    mask = policy_mask(version)
    names = [(bit, name) for bit, (name, _) in enumerate(RULES) if mask >> bit & 1]
    counts = ledger.select(F.col("failed").bitwiseAND(mask).alias("bits")).groupBy("bits").count()
    rule = F.explode(F.array(*[F.struct(F.lit(1 << bit).alias("bit"), F.lit(name).alias("rule")) for bit, name in names]))
    rows = counts.select("bits", "count", rule.alias("r"))
    return rows.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failing_only_this"),
    )


def document_verdicts(docs: DataFrame) -> DataFrame:
    """Measurements, failure bits and verdict of every document under the newest policy."""
    return verdicts(rule_ledger(docs))
