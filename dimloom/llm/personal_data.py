"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Generators propose spans with high recall.  Proposals in the standard format that pass its
checks always count.  Others, such as phone numbers without a country code or spelled-out
e-mail addresses, are judged by boosted trees over features of their format and context, with
a threshold calibrated for precision.  The trees learn from standard proposals that pass or
fail their checks, and are applied as SQL expressions, so texts never leave the row they are in.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.frames import settled
from dimloom.llm.quality_rules import bound

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 5_000  # expected number of documents that the trees learn from
TREES, DEPTH = 8, 3
PRECISION = 0.98

# Standard formats.  Possessive runs keep the time linear on long texts.
_LOCAL = "[A-Za-z0-9._%+-]"
STANDARD = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser formats: spelled-out addresses, and national numbers that are not dates.
LOOSE = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++",
    "phone": r"(?<![\w+.,:/=-])(?!(?:19|20)[0-9]{2}[/-])\(?[0-9]{2,5}\)?(?:[ /-]{1,2}\(?[0-9]{2,5}\)?){2,5}(?![\w.,:/=-]*[0-9])",
}
_NEEDED = {"email": "@", "ip": ".", "phone": "+"}
_CUES = r"(?i)(tel|phone|fon|call|mobile|fax|mail|contact|card|visa|addr|ip)\W*$"
_SPAN = "array<struct<kind: string, start: int, end: int, hit: string, before: string, after: string>>"


def _found(text: Column, kind: str, pattern: str) -> Column:
    """All matches with their code-point spans and up to 12 characters around them."""

    def placed(hits: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        first = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("out"))

        def walked(between: Column) -> Column:
            def step(state: Column, i: Column) -> Column:
                start = state["at"] + F.length(between[i])
                end = start + F.length(hits[i])
                span = F.struct(
                    F.lit(kind).alias("kind"),
                    start.alias("start"),
                    end.alias("end"),
                    hits[i].alias("hit"),
                    F.right(between[i], F.lit(12)).alias("before"),
                    F.left(between[i + 1], F.lit(12)).alias("after"),
                )
                return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

            return F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), first, step)["out"]

        return F.when(F.size(hits) == 0, F.array().cast(_SPAN)).otherwise(bound(gaps, walked))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def proposals(text: Column, formats: dict[str, str]) -> Column:
    """The spans that the generators propose, kind by kind."""
    parts = []
    for kind, pattern in formats.items():
        found = _found(text, kind, pattern)
        needed = _NEEDED.get(kind) if formats is STANDARD else None
        parts.append(F.when(F.contains(text, F.lit(needed)), found).otherwise(F.array().cast(_SPAN)) if needed else found)
    return F.concat(*parts)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    """Whether the digits pass the Luhn check."""

    def total(digits: Column) -> Column:
        def value(i: Column) -> Column:
            d = F.substring(digits, i, F.lit(1)).cast("int")
            return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + value(i))

    return bound(F.reverse(_digits(hit)), total) % 10 == 0


def valid(span: Column) -> Column:
    """Whether a standard proposal passes the checks of its kind."""
    hit, count = span["hit"], F.length(_digits(span["hit"]))
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(span["kind"] == "email", True)
        .when(span["kind"] == "ip", hit.rlike(rf"^{part}(\.{part}){{3}}$"))
        .when(span["kind"] == "card", F.when(count.between(16, 19), _luhn(hit)).otherwise(False))
        .otherwise(count.between(8, 15))
    )


def features(span: Column) -> Column:
    """Format and context of a proposal as numbers."""
    hit = span["hit"]
    flags = [span["kind"] == kind for kind in KINDS]
    flags += [span["before"].rlike(r"[\p{L}\p{N}]$"), span["after"].rlike(r"^[\p{L}\p{N}]"), span["before"].rlike(_CUES)]
    card = F.when((span["kind"] == "card") & (F.length(hit) < 60), _luhn(hit)).otherwise(False)
    counts = [F.length(hit), F.length(_digits(hit)), F.regexp_count(hit, F.lit("[^A-Za-z0-9]+"))]
    return F.array(*[F.when(flag, 1.0).otherwise(0.0) for flag in [*flags, card]], *[c.cast("double") for c in counts])


def _tree(node, values: Column) -> Column:
    """A decision tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = _tree(node.leftChild(), values), _tree(node.rightChild(), values)
    return F.when(values[split.featureIndex()] <= float(split.threshold()), left).otherwise(right)


def margin(model: GBTClassificationModel, values: Column) -> Column:
    """The summed vote of the boosted trees; above zero is more likely personal than not."""
    votes = [_tree(t._java_obj.rootNode(), values) * float(w) for t, w in zip(model.trees, model.treeWeights)]
    return sum(votes[1:], votes[0])


def train(docs: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees and their threshold, or nothing when the sample shows only one outcome."""
    share = min(TRAINING_DOCUMENTS / max(docs.count(), 1), 1.0)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = sample.select("doc_id", F.explode(proposals(F.col("text"), STANDARD)).alias("s"))
    rows = settled(rows.select("doc_id", features(F.col("s")).alias("x"), F.when(valid(F.col("s")), 1.0).otherwise(0.0).alias("label")))
    rows = rows.withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0)
    if rows.where("NOT held").select("label").distinct().count() < 2:
        return None
    learner = GBTClassifier(featuresCol="v", maxIter=TREES, maxDepth=DEPTH, seed=1)
    model = learner.fit(rows.where("NOT held").select(array_to_vector("x").alias("v"), "label"))
    # The lowest threshold above which held-out proposals are precise enough.
    scores = rows.where("held").select(F.round(margin(model, F.col("x")), 2).alias("m"), "label")
    steps = scores.groupBy("m").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("m")).collect()
    limit, good, n = 0.0, 0.0, 0
    for step in steps:
        good, n = good + step["good"], n + step["n"]
        if good >= PRECISION * n:
            limit = step["m"]
    return model, max(limit, 0.0) - 0.005


def personal_spans(docs: DataFrame) -> DataFrame:
    """All personal data of every text: doc_id, ``base`` and ``spans``.

    Both are arrays of (kind, start, end, hit, ...) in code points, end exclusive, ordered by
    kind and start.  ``base`` holds the standard formats that pass their checks, ``spans``
    these and what the trees add without overlapping them.  Null and empty texts have none.
    Repeated rows stay; only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    trained = train(docs)
    base = F.filter(proposals(F.col("text"), STANDARD), valid)
    out = docs.select("doc_id", base.alias("base"), proposals(F.col("text"), LOOSE).alias("loose"))
    if trained is None:
        return out.select("doc_id", "base", F.col("base").alias("spans"))
    model, limit = trained

    def accepted(span: Column) -> Column:
        digits = F.length(_digits(span["hit"]))
        apart = ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        plausible = (span["kind"] != "phone") | digits.between(8, 15)
        return apart & plausible & bound(features(span), lambda x: margin(model, x) >= limit)

    order = {kind: i for i, kind in enumerate(KINDS)}
    rank = F.create_map(*[F.lit(v) for pair in order.items() for v in pair])
    merged = F.transform(F.concat("base", F.filter("loose", accepted)), lambda s: F.struct(rank[s["kind"]].alias("r"), s["start"].alias("at"), s.alias("s")))
    spans = F.when(F.size("loose") == 0, F.col("base")).otherwise(F.transform(F.array_sort(merged), lambda m: m["s"]))
    return out.select("doc_id", "base", spans.alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digests(docs: DataFrame) -> DataFrame:
    """Counts of each standard kind, a SHA-256 digest of their spans, and all spans as text."""
    found = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(found, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return personal_spans(docs).select(
        "doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )
