"""Text quality by modified Kneser-Ney n-gram models of trusted documents.

One model judges spelling: it predicts each character class from the three before it.
Another judges word order: it predicts each word from the one before it, and adds how much
likelier or less likely that makes the word than it is by itself.  Counts are added up
in Spark, sharded by n-gram, and joined with the totals of their contexts and with the
continuation counts of shorter n-grams (S. F. Chen and J. Goodman, "An empirical study of
smoothing techniques for language modeling", 1998).  With 64 classes the spelling model can
hold at most 64^4 n-grams, whatever the corpus, so it is small enough to broadcast.  The word
model grows with the trusted texts; it stays sharded.  Its most frequent part is broadcast, with
a bit map of the rest, so that only words that may count are joined with it.

A document is rejected when its spelling or its word order is less likely than that of nearly
all trusted documents of its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.config import passing_tables
from dimloom.llm.frames import counted_side, settled, without_ids
from dimloom.llm.words import row_blocks, text_buffer, word_blocks

ORDER = 4
BITS = 6
TRUSTED_QUANTILE = 0.995
# Short texts are drawn towards the model's mean by this many characters.
PRIOR_CHARACTERS = 60
# Word pairs are counted and weighed in this many parts, one after another, to hold less on disk at once.
PARTS = 4
# So many of the most frequent word pairs and first words of a part are broadcast; a bit map stands for the rest.
FREQUENT = 500_000
MAP_BITS = 26


def _character_classes() -> np.ndarray:
    """The class of each UTF-8 byte: letters apart, other characters by kind."""
    kinds = {" ": 29, "\n": 30, ".": 31, ",": 32}
    out = np.full(256, 34, dtype=np.int64)  # symbols and control characters
    for byte in range(256):
        letter = chr(byte)
        if byte >= 0xC0:
            out[byte] = 51 + byte % 8
        elif byte >= 0x80:
            out[byte] = 35 + byte % 16
        elif letter.islower():
            out[byte] = 1 + byte - ord("a")
        elif letter.isupper():
            out[byte] = 27
        elif letter.isdigit():
            out[byte] = 28
        elif letter in "?!'\"-():;":
            out[byte] = 33
        out[byte] = kinds.get(letter, out[byte])
    return out


_CLASSES = _character_classes()


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte; class 0 stands before the start of a text."""
    classes = _CLASSES[data]
    keys = classes.copy()
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER):
        before = np.zeros_like(classes)
        before[back:] = classes[:-back]
        before[place < back] = 0
        keys |= before << (BITS * back)
    return keys


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, totals = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        data, at = text_buffer(batch.column(0))
        for first, last in row_blocks(at):
            own = at[first : last + 1]
            found, n = np.unique(_ngrams(data[own[0] : own[-1]], own - own[0]), return_counts=True)
            merged, place = np.unique(np.concatenate([keys, found]), return_inverse=True)
            added = np.zeros(len(merged), dtype=np.int64)
            added[place[: len(keys)]] = totals
            added[place[len(keys) :]] += n
            keys, totals = merged, added
    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(totals)], names=["ngram", "n"])


def _discount(counts: DataFrame) -> Column:
    """What Kneser-Ney smoothing takes from the count ``n`` of an n-gram."""
    seen = {r["n"]: r["k"] for r in counts.where("n <= 4").groupBy("n").agg(F.count(F.lit(1)).alias("k")).collect()}
    once, twice = seen.get(1, 0), seen.get(2, 0)
    scale = once / (once + 2 * twice) if once else 0.5
    cuts = [min(max(k - (k + 1) * scale * seen.get(k + 1, 0) / seen[k], 0.1), k - 0.05) if seen.get(k) else 0.5 for k in (1, 2, 3)]
    return F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])


def _discounted(counts: DataFrame, context: Column, cut: Column, *kept: str) -> tuple[DataFrame, DataFrame]:
    """Kneser-Ney parts of one order: (context, ngram, p) of seen n-grams and (context, rest, total) of contexts.

    ``p`` is the discounted share of the n-gram in its context; ``rest`` is the
    weight that the context leaves to the next shorter order.  The first part has the
    columns ``kept`` of the counts as well.
    """
    parts = counts.select("ngram", "n", *kept, context.alias("context"), cut.alias("cut"))
    totals = parts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("cuts"))
    share = parts.join(totals, "context").select("context", "ngram", *kept, ((F.col("n") - F.col("cut")) / F.col("total")).alias("p"))
    return share, totals.select("context", (F.col("cuts") / F.col("total")).alias("rest"), "total")


class KneserNey:
    """Log probabilities of all n-grams, expanded from the seen ones."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels  # from single classes upwards
        self.table: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return {"levels": self.levels, "table": None}

    def logs(self) -> np.ndarray:
        if self.table is None:
            size = 1 << BITS
            p = np.full(size, 1 / size, dtype=np.float32)
            for order, (ngrams, shares, contexts, rests) in enumerate(self.levels):
                rest = np.ones(size**order, dtype=np.float32)
                rest[contexts] = rests
                # An n-gram's shorter form drops its first class: the lower table repeats for each first class.
                lower = p.reshape(-1, size) if order else p.reshape(1, size)
                p = (rest.reshape(-1, len(lower), 1) * lower).reshape(-1)
                p[ngrams] += shares.astype(np.float32)
            self.table = np.log(np.maximum(p, 1e-9, out=p), out=p)
        return self.table

    def surprise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Negative log likelihood and length in bytes of each text."""
        logs, data_at = self.logs(), text_buffer(texts)
        data, at = data_at
        out = np.zeros(len(texts))
        for first, last in row_blocks(at):
            own = at[first : last + 1] - at[first]
            scores = logs[_ngrams(data[at[first] : at[last]], own)].astype(np.float64)
            sums = np.concatenate([[0.0], np.cumsum(scores)])
            out[first:last] = sums[own[:-1]] - sums[own[1:]]
        return out, np.diff(at)


def train(trusted: DataFrame) -> KneserNey:
    """The model of the trusted texts, from counts over all of them."""
    counts = trusted.select("text").where("text IS NOT NULL").mapInArrow(_counted, "ngram bigint, n bigint")
    counts = settled(counts.groupBy("ngram").agg(F.sum("n").alias("n")))
    levels = []
    for order in range(ORDER, 0, -1):
        share, rest = (df.toPandas() for df in _discounted(counts, F.shiftright("ngram", BITS), _discount(counts)))
        levels.append((share["ngram"].to_numpy(), share["p"].to_numpy(), rest["context"].to_numpy(), rest["rest"].to_numpy()))
        shorter = F.col("ngram").bitwiseAND((1 << BITS * (order - 1)) - 1)
        counts = settled(counts.groupBy(shorter.alias("ngram")).agg(F.count(F.lit(1)).alias("n"))) if order > 1 else counts
    return KneserNey(levels[::-1])


def surprise(text: Column, model: KneserNey, docs: DataFrame) -> Column:
    """Struct of a text's negative log likelihood and its length in bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        loss, size = shared.value.surprise(texts)
        return pa.StructArray.from_arrays([pa.array(loss), pa.array(size.astype(np.int64))], names=["loss", "size"])

    return F.arrow_udf(run, "struct<loss: double, size: bigint>")(text)


def _word_pairs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row of a block, then row in the block and both words of all neighbouring words."""
    for block in word_blocks(texts):
        rows = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
        inside = rows[1:] == rows[:-1]
        words = block.hashes.view(np.int64)
        yield block.first_row, rows[:-1][inside], words[:-1][inside], words[1:][inside]


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for two words, the same as ``PAIR_KEY`` gives."""
    word = word.view(np.uint64)
    return before ^ ((word << np.uint64(1)) | (word >> np.uint64(63))).view(np.int64)


PAIR_KEY = "before ^ (shiftleft(word, 1) | shiftrightunsigned(word, 63))"


def _counted_pairs(part: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a batch has each word pair whose first word belongs to the part."""
    for batch in batches:
        found = [(before[own], word[own]) for _, _, before, word in _word_pairs(batch.column(0)) for own in [before % PARTS == part]]
        if found:
            before, word = (np.concatenate(x) for x in zip(*found))
            _, at, n = np.unique(_pair_keys(before, word), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (before[at], word[at], n)], names=["before", "word", "n"])


def word_weights(trusted: DataFrame, store: Callable[[DataFrame], DataFrame]) -> Iterator[DataFrame]:
    """(ngram, weight, total) of the word pairs and first words of all trusted texts, part by part.

    The weights of a text's pairs and first words add up to the log of how much likelier its
    words are after one another than each by itself.  What was never seen weighs nothing.
    """
    texts = trusted.select("text").where("text IS NOT NULL")
    parts = []
    for part in range(PARTS):
        counts = texts.mapInArrow(partial(_counted_pairs, part), "before bigint, word bigint, n bigint")
        parts.append(store(counts.groupBy("before", "word").agg(F.sum("n").alias("n"))))
    pairs = reduce(DataFrame.union, parts)
    cut = _discount(pairs)
    alone = store(pairs.groupBy("word").agg((F.count(F.lit(1)) / F.lit(max(pairs.count(), 1))).alias("alone")))
    for counts in parts:
        counts = counts.select("before", "word", "n", F.expr(PAIR_KEY).alias("ngram"), F.col("n").alias("seen"))
        share, rest = _discounted(counts, F.col("before"), cut, "word", "seen")
        seen = share.join(rest, "context").join(alone, "word")
        gain = F.log1p(F.col("p") / (F.col("rest") * F.col("alone")))
        contexts = rest.select(F.col("context").alias("ngram"), F.log("rest").alias("weight"), "total")
        yield seen.select("ngram", gain.alias("weight"), F.col("seen").alias("total")).unionByName(contexts)


class FrequentWeights(NamedTuple):
    """The weights of the most frequent n-grams, by n-gram, and bit maps of all that were seen once or again."""

    ngrams: np.ndarray
    weights: np.ndarray
    totals: np.ndarray
    seen: np.ndarray
    again: np.ndarray


def _frequent(weights: DataFrame) -> tuple[FrequentWeights, int]:
    """The broadcast part of the weights, and the total from which n-grams belong to it."""
    sizes = weights.groupBy(F.least("total", F.lit(10_000)).alias("total")).count().orderBy(F.desc("total")).collect()
    least, size = 10_001, 0
    for row in sizes:
        size += row["count"]
        if size > FREQUENT:
            break
        least = row["total"]
    top = weights.where(F.col("total") >= least).toArrow()
    ngrams, values, totals = (top.column(x).to_numpy() for x in ("ngram", "weight", "total"))
    order = np.argsort(ngrams)

    bit = F.expr("shiftleft(1L, cast(ngram & 63 AS int))")
    place = F.shiftright("ngram", 6).bitwiseAND((1 << MAP_BITS - 6) - 1).cast("int")
    bits = weights.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("seen"), F.bit_or(F.when(F.col("total") > 1, bit)).alias("again"))
    bits = bits.select("place", "seen", F.coalesce("again", F.lit(0)).alias("again")).toArrow()
    maps = np.zeros((2, 1 << MAP_BITS - 6), dtype=np.int64)
    for own, column in zip(maps, ("seen", "again")):
        own[bits.column("place").to_numpy()] = bits.column(column).to_numpy()
    return FrequentWeights(ngrams[order], values[order], totals[order], *maps), least


def _weighed_texts(part: int, shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The gain of each text from a part's frequent n-grams, and how often it has each other one that may count.

    An n-gram seen once counts for no trusted text, as only the text itself can have it.
    """
    known = shared.value
    for batch in batches:
        versions, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
        for first, rows, before, word in _word_pairs(batch.column(0)):
            own = before % PARTS == part
            rows, before, word = rows[own], before[own], word[own]
            rows, ngrams = np.concatenate([rows, rows]), np.concatenate([before, _pair_keys(before, word)])
            place, bit = (ngrams >> 6) & (len(known.seen) - 1), ngrams & 63
            bits = np.where(copies[rows + first] > 0, known.again[place], known.seen[place])
            may = (bits >> bit) & 1 == 1
            rows, ngrams = rows[may], ngrams[may]
            order = np.lexsort((ngrams, rows))
            rows, ngrams = rows[order], ngrams[order]
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (rows[1:] != rows[:-1]) | (ngrams[1:] != ngrams[:-1])
            at = np.flatnonzero(new)
            n, rows, ngrams = np.diff(np.append(at, len(new))), rows[at] + first, ngrams[at]
            own = n * copies[rows]

            found = np.searchsorted(known.ngrams, ngrams)
            hit = np.zeros(len(ngrams), dtype=bool)
            inside = found < len(known.ngrams)
            hit[inside] = known.ngrams[found[inside]] == ngrams[inside]
            counts = np.flatnonzero(hit)
            counts = counts[known.totals[found[counts]] > own[counts]]
            texts, text = np.unique(rows[counts], return_inverse=True)
            gains = np.bincount(text, known.weights[found[counts]] * n[counts], len(texts))

            # A sum needs no weight; the text's own hash spreads these rows over the tasks of the join.
            columns = [np.concatenate(x) for x in (
                (versions[rows[~hit]], versions[texts]),
                (ngrams[~hit], versions[texts]),
                (n[~hit].astype(np.int32), np.zeros(len(texts), np.int32)),
                (own[~hit].astype(np.int64), np.zeros(len(texts), np.int64)),
            )]
            gain = pa.array(np.concatenate([np.zeros(np.sum(~hit)), gains]))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), gain], names=["version", "ngram", "n", "own", "known"])


def _part_gains(texts: DataFrame, part: int, weights: DataFrame) -> DataFrame:
    """(version, gain) of the texts from the weights of one part."""
    known, least = _frequent(weights)
    shared = texts.sparkSession.sparkContext.broadcast(known)
    counts = texts.mapInArrow(partial(_weighed_texts, part, shared), "version bigint, ngram bigint, n int, own bigint, known double")
    found = counts.join(weights.where(F.col("total") < least), "ngram", "left")
    gain = F.col("known") + F.when(F.col("total") > F.col("own"), F.col("weight") * F.col("n")).otherwise(0.0)
    gains = settled(found.groupBy("version").agg(F.sum(gain).alias("gain")))
    shared.destroy()
    return gains


def word_order_gains(rows: DataFrame) -> DataFrame:
    """(version, gain) by text: how much likelier the word order of other trusted texts makes it.

    ``rows`` has text, _trusted and version, a hash of the text.  What only the text itself and
    its copies have brought into the model does not count, so that trusted texts are judged
    like new ones.
    """
    texts = rows.where("text IS NOT NULL")
    copies = texts.groupBy("version").agg(F.count(F.lit(1)).alias("_rows"), F.count("_trusted").alias("_copies"))
    copies = settled(copies)
    own = counted_side(copies.where("_copies > 0").select("version", "_copies"))
    texts = texts.join(own, "version", "left").select("text", "version", F.coalesce("_copies", F.lit(0)).alias("copies"))
    sums = []
    with passing_tables(rows.sparkSession) as store:
        for part, weights in enumerate(word_weights(rows.where("_trusted"), store)):
            with passing_tables(rows.sparkSession) as store_part:
                sums.append(_part_gains(texts, part, store_part(weights)))
    sums = reduce(DataFrame.union, sums).groupBy("version").agg(F.sum("gain").alias("gain"))
    # Equal texts have added up to one sum.
    return sums.join(copies, "version").select("version", (F.col("gain") / F.col("_rows")).alias("gain"))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Verdict of every document, with the perplexity of its spelling and of its word order.

    The columns are doc_id, lang, perplexity, threshold, order_perplexity, order_threshold and
    kept.  A document is kept when neither perplexity exceeds its threshold.
    Trusted documents are those that ``labels`` (doc_id, quality, toxic) marks as good
    and not toxic; null marks count as neither.  The thresholds are the 99.5 per cent
    quantiles of the trusted documents of the same language, or of all trusted documents
    where the language is null or has none.  Texts that are null or empty have no perplexity and are
    not kept.  Without trusted documents nothing can be judged, and all others are kept.
    Repeated rows are judged alike; further columns are not read.
    """
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
    good = counted_side(settled(good.withColumn("_trusted", F.lit(True))))
    rows = docs.select("doc_id", "text", "lang", F.xxhash64("text").alias("version")).join(good, "doc_id", "left")
    model = train(rows.where("_trusted"))

    scored = rows.select("doc_id", "lang", "_trusted", "version", surprise(F.col("text"), model, docs).alias("_s"))
    gains = counted_side(settled(word_order_gains(rows)))
    scored = scored.select("doc_id", "lang", "_trusted", "version", "_s.*").join(gains, "version", "left")
    scored = settled(scored.withColumn("order_loss", -F.coalesce("gain", F.lit(0.0))).drop("version", "gain"))
    means = scored.where("_trusted").agg(*[(F.sum(x) / F.sum("size")).alias(x) for x in ("loss", "order_loss")]).first()

    def smooth(loss: str) -> Column:
        mean = (F.col(loss) + PRIOR_CHARACTERS * (means[loss] or 0.0)) / (F.col("size") + PRIOR_CHARACTERS)
        return F.when(F.col("size") > 0, F.exp(mean))

    scored = scored.withColumns({"perplexity": smooth("loss"), "order_perplexity": smooth("order_loss")})

    trusted = scored.where("_trusted AND size > 0")
    limits = {"threshold": "perplexity", "order_threshold": "order_perplexity"}
    bounds = [F.percentile_approx(x, TRUSTED_QUANTILE, 10_000).alias(f"_{limit}") for limit, x in limits.items()]
    overall = trusted.agg(*bounds).first()
    # One row a language: broadcast, so that the documents of a common language do not meet in one task.
    by_lang = counted_side(settled(trusted.groupBy(F.col("lang").alias("_lang")).agg(*bounds)))
    out = scored.join(by_lang, F.col("lang") == F.col("_lang"), "left")
    out = out.withColumns({x: F.coalesce(f"_{x}", F.lit(overall[f"_{x}"]).cast("double")) for x in limits})
    kept = F.col("size") > 0
    for limit, x in limits.items():
        kept &= F.coalesce(F.col(x) <= F.col(limit), F.lit(True))
    return out.select("doc_id", "lang", "perplexity", "threshold", "order_perplexity", "order_threshold", kept.alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality model accepts, all columns kept."""
    return without_ids(docs, document_quality(docs, labels).where("NOT kept").select("doc_id"))
