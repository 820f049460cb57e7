"""Phrases whose words stand together more often than the counts of their parts suggest.

Each task indexes shards of its texts and counts the phrases in them; Spark sums the counts
over all shards.  A phrase is frequent only if the phrases inside it are, so each length is
counted after the one below, and only where both shorter phrases are frequent.  What is
frequent goes back to the tasks as a bitmap of fixed size.  Once a corpus fills it, it lets
more rare phrases through; the last pass counts all that remain exactly and drops the rare
ones after the sum, so results do not change.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.frames import settled
from dimloom.llm.phrase_index import GAP, Phrases, phrases
from dimloom.llm.words import mix, word_blocks

LONGEST = 4
MIN_COUNT = 30
REPORTED = 2000
SHARD_WORDS = 1_000_000
SIEVE_BITS = 1 << 26  # eight megabytes
HASH_BITS = 42  # of a counted phrase; the bitmap needs no more, and short hashes shuffle less

PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
BREAKS = PIECE_ENDS | np.isin(np.arange(256), [9, 32])


class Shard:
    """The words of some texts: their hashes by language, and whether each begins a piece of text."""

    def __init__(self):
        self.blocks: list = []
        self.size = 0

    def add(self, block, languages: np.ndarray) -> None:
        words = np.diff(block.offsets)
        hashes = mix(block.hashes + np.repeat(languages, words))
        ends = np.concatenate([[0], np.cumsum(PIECE_ENDS[block.data])])[block.starts]
        begins = np.ones(len(hashes), dtype=bool)
        begins[1:] = ends[1:] != ends[:-1]
        begins[block.offsets[:-1][words > 0]] = True
        self.blocks.append((block, hashes, begins, np.repeat(languages, words)))
        self.size += len(hashes)

    def hashes(self) -> np.ndarray:
        return np.concatenate([b[1] for b in self.blocks])

    def begins(self) -> np.ndarray:
        return np.concatenate([b[2] for b in self.blocks])

    def languages(self) -> np.ndarray:
        return np.concatenate([b[3] for b in self.blocks])

    def words(self, places: np.ndarray) -> pa.Array:
        """The text of the words at some places, with ASCII letters in lower case."""
        sizes = np.cumsum([0, *[len(b[1]) for b in self.blocks]])
        order = np.argsort(places)
        out = []
        for (block, *_), low, high in zip(self.blocks, sizes, sizes[1:]):
            own = places[order[slice(*np.searchsorted(places[order], [low, high]))]] - low
            out += [block.data[a:b].tobytes().decode() for a, b in zip(block.starts[own].tolist(), block.ends[own].tolist())]
        back = np.empty(len(order), dtype=np.int64)
        back[order] = np.arange(len(order))
        return pc.ascii_lower(pa.array(out, pa.string())).take(pa.array(back))


def _language_hash(name: str) -> int:
    return zlib.crc32(name.encode()) << 32


def _by_shard(docs: DataFrame, count: Callable[[Shard, dict], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``count`` finds in each shard of about SHARD_WORDS words; a longer text is one shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, names = Shard(), {}
        for batch in batches:
            own = batch.column("lang").to_pylist()
            names |= {_language_hash(name): name for name in set(own)}
            languages = np.array([_language_hash(name) for name in own], dtype=np.uint64)
            for block in word_blocks(batch.column("text"), BREAKS):
                shard.add(block, languages[block.first_row : block.first_row + len(block.offsets) - 1])
                if shard.size >= SHARD_WORDS:
                    yield count(shard, names)
                    shard = Shard()
        if shard.size:
            yield count(shard, names)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, schema)


def _joined(hashes: np.ndarray) -> np.ndarray:
    """One hash for the word hashes in each row."""
    out = hashes[:, 0]
    for column in hashes.T[1:]:
        out = mix(out * np.uint64(3) + column)
    return out


def _passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes % np.uint64(SIEVE_BITS)
    return (sieve[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _sieve(counts: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap of the hashes that occur at least ``min_count`` times over all shards."""
    frequent = counts.groupBy("hash").agg(F.sum("count").alias("f")).where(F.col("f") >= min_count)
    slot = F.pmod("hash", F.lit(SIEVE_BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(hash, {SIEVE_BITS}) & 63 as int))")
    words = frequent.select(F.shiftright(slot, 6).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found = words.toArrow()
    sieve = np.zeros(SIEVE_BITS // 64, dtype=np.uint64)
    sieve[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint64)
    return sieve


def _hash_counts(hashes: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"hash": pa.array((hashes & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)), "count": pa.array(count.astype(np.int64))})


def _frequent_phrases(shard: Shard, sieves: list[np.ndarray], longest: int) -> tuple[np.ndarray, np.ndarray, list[Phrases]]:
    """Phrases of a shard that pass the sieve of their length, or hold only such phrases where it is not made yet.

    Word numbers count from 1; also given are the hash of each and a place where it stands.
    """
    hashes, linked = shard.hashes(), ~shard.begins()
    common = _passes(sieves[0], hashes)
    linked &= common
    linked[1:] &= common[:-1]
    if len(sieves) > 1:
        linked[1:] &= _passes(sieves[1], _joined(np.column_stack([hashes[:-1], hashes[1:]])))
    # Words without a link to a neighbour are in no phrase.
    within = linked.copy()
    within[:-1] |= linked[1:]
    hashes, linked = hashes[within], linked[within]
    known, first, numbers = np.unique(hashes, return_index=True, return_inverse=True)
    text = np.full(len(hashes) + int((~linked).sum()) + 1, GAP, dtype=np.int64)
    text[np.arange(len(hashes)) + np.cumsum(~linked)] = numbers + 1

    def keep(words: np.ndarray) -> np.ndarray:
        size, own = words.shape[1], known[words - 1]
        if size <= len(sieves):
            return _passes(sieves[size - 1], _joined(own))
        return _passes(sieves[size - 2], _joined(own[:, :-1])) & _passes(sieves[size - 2], _joined(own[:, 1:]))

    return known, np.flatnonzero(within)[first], phrases(text, longest, keep)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """(lang, size, phrase, f) for all words and phrases that occur ``min_count`` times in a language.

    The row of size 0 has the number of all words of the language.
    """
    sieves: list = []

    def count_hashes(shard: Shard, names: dict) -> pa.RecordBatch:
        if not sieves:
            return _hash_counts(*np.unique(shard.hashes(), return_counts=True))
        known, _, levels = _frequent_phrases(shard, [s.value for s in sieves], len(sieves) + 1)
        return _hash_counts(_joined(known[levels[-1].words - 1]), levels[-1].count)

    for _ in range(longest):
        counts = _by_shard(docs, count_hashes, "hash bigint, count bigint")
        sieves.append(docs.sparkSession.sparkContext.broadcast(_sieve(counts, min_count)))

    def count_phrases(shard: Shard, names: dict) -> pa.RecordBatch:
        masks = [s.value for s in sieves]
        languages = shard.languages()
        known, first, count = np.unique(shard.hashes(), return_index=True, return_counts=True)
        common = _passes(masks[0], known)
        totals = np.unique(languages, return_counts=True)
        sizes = [np.zeros(len(totals[0])), np.ones(int(common.sum()))]
        owners, found = [totals[0], languages[first[common]]], [totals[1], count[common]]
        texts = [pa.array([""] * len(totals[0]), pa.string()), shard.words(first[common])]
        _, places, levels = _frequent_phrases(shard, masks, longest)
        words = shard.words(places)
        for level in levels:
            if len(level.count):
                columns = [words.take(pa.array(c - 1)) for c in level.words.T]
                sizes.append(np.full(len(level.count), len(columns)))
                owners.append(languages[places[level.words[:, 0] - 1]])
                found.append(level.count)
                texts.append(pc.binary_join_element_wise(*columns, " "))
        return pa.RecordBatch.from_pydict(
            {
                "lang": pa.array([names[h] for h in np.concatenate(owners).tolist()], pa.string()),
                "size": pa.array(np.concatenate(sizes).astype(np.int32)),
                "phrase": pa.concat_arrays(texts),
                "count": pa.array(np.concatenate(found).astype(np.int64)),
            }
        )

    found = _by_shard(docs, count_phrases, "lang string, size int, phrase string, count bigint")
    counts = found.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("f"))
    return settled(counts.where((F.col("size") == 0) | (F.col("f") >= min_count)))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, share: int = 80, limit: int = REPORTED) -> DataFrame:
    """The ``limit`` phrases of each language that hold together best.

    ``a`` counts the phrase and ``l`` and ``r`` the two parts of its weakest cut, ``n`` all
    words of the language; ``score`` is 2,000,000 a / (l + r), rounded down.  A phrase that
    stands inside a longer one in ``share`` percent of its places is left out.  Upper and
    lower case of ASCII letters are the same; phrases end at punctuation and line ends.  A
    null language is ``und``; null and empty texts, and an empty table, have no phrases.
    Repeated rows count each time; further columns are not read.
    """
    counts = phrase_counts(docs, min_count)
    candidates = counts.where(F.col("size") > 1).withColumnRenamed("f", "a")
    parts = counts.where((F.col("size") > 0) & (F.col("size") < LONGEST))
    first = parts.select(F.col("lang").alias("_ll"), F.col("phrase").alias("_left"), F.col("f").alias("l"))
    last = parts.select(F.col("lang").alias("_rl"), F.col("phrase").alias("_right"), F.col("f").alias("r"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("_head", F.expr("substring_index(phrase, ' ', k)")).withColumn("_tail", F.expr("substring_index(phrase, ' ', k - size)"))
    cuts = cuts.join(first, (F.col("lang") == F.col("_ll")) & (F.col("_head") == F.col("_left")))
    cuts = cuts.join(last, (F.col("lang") == F.col("_rl")) & (F.col("_tail") == F.col("_right")))
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (l + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")
    # The counts of phrases one word longer suffice: no phrase around them is more frequent.
    ends = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    around = candidates.where(F.col("size") > 2).select("lang", F.explode(ends).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_around"))
    inner = around.join(candidates, ["lang", "phrase"]).where(100 * F.col("_around") >= share * F.col("a"))
    kept = scored.join(inner.select("lang", "phrase"), ["lang", "phrase"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    totals = counts.where(F.col("size") == 0).select("lang", F.col("f").alias("n"))
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
