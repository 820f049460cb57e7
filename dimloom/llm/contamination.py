"""Benchmark passages inside documents, found by pigeonhole edit matching.

A test item of n words may differ from a passage in up to k words.  Cut into k + 1
pieces, at least one piece is then intact, so looking up the first words of every
piece, as many as the shortest piece has, finds every candidate place.  Each place is verified with Myers' bit-parallel
edit distance over words (G. Myers, "A fast bit-vector algorithm for approximate
string matching based on dynamic programming", J. ACM 46, 1999).

Words are runs of letters and digits, so punctuation and spacing do not matter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.frames import settled
from dimloom.llm.words import PUNCTUATION, runs, word_blocks

MAX_EDIT_SHARE = 0.2  # of an item's words
MIN_EDITED_WORDS = 8  # shorter items must occur word for word
PROBE_WORDS = 4  # at most
# An index holds up to this much; documents are searched once for each index of a larger benchmark.
INDEX_ITEMS = 100_000
INDEX_CHARACTERS = 32_000_000
HITS = "array<struct<item_id: bigint, distance: int>>"


def edit_distance_within(pattern: list[int], text: list[int]) -> int:
    """The smallest edit distance between ``pattern`` and any part of ``text``, counted in words."""
    if not pattern:
        return 0
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        places[word] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus, score = full, 0, len(pattern)
    best = score
    for word in text:
        same = places.get(word, 0)
        vertical = same | minus
        horizontal = (((same & plus) + plus) ^ plus) | same
        up = minus | (full & ~(horizontal | plus))
        down = plus & horizontal
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(vertical | up)), up & vertical
    return best


def edit_budget(n: int) -> int:
    """How many words of an item of ``n`` words may differ."""
    return int(n * MAX_EDIT_SHARE) if n >= MIN_EDITED_WORDS else 0


class Probes(NamedTuple):
    """The first ``size`` words of pieces, sorted by hash, with their items and places in them."""

    size: int
    keys: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    maybe: np.ndarray


class ItemIndex:
    """The probes of some test items, looked up in many texts at once."""

    def __init__(self, ids: list[int | None], texts: list[str]):
        self.ids, self.items = ids, []
        pieces: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = defaultdict(list)
        for block in word_blocks(pa.array(texts, pa.large_string()), PUNCTUATION):
            for row in range(len(block.offsets) - 1):
                words = block.hashes[block.offsets[row] : block.offsets[row + 1]].copy()
                parts = edit_budget(len(words)) + 1
                size = min(len(words) // parts, PROBE_WORDS)
                if size:
                    starts = np.arange(parts) * len(words) // parts
                    pieces[size].append((runs(words, size)[starts], np.full(parts, len(self.items)), starts))
                self.items.append(words)
        self.probes = []
        for size, own in pieces.items():
            keys, owners, offsets = (np.concatenate(column) for column in zip(*own))
            order = np.argsort(keys, kind="stable")
            maybe = np.zeros(1 << 20, dtype=bool)
            maybe[keys >> np.uint64(44)] = True
            self.probes.append(Probes(size, keys[order], owners[order], offsets[order], maybe))

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probe hits as word position, item, and where the item would begin."""
        hits = [(np.empty(0, np.int64),) * 3]
        for size, keys, owners, offsets, maybe in self.probes:
            found = runs(hashes, size)
            at = np.flatnonzero(maybe[found >> np.uint64(44)])
            low = np.searchsorted(keys, found[at], side="left")
            many = np.searchsorted(keys, found[at], side="right") - low
            at, low, many = at[many > 0], low[many > 0], many[many > 0]
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            at, probe = np.repeat(at, many), np.repeat(low, many) + step
            hits.append((at, owners[probe], at - offsets[probe]))
        return tuple(np.concatenate(column) for column in zip(*hits))

    def search(self, texts: pa.Array) -> list[list[tuple[int | None, int]]]:
        """For each text the (item id, distance) of all items it contains."""
        out: list[list[tuple[int | None, int]]] = [[] for _ in range(len(texts))]
        for block in word_blocks(texts, PUNCTUATION):
            at, items, begins = self._places(block.hashes)
            rows = np.searchsorted(block.offsets, at, side="right") - 1
            order = np.lexsort((begins, items, rows))
            spans: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
            for row, item, begin in zip(rows[order].tolist(), items[order].tolist(), begins[order].tolist()):
                k = edit_budget(len(self.items[item]))
                low = max(begin - k, int(block.offsets[row]))
                high = min(begin + len(self.items[item]) + k, int(block.offsets[row + 1]))
                own = spans[row, item]
                if own and low <= own[-1][1]:
                    own[-1][1] = max(high, own[-1][1])
                else:
                    own.append([low, high])
            for (row, item), own in spans.items():
                words = self.items[item].tolist()
                best = min(edit_distance_within(words, block.hashes[a:b].tolist()) for a, b in own)
                if best <= edit_budget(len(words)):
                    out[block.first_row + row].append((self.ids[item], best))
        return out


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The test items in indexes of bounded size, one at a time on the driver."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.select(F.col("item_id").cast("bigint"), "text").where("text IS NOT NULL").toLocalIterator():
        if texts and (len(texts) == INDEX_ITEMS or size + len(text) > INDEX_CHARACTERS):
            yield ItemIndex(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text)
    if texts:
        yield ItemIndex(ids, texts)


def _search(text: Column, index: Broadcast[ItemIndex]) -> Column:
    """Array of (item_id, distance) for the test items of one index that a text contains."""

    def run(texts: pa.Array) -> pa.Array:
        rows = [[{"item_id": i, "distance": d} for i, d in own] for own in index.value.search(texts)]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])))

    return F.arrow_udf(run, HITS)(text)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row (doc_id, item_id, distance) for every test item found in a document.

    ``distance`` is the number of words that differ, at most a fifth of the item; items of fewer
    than eight words must occur word for word.  Null texts and items, and those without a letter
    or digit, match nothing.  Repeated documents and items each give their own rows.  Only
    ``doc_id``, ``item_id`` and ``text`` are read, so further columns may have any name.
    """
    context = docs.sparkSession.sparkContext
    found, index = docs.limit(0).select("doc_id", F.inline(F.array().cast(HITS))), None
    for items in _indexes(benchmark):
        if index:  # executors hold one index at a time
            found = settled(found)
            index.unpersist()
        index = context.broadcast(items)
        found = found.unionByName(docs.select("doc_id", F.inline(_search(F.col("text"), index))))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no test item, all columns kept."""
    index = None
    for items in _indexes(benchmark):
        if index:
            docs = settled(docs)
            index.unpersist()
        index = docs.sparkSession.sparkContext.broadcast(items)
        docs = docs.where(F.size(_search(F.col("text"), index)) == 0)
    return docs
