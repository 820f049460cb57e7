"""Language identification by segmentation-marginalised unigrams.

Each language gives every piece of a fixed public vocabulary a probability.  A word's
probability is the sum over all ways to cut it into pieces, found by the forward
algorithm, and a text's is the product over its words.  Piece probabilities are fitted by
expectation maximisation on labelled texts.
"""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.words import PUNCTUATION, hash_spans, inner_hash, prefix_sums, run_hashes, word_blocks

VOCABULARY = "piece_bpe_32k.model"
TRAINING_TEXTS = 600  # expected number for each language
ROUNDS = 3
MAX_WORD_BYTES = 40  # longer words are scored with scaling, and learned from in parts of this size
LONG_WORDS, LONG_STEPS = 500, 1_000  # words and bytes of each that are looked up at once
CACHED_WORDS = 300_000
_SLOTS = 22


class PieceTable:
    """Finds vocabulary pieces by the hash of their bytes; ASCII case does not matter.

    Every single byte is a piece as well, so each word has a segmentation.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i).lstrip("▁").encode() for i in range(model.get_piece_size())}
        pieces = {p.lower() for p in pieces if len(p) > 1 and not PUNCTUATION[list(p)].any()}  # words hold no others
        pieces = sorted(pieces | {bytes([b]).lower() for b in range(256)})
        self.longest = max(map(len, pieces))
        ends = np.cumsum([len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        self.keys = hash_spans(data, np.concatenate([[0], ends[:-1]]), ends)
        self.size = len(pieces)
        order = np.argsort(self.keys)
        self.sorted, self.order = self.keys[order], order
        self.maybe = np.zeros(1 << _SLOTS, dtype=bool)
        self.maybe[self.keys >> np.uint64(64 - _SLOTS)] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece numbers of the given hashes; unknown ones get ``size``."""
        out = np.full(len(keys), self.size, dtype=np.int64)
        at = np.flatnonzero(self.maybe[keys >> np.uint64(64 - _SLOTS)])
        place = np.minimum(np.searchsorted(self.sorted, keys[at]), self.size - 1)
        good = self.sorted[place] == keys[at]
        out[at[good]] = self.order[place[good]]
        return out

    def lattice(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[list[np.ndarray]]:
        """For each end position and piece length, the piece that every word has there.

        What lies beyond a word's length is not used.
        """
        longest = int(lengths.max(initial=0))
        sums = prefix_sums(data, starts, longest)
        return [
            [self.find(inner_hash(sums, end - size, end)) for size in range(1, min(end, self.longest) + 1)]
            for end in range(1, longest + 1)
        ]


def _forward(lattice: list[list[np.ndarray]], table: np.ndarray, words: int) -> list[np.ndarray]:
    """Summed probability of all segmentations of each prefix; ``table`` ends with a zero row."""
    alpha = [np.ones((words, table.shape[1]))]
    for end, ids in enumerate(lattice, 1):
        alpha.append(sum(alpha[end - size] * table[own] for size, own in enumerate(ids, 1)))
    return alpha


def _parts(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts long words into parts: owner, start and length of each."""
    parts = -(-(ends - starts) // MAX_WORD_BYTES)
    owner = np.repeat(np.arange(len(starts)), parts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = starts[owner] + step * MAX_WORD_BYTES
    return owner, begin, np.minimum(ends[owner] - begin, MAX_WORD_BYTES)


class LanguageModel:
    """Piece probabilities of all languages, and scores of texts under them."""

    def __init__(self, path: str, languages: list[str], table: np.ndarray):
        self.path, self.languages, self.table = path, languages, table
        self.pieces: PieceTable | None = None
        self.known: dict[int, int] = {}
        self.scores = np.empty((0, len(languages)))

    def __getstate__(self) -> dict:
        return {**self.__dict__, "pieces": None, "known": {}, "scores": self.scores[:0]}

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each word under each language."""
        self.pieces = self.pieces or PieceTable(self.path)
        size = ends - starts
        out = np.zeros((len(starts), len(self.languages)))
        order = np.argsort(size, kind="stable")
        short = int(np.searchsorted(size[order], MAX_WORD_BYTES, side="right"))
        for i in range(0, short, 5_000):
            own = order[i : min(i + 5_000, short)]
            alpha = _forward(self.pieces.lattice(data, starts[own], size[own]), self.table, len(own))
            out[own] = np.log(np.maximum(np.stack(alpha)[size[own], np.arange(len(own))], 1e-300))
        for i in range(short, len(order), LONG_WORDS):
            own = order[i : i + LONG_WORDS]
            out[own] = self._long_word_scores(data, starts[own], size[own])
        return out

    def _long_word_scores(self, data: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
        """As ``word_scores``, for words so long that their probabilities would vanish.

        Only the sums of the last prefixes are held, relative to the newest, whose log is kept apart.
        """
        longest = self.pieces.longest
        out = np.zeros((len(starts), len(self.languages)))
        logs, recent = np.zeros_like(out), np.zeros((longest, *out.shape))  # recent[k]: the prefix k bytes before
        recent[0] = 1
        for low in range(0, int(size.max()), LONG_STEPS):
            back = min(low, longest - 1)
            steps = min(LONG_STEPS, int(size.max()) - low)
            sums = prefix_sums(data, starts + low - back, back + steps)
            ids = np.full((steps, longest, len(starts)), self.pieces.size)
            for length in range(1, min(longest, back + steps) + 1):
                found = self.pieces.find(run_hashes(sums, length).ravel()).reshape(-1, len(starts))[-steps:]
                ids[steps - len(found) :, length - 1] = found
            for step in range(steps):
                new = (recent * self.table[ids[step]]).sum(axis=0)
                logs += np.log(new)
                recent[1:] = recent[:-1] / new
                recent[0] = 1
                ended = size == low + step + 1
                if ended.any():
                    out[ended] = logs[ended]
        return out

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Log probability of each text under each language; frequent words are remembered."""
        out = np.zeros((len(texts), len(self.languages)))
        for block in word_blocks(texts, PUNCTUATION):
            if not len(block.hashes):
                continue
            distinct, first, which = np.unique(block.hashes, return_index=True, return_inverse=True)
            if len(self.known) > CACHED_WORDS:
                self.known, self.scores = {}, self.scores[:0]
            at = np.array([self.known.get(h, -1) for h in distinct.tolist()])
            new = np.flatnonzero(at < 0)
            if len(new):
                at[new] = np.arange(len(new)) + len(self.scores)
                words = first[new]
                self.scores = np.vstack([self.scores, self.word_scores(block.data, block.starts[words], block.ends[words])])
                self.known.update(zip(distinct[new].tolist(), at[new].tolist()))
            sums = np.vstack([np.zeros(len(self.languages)), np.cumsum(self.scores[at][which], axis=0)])
            out[block.first_row : block.first_row + len(block.offsets) - 1] = sums[block.offsets[1:]] - sums[block.offsets[:-1]]
        return out


def _fit(pieces: PieceTable, words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation over its word counts."""
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    owner, begin, size = _parts(np.concatenate([[0], ends[:-1]]), ends)
    weight = counts[owner].astype(float)
    lattice = pieces.lattice(data, begin, size)
    table = np.full(pieces.size + 1, 1 / pieces.size)
    table[-1] = 0
    for _ in range(ROUNDS):
        alpha = [a[:, 0] for a in _forward(lattice, table[:, None], len(owner))]
        total = np.maximum(np.stack(alpha)[size, np.arange(len(owner))], 1e-300)
        beta = [(size == end).astype(float) for end in range(len(lattice) + 1)]
        expected = np.zeros(pieces.size + 1)
        for end in range(len(lattice), 0, -1):
            for length, ids in enumerate(lattice[end - 1], 1):
                share = table[ids] * beta[end]
                expected += np.bincount(ids, alpha[end - length] * share * weight / total, minlength=len(expected))
                beta[end - length] += share
        expected[-1] = 0
        table = (expected + 0.01) / (expected.sum() + 0.01 * pieces.size)
        table[-1] = 0
    return table


def train(labelled: DataFrame, path: str) -> LanguageModel:
    """Fits the model to a sample of ``labelled`` (doc_id, text, lang) with known languages.

    About TRAINING_TEXTS texts of each language are used, chosen by a hash of doc_id.
    """
    totals = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = [(F.col("lang") == lang) & (place < int(1e6 * TRAINING_TEXTS / n) + 1) for lang, n in totals.items()]
    sample = labelled.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))
    word = F.explode(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    words = sample.select("lang", word.alias("word")).where("word != ''").groupBy("lang", "word").count().toPandas()
    pieces = PieceTable(path)
    languages = sorted(words["lang"].unique())
    tables = [_fit(pieces, [w.encode() for w in own["word"]], own["count"].to_numpy()) for _, own in words.groupby("lang")]
    table = np.stack(tables, axis=1) if tables else np.zeros((pieces.size + 1, 0))
    return LanguageModel(path, languages, table)


def language(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """Struct of the most probable language of a text and its probability among all languages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        names = pa.array(shared.value.languages, pa.string())
        scores = shared.value.text_scores(texts)
        best = scores.argmax(axis=1)
        sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(sure)], names=["lang", "score"])

    if not model.languages:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return F.arrow_udf(run, "struct<lang: string, score: double>")(text)


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents that training never sees."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score.

    The model is fitted to documents outside the held-out quarter that have a text and
    a language.  A text that is null or has no letter is ``und`` with score 0, and so is
    every text when there is nothing to learn from; equal scores go to the language that
    sorts first.  Repeated rows stay; further columns are not read.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = docs.select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull()), path)
    spoken = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    out = docs.select("doc_id", spoken.alias("_spoken"), language(F.col("text"), model, docs).alias("_l"))
    return out.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.when(F.col("_spoken"), F.col("_l.lang")).otherwise("und").alias("lang_pred"),
        F.when(F.col("_spoken"), F.col("_l.score")).otherwise(0.0).alias("score"),
    )
