"""Byte-pair encoding by speculation: propose tokens greedily, verify, merge the rest.

The longest vocabulary entries are taken from left to right.  A token sequence is the
true encoding exactly when every two neighbours, merged on their own, come out as the
same two tokens; these verdicts are looked up for all pairs of a batch at once.  Only
words with a failing pair go through the merge table.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimloom.llm.word_ids import WordIds
from dimloom.llm.words import row_blocks, word_blocks

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 300_000
CACHED_PAIRS = 300_000
DECODED_TOKENS = 500_000  # at a time

# Texts of these characters need no Unicode normalization beyond lower-casing.
_PLAIN = re.compile("[\t-\r -~À-ÖØ-öø-ÿ]*")
_PLAIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\\sa-zß-öø-ÿ0-9]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes texts with a word-end BPE vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(spec["model"]["merges"])}
        # The longest token that starts with each one or two letters.
        self.reach: dict[str, int] = {}
        for token in self.ids:
            letters = token.removesuffix(self.end)
            self.reach[letters[:2]] = max(len(letters), self.reach.get(letters[:2], 0))
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.splits = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        names = {i: t for t, i in (self.ids | special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.tokens = pa.array(self.names, pa.string())
        library = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.letters = {b: letter for b, letter in enumerate(byte_letters())}
        self.control = {token: np.array([i], "<i4").tobytes() for token, i in special.items()}
        self.words = dict(self.control)
        self.pairs: dict[int, bool] = {}
        self.memory = WordIds(self.encode)

    def _merged(self, symbols: list[str]) -> list[str]:
        """The exact encoding: always merge the neighbours of the lowest rank, leftmost first."""
        rank, none = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((symbols[at - 1], symbols[at]), none)
            if at < len(ranks):
                ranks[at] = rank((symbols[at], symbols[at + 1]), none)
        return symbols

    def _exact(self, word: str, whole: bool = True) -> list[int]:
        symbols = [*word[:-1], word[-1] + self.end if whole else word[-1]]
        return [self.ids[s] for s in self._merged(symbols) if s in self.ids]

    def _greedy(self, word: str) -> list[int]:
        out, at, n, ids = [], 0, len(word), self.ids.get
        while at < n:
            reach = at + self.reach.get(word[at : at + 2], 1)
            if reach >= n and (last := ids(word[at:] + self.end)) is not None:
                out.append(last)
                break
            for stop in range(min(n - 1, reach), at, -1):
                if (one := ids(word[at:stop])) is not None:
                    out.append(one)
                    at = stop
                    break
            else:
                return []  # a letter the vocabulary lacks
        return out

    def _compatible(self, key: int) -> bool:
        """Whether two neighbouring tokens stay apart when their letters are merged on their own."""
        left, right = self.names[key >> 32], self.names[key & 0xFFFFFFFF]
        whole = bool(self.end) and right.endswith(self.end)
        word = left + (right[: -len(self.end)] if whole else right)
        return self._exact(word, whole) == [key >> 32, key & 0xFFFFFFFF]

    def _learn(self, words: list[str]) -> None:
        """Encodes new words: proposals for all, one check of all pairs, merging for the failures."""
        letters = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters) for w in words]
        proposed = [self._greedy(w) for w in letters]
        flat = np.fromiter((t for p in proposed for t in p), dtype=np.int64)
        lengths = np.fromiter(map(len, proposed), dtype=np.int64, count=len(proposed))
        owner = np.repeat(np.arange(len(words)), lengths)
        inner = owner[1:] == owner[:-1]
        keys, where = np.unique((flat[:-1] << 32 | flat[1:])[inner], return_inverse=True)
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        verdicts = np.empty(len(keys), dtype=bool)
        for i, key in enumerate(keys.tolist()):
            good = self.pairs.get(key)
            if good is None:
                good = self.pairs[key] = self._compatible(key)
            verdicts[i] = good
        failed = lengths == 0
        failed[owner[1:][inner][~verdicts[where]]] = True
        for i in np.flatnonzero(failed):
            proposed[i] = self._exact(letters[i])
        for word, ids in zip(words, proposed):
            self.words[word] = np.array(ids, dtype="<i4").tobytes()

    def _split(self, text: str) -> list[str]:
        if _PLAIN.fullmatch(text):
            return _PLAIN_WORDS.findall(text.lower())
        pieces = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))
        back = {letter: b for b, letter in self.letters.items()}
        return [bytes(back[c] for c in piece).decode() for piece, _ in pieces]

    def _pieces(self, text: str) -> list[str]:
        """The words of a text; control strings of the vocabulary stay whole."""
        if self.splits and "<|" in text:
            parts = self.splits.split(text)
            if len(parts) > 1:
                return [w for i, p in enumerate(parts) for w in ([p] if i % 2 else self._split(p))]
        return self._split(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian 32-bit integers."""
        words = [self._pieces(t) for t in texts]
        new = set().union(*words).difference(self.words)
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words = dict(self.control)
            new = set().union(*words).difference(self.words)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.words.__getitem__, own)) for own in words]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Joins the tokens of each list with single spaces, as the vocabulary file has no decoder."""
        flat = ids.flatten()
        at = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False))])
        out = [pa.array([], pa.string())]
        for first, last in row_blocks(at, DECODED_TOKENS):
            tokens = self.tokens.take(flat[at[first] : at[last]])
            offsets = pa.array((at[first : last + 1] - at[first]).astype(np.int32))
            out.append(pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " "))
        return pa.concat_arrays(out)


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder for each vocabulary file and Python process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(text: Column, path: str | None = None) -> Column:
    """The token ids of a text; null counts as empty."""
    path = vocabulary_path(path)

    def run(texts: pa.Array) -> pa.Array:
        own = encoder(path)
        # Control strings may touch or split words, so texts that may hold one are encoded whole.
        special = pc.match_substring(texts, "<|").fill_null(False)
        parts = [own.memory.texts(block) for block in word_blocks(pc.if_else(special, "", texts))]
        ids = np.concatenate([np.empty(0, np.int32), *[p[0] for p in parts]])
        sizes = np.concatenate([np.empty(0, np.int64), *[p[1] for p in parts]])
        if rows := np.flatnonzero(special.to_numpy(zero_copy_only=False)).tolist():
            packed = [own.encode([texts[row].as_py()])[0] for row in rows]
            at = (np.cumsum(sizes) - sizes)[rows]
            sizes[rows] = [len(p) // 4 for p in packed]
            ids = np.insert(ids, np.repeat(at, sizes[rows]), np.frombuffer(b"".join(packed), dtype="<i4"))
        pa.default_memory_pool().release_unused()  # workers live on and run other stages
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(ids))

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The text of a list of token ids."""
    path = vocabulary_path(path)
    return F.arrow_udf(lambda lists: encoder(path).decode(lists), "string")(ids)


def packed_digest(ids: Column) -> Column:
    """SHA-256 of token ids written as little-endian 32-bit integers, in lower-case hex."""
    import hashlib

    def run(lists: pa.Array) -> pa.Array:
        flat = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
        ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)) * 4
        starts = np.concatenate([[0], ends[:-1]])
        return pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(starts, ends)], pa.string())

    return F.arrow_udf(run, "string")(ids)


def tokenized(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) for every document.

    Null and empty texts, and texts of white space, have no ids and decode to the
    empty string.  Control strings of the vocabulary inside a text become their own
    token.  Repeated rows stay; further columns are not read.
    """
    ids = docs.select("doc_id", encode(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", "ids", decode(F.col("ids"), path).alias("decoded"))


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token counts and SHA-256 digests of the ids and of the decoded text of every document."""
    return tokenized(docs, path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        packed_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
