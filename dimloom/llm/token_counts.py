"""How many tokens each text has, without keeping the tokens.

Texts go to the tokenizers library in batches of about a megabyte, whatever the lengths of
the rows; a longer text is cut at white space, which no token of the vocabulary spans.  For
the same reason every word has a token count of its own, so a batch sends only those words
to the library that its process has not counted before.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimloom.llm.words import BLOCK_BYTES, WHITE_SPACE, Block, text_buffer, word_blocks

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
REMEMBERED_WORDS = 3_000_000  # 13 bytes each
WORDS_A_CALL = 5_000


def cut_long_texts(texts: pa.Array, size: int = BLOCK_BYTES) -> tuple[pa.Array, np.ndarray]:
    """The texts cut at white space into parts of about ``size`` bytes, and the text each part belongs to."""
    data, at = text_buffer(texts)
    cuts, parts = [at], np.ones(len(texts), dtype=np.int64)
    for row in np.flatnonzero(np.diff(at) > size):
        gaps = at[row] + np.flatnonzero(WHITE_SPACE[data[at[row] : at[row + 1]]])
        places = np.searchsorted(gaps, np.arange(at[row] + size, at[row + 1], size))
        own = np.unique(gaps[places[places < len(gaps)]])
        cuts.append(own)
        parts[row] += len(own)
    offsets = np.sort(np.concatenate(cuts)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
    return pieces, np.repeat(np.arange(len(texts)), parts)


class WordCounter:
    """Token counts of words by a vocabulary file of the tokenizers library, remembered by word hash."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.keys = np.empty(0, dtype=np.uint64)
        self.counts = np.empty(0, dtype=np.int32)
        self.met_again = np.empty(0, dtype=bool)

    def _encoded(self, words: list[str]) -> np.ndarray:
        calls = [words[i : i + WORDS_A_CALL] for i in range(0, len(words), WORDS_A_CALL)]
        return np.array([len(e) for c in calls for e in self.library.encode_batch_fast(c, add_special_tokens=False)], dtype=np.int32)

    def _remember(self, keys: np.ndarray, counts: np.ndarray) -> None:
        if len(self.keys) + len(keys) > REMEMBERED_WORDS:  # words met only once make room
            keep = self.met_again
            self.keys, self.counts, self.met_again = self.keys[keep], self.counts[keep], np.zeros(int(keep.sum()), dtype=bool)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.counts = np.insert(self.counts, at, counts)
        self.met_again = np.insert(self.met_again, at, False)

    def count(self, block: Block) -> np.ndarray:
        """Tokens of each text of a block."""
        hashes, data = block.hashes, block.data
        # Word hashes ignore case, while the control strings of a vocabulary do not.
        for at in np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|"))):
            word = np.searchsorted(block.starts, at, side="right") - 1
            hashes[word] = zlib.crc32(data[block.starts[word] : block.ends[word]]) + (int(block.ends[word] - block.starts[word]) << 32)
        keys, where = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), dtype=bool)
        counts = np.zeros(len(keys), dtype=np.int32)
        counts[known] = self.counts[at[known]]
        self.met_again[at[known]] = True
        if not known.all():
            first = np.empty(len(keys), dtype=np.int64)
            first[where[::-1]] = np.arange(len(where))[::-1]
            spans = zip(block.starts[first[~known]].tolist(), block.ends[first[~known]].tolist())
            text = data.tobytes()
            counts[~known] = self._encoded([text[a:b].decode() for a, b in spans])
            self._remember(keys[~known], counts[~known])
        sums = np.concatenate([[0], np.cumsum(counts[where], dtype=np.int64)])
        return np.diff(sums[block.offsets])


_COUNTERS: dict[str, WordCounter] = {}


def token_count(text: Column, path: str) -> Column:
    """The number of tokens of a text; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        if path not in _COUNTERS:
            _COUNTERS[path] = WordCounter(path)
        pieces, owner = cut_long_texts(texts)
        out = np.zeros(len(texts), dtype=np.int64)
        for block in word_blocks(pieces):
            counts = _COUNTERS[path].count(block)
            np.add.at(out, owner[block.first_row : block.first_row + len(counts)], counts)
        return pa.array(out)

    return F.arrow_udf(run, "bigint")(text)


def token_counts(docs: DataFrame, path: str | None = None, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document, to plan batches and context lengths.

    ``path`` names a vocabulary file whose tokens never span white space, by default the
    word-end vocabulary in the folder ``TOKENIZER_DIR``.  Control strings inside a text
    count as one token each.  Null and empty texts, and texts of white space, have no
    tokens.  Repeated rows stay; further columns are not read.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
