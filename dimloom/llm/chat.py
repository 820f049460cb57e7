"""Conversations as training text, with a loss mask aligned by token offsets.

A whole conversation is rendered once and encoded once.  The spans of assistant texts and
the tokens' offsets are both sorted, so binary search finds the tokens under the loss.

The template puts control strings around each turn.  A control string starts with ``<|``;
inside roles and texts a backslash is put between the two characters (one more if there
are some already), which reading back removes again.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from dimloom.llm.bpe import byte_letters

VOCABULARY = "byte_bpe_50k.json"
# How this vocabulary splits texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
# Conversations whose texts, ids and masks are in memory together.
PORTION = 100

_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return _OPENING.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and where the texts to learn stand in its UTF-8 bytes."""
    parts, at, spans = [], 0, []
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        start = at + len(head.encode())
        at = start + len(body.encode())
        if role == LEARNED_ROLE and body:
            spans.append((start, at))
        parts += [head, body, END]
        at += len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


class ChatEncoder:
    """A byte-level vocabulary with the three control strings as tokens of their own."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.path, first = path, max([*ranks.values(), *special.values()]) + 1
        controls = {token: first + i for i, token in enumerate((TURN, TEXT, END))}
        self.encoding = tiktoken.Encoding("chat", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=controls)
        self.sizes = np.zeros(first + len(controls), dtype=np.int64)
        for token, i in [*ranks.items(), *controls.items()]:
            self.sizes[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        try:
            ids = self.encoding.encode(text, allowed_special="all")
        except ValueError:  # a million white-space characters in a row exceed the stack of its word pattern
            ids = _patient_tokenizer(self.path).encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype=np.int32)

    def offsets(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each token starts and ends in the text's UTF-8 bytes."""
        ends = np.cumsum(self.sizes[ids])
        return ends - self.sizes[ids], ends

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode()


@cache
def encoder(path: str) -> ChatEncoder:
    """One encoder for each vocabulary file and Python process."""
    return ChatEncoder(path)


@cache
def _patient_tokenizer(path: str) -> Tokenizer:
    """The same vocabulary in a slower library, which takes texts of any kind."""
    out = Tokenizer.from_file(path)
    out.encode_special_tokens = True
    out.add_tokens([AddedToken(t, normalized=False) for t in (TURN, TEXT, END)])
    return out


def loss_mask(low: np.ndarray, high: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Whether each token, from ``low`` to ``high``, lies in one of the sorted spans."""
    if not spans:
        return np.zeros(len(low), dtype=bool)
    starts, ends = np.array(spans).T
    own = np.searchsorted(starts, low, side="right") - 1
    return (own >= 0) & (high <= ends[own])


def learned_text(ids: np.ndarray, mask: np.ndarray, path: str) -> str:
    """The text under the loss mask; tokens of different turns never touch."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return "".join(unescape(encoder(path).decode(ids[a:b])) for a, b in edges.reshape(-1, 2))


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time: what Python holds does not grow with the batches Spark sends."""
    for batch in batches:
        for at in range(0, batch.num_rows, PORTION):
            yield batch.slice(at, PORTION)


def formatted_conversations(conversations: DataFrame, path: str | None = None) -> DataFrame:
    """One row per conversation: conv_id, formatted, ids and the loss mask of the ids.

    Turns are ordered by turn, then role and text; null turns come first, and repeated rows
    are turns of their own.  Null roles and texts count as empty.  Rows without conv_id form
    one conversation.  Further columns are not read.
    """
    path = vocabulary_path(path)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats = encoder(path)
        for rows in _portions(batches):
            texts, ids, masks = [], [], []
            for turns in rows["turns"].to_pylist():
                text, spans = render([(t["role"], t["text"]) for t in turns])
                texts.append(text)
                ids.append(chats.encode(text))
                masks.append(loss_mask(*chats.offsets(ids[-1]), spans))
            columns = [pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))]
            yield pa.RecordBatch.from_arrays([rows["conv_id"], *columns], names=["conv_id", "formatted", "ids", "loss"])

    added = StructType.fromDDL("formatted string, ids array<int>, loss array<boolean>")
    return whole.mapInArrow(run, StructType([whole.schema["conv_id"], *added]))


def conversation_digests(conversations: DataFrame, path: str | None = None) -> DataFrame:
    """What reading the formatted conversations back gives: turn counts, lengths and SHA-256 digests."""
    path = vocabulary_path(path)
    formatted = formatted_conversations(conversations, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _portions(batches):
            out = []
            for text, own, mask in zip(rows["formatted"], rows["ids"], rows["loss"]):
                text = text.as_py()
                own, mask = (a.values.to_numpy(zero_copy_only=False) for a in (own, mask))
                turns, learned = read_turns(text), learned_text(own, mask, path)
                spoken = "".join(f"{role}\n{said}\n" for role, said in turns)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (spoken, learned)]
                out.append((len(turns), digests[0], len(learned), digests[1], len(text)))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays([rows["conv_id"], *columns], names=["conv_id", *added.names])

    added = StructType.fromDDL("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return formatted.mapInArrow(run, StructType([formatted.schema["conv_id"], *added]))
