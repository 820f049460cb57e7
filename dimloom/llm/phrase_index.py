"""A bidirectional index of a word sequence that counts its phrases.

The suffixes of the sequence are sorted by their first words, so all places of a phrase are
one interval.  The words standing before them (the Burrows-Wheeler transform) tell every
longer phrase to the left and where its own interval begins.  A second index of the reversed
sequence, whose intervals are kept in step, does the same to the right.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

GAP = 0  # the word number that separates pieces; no phrase contains it


class Side(NamedTuple):
    """One reading direction: the word before each sorted suffix, and the place of the suffix one word longer."""

    before: np.ndarray
    longer: np.ndarray


class Phrases(NamedTuple):
    """Phrases of one length, their counts, and where their intervals begin in both directions."""

    words: np.ndarray  # one row a phrase
    count: np.ndarray
    low: tuple[np.ndarray, np.ndarray]


def _sorted_side(text: np.ndarray, depth: int) -> Side:
    """Suffixes equal in their first ``depth`` words may stand in any order, as no longer phrase is asked for."""
    rank, reach = text.astype(np.int64), 1
    while reach < depth:
        after = np.zeros_like(rank)
        after[:-reach] = rank[reach:]
        rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)[1]
        reach *= 2
    order = np.argsort(rank, kind="stable")
    before = text[order - 1].astype(np.int64)
    longer = np.empty(len(text), dtype=np.int64)
    longer[np.argsort(before, kind="stable")] = np.arange(len(text))
    return Side(before, longer)


def _extended(phrases: Phrases, side: Side, left: bool) -> Phrases:
    """Every phrase one word longer on the given side."""
    here = phrases.low[0 if left else 1]
    starts = np.cumsum(phrases.count) - phrases.count
    owner = np.repeat(np.arange(len(here)), phrases.count)
    rows = np.arange(len(owner)) + (here - starts)[owner]
    width = int(side.before.max()) + 1
    key = owner * width + side.before[rows]
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
    count = np.diff(np.append(first, len(key)))
    whole = key[first] % width != GAP
    first, count = first[whole], count[whole]
    parent, word = np.divmod(key[first], width)
    near = side.longer[rows[order[first]]]
    # Read the other way, the new word is the last one, and phrases with smaller words stand before.
    far = phrases.low[1 if left else 0][parent] + first - starts[parent]
    old = phrases.words[parent]
    words = np.column_stack([word, old] if left else [old, word])
    return Phrases(words, count, (near, far) if left else (far, near))


def phrases(text: np.ndarray, longest: int, keep: Callable[[np.ndarray], np.ndarray] | None = None) -> list[Phrases]:
    """All phrases of 2 to ``longest`` words of a sequence that begins and ends with a gap.

    Phrases grow to the left and to the right in turn, so each is reached once.  Those that
    ``keep`` refuses, given the word numbers of phrases of one length, are left out and not
    grown further.
    """
    counts = np.bincount(text)
    low = np.cumsum(counts) - counts
    words = np.flatnonzero(counts[1:]) + 1
    level = Phrases(words[:, None], counts[words], (low[words], low[words]))
    sides = [_sorted_side(text, longest)]
    if longest > 2:
        sides.append(_sorted_side(text[::-1], longest))
    out = []
    for size in range(2, longest + 1):
        level = _extended(level, sides[size % 2], left=size % 2 == 0)
        if keep:
            good = keep(level.words)
            level = Phrases(level.words[good], level.count[good], (level.low[0][good], level.low[1][good]))
        out.append(level)
    return out
