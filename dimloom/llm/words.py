"""Word and shingle hashes of whole Arrow string columns, computed with numpy.

A text column arrives as one contiguous byte buffer, so words are found and
hashed for many documents at once; no Python code runs per word.  Texts are
taken in blocks of about a megabyte, which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SEGMENT_BYTES = 1 << 16

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
# Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)
_CODES = mix((_LOWER + np.uint64(1)) * np.uint64(_FACTOR))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_FACTOR, SEGMENT_BYTES + 1), _powers(_INVERSE, SEGMENT_BYTES + 1)


class Block(NamedTuple):
    """Words of some consecutive texts: text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``.

    Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    first_row: int
    hashes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's offsets in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), at


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``size`` bytes each; a longer text has a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each byte span, from running sums over segments of the buffer."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(int(np.searchsorted(ends, starts[i] + SEGMENT_BYTES, side="right")), i + 1)
        low, high = int(starts[i]), int(ends[j - 1])
        n = high - low
        up, down = (_UP, _DOWN) if n <= SEGMENT_BYTES else (_powers(_FACTOR, n + 1), _powers(_INVERSE, n + 1))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_CODES[data[low:high]] * up[:n], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out)


def prefix_sums(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Running hash sums of the ``size`` bytes after each start, for ``inner_hash``."""
    at = np.minimum(starts + np.arange(size)[:, None], len(data) - 1)
    sums = np.zeros((size + 1, len(starts)), dtype=np.uint64)
    np.cumsum(_CODES[data[at]] * _UP[:size, None], axis=0, out=sums[1:])
    return sums


def inner_hash(sums: np.ndarray, low: int, high: int) -> np.ndarray:
    """What ``hash_spans`` gives for the bytes ``low`` to ``high`` after each start."""
    return mix((sums[high] - sums[low]) * _DOWN[low])


def run_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The ``inner_hash`` of every run of ``size`` bytes after each start, by its first byte."""
    return mix((sums[size:] - sums[:-size]) * _DOWN[: len(sums) - size, None])


def word_blocks(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE) -> Iterator[Block]:
    """Hashes of all words of all texts, ASCII letters lower-cased, in blocks.

    ``breaks`` tells for each byte value whether it separates words.
    """
    data, at = text_buffer(texts)
    for first, last in row_blocks(at):
        low, high = int(at[first]), int(at[last])
        offsets = at[first : last + 1] - low
        if low == high:
            none = np.empty(0, np.int64)
            yield Block(first, none.astype(np.uint64), np.zeros(last - first + 1, np.int64), data[:0], none, none)
            continue
        block = data[low:high]
        gap = breaks[block]
        before = np.empty(len(gap), dtype=bool)
        before[0] = True
        before[1:] = gap[:-1]
        before[offsets[:-1][offsets[:-1] < len(gap)]] = True
        after = np.empty(len(gap), dtype=bool)
        after[-1] = True
        after[:-1] = gap[1:]
        after[offsets[1:][offsets[1:] > 0] - 1] = True
        starts = np.flatnonzero(~gap & before)
        ends = np.flatnonzero(~gap & after) + 1
        owned = np.searchsorted(starts, offsets).astype(np.int64)
        yield Block(first, hash_spans(block, starts, ends), owned, block, starts, ends)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, whatever text they belong to."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        total = total * np.uint64(_FACTOR) + hashes[j : j + n]
    return mix(total)


def shingles(block: Block, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """All word shingles of each text of a block, and their offsets by text.

    A text with fewer than ``size`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    hashes, offsets = block.hashes, block.offsets
    words = np.diff(offsets)
    counts = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    values = np.zeros(len(hashes), dtype=np.uint64)
    full = runs(hashes, size)
    values[: len(full)] = full
    for row in np.flatnonzero((words > 0) & (words < size)):
        first, last = offsets[row], offsets[row + 1]
        values[first] = runs(hashes[first:last], int(words[row]))[0] + np.uint64(words[row])
    keep = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(keep, offsets[:-1], (counts > 0).astype(np.int64))
    np.add.at(keep, offsets[:-1] + counts, -(counts > 0).astype(np.int64))
    return values[np.cumsum(keep[:-1]) > 0], np.concatenate([[0], np.cumsum(counts)])
