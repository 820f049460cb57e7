"""Token ids of words, remembered by word hash, so that texts are put together from arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from dimloom.llm.words import Block

REMEMBERED_WORDS = 1_500_000  # about 40 bytes each


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + size]`` one after the other."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


class WordIds:
    """Ids of the words met so far; ``encode`` gives those of new words as packed 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.keys = np.empty(0, dtype=np.uint64)
        self.starts = np.empty(0, dtype=np.int64)
        self.sizes = np.empty(0, dtype=np.int64)
        self.met_again = np.empty(0, dtype=bool)
        self.flat = np.empty(0, dtype=np.int32)

    def _make_room(self) -> None:
        """Forgets words met only once, or all words when most were met again."""
        keep = self.met_again if 2 * self.met_again.sum() < len(self.keys) else np.zeros(len(self.keys), dtype=bool)
        self.flat = gathered(self.flat, self.starts[keep], self.sizes[keep])
        self.keys, self.sizes = self.keys[keep], self.sizes[keep]
        self.starts, self.met_again = np.cumsum(self.sizes) - self.sizes, np.zeros(len(self.keys), dtype=bool)

    def _add(self, keys: np.ndarray, packed: list[bytes]) -> None:
        sizes = np.array([len(p) // 4 for p in packed], dtype=np.int64)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, len(self.flat) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.met_again = np.insert(self.met_again, at, False)
        self.flat = np.concatenate([self.flat, np.frombuffer(b"".join(packed), dtype="<i4")])

    def texts(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block in one array, and how many each text has."""
        keys, where = np.unique(block.hashes, return_inverse=True)
        if len(self.keys) + len(keys) > REMEMBERED_WORDS:
            self._make_room()
        at = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[at] == keys if len(self.keys) else np.zeros(len(keys), dtype=bool)
        known &= at < len(self.keys)
        if not known.all():
            first = np.empty(len(keys), dtype=np.int64)
            first[where[::-1]] = np.arange(len(where))[::-1]
            new, text = first[~known], block.data.tobytes()
            self._add(keys[~known], self.encode([text[a:b].decode() for a, b in zip(block.starts[new].tolist(), block.ends[new].tolist())]))
        at = np.searchsorted(self.keys, keys)
        self.met_again[at[known]] = True
        starts, sizes = self.starts[at][where], self.sizes[at][where]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        return gathered(self.flat, starts, sizes), np.diff(sums[block.offsets])
