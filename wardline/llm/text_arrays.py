"""Hashes of all words of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Letters, digits and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def in_blocks(texts: list[str | None], characters: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Split ``texts`` into runs of about so many characters: (first index, texts), null as empty."""
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        block.append(text or "")
        size += len(block[-1])
        if size >= characters:
            yield first, block
            first, block, size = i + 1, [], 0
    if block:
        yield first, block


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Words:
    """The words of several texts: where they start and end in the joined bytes, and their hashes.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``. A word is a longest
    run of bytes for which ``member`` holds.
    """

    def __init__(self, texts: Iterable[str], member: np.ndarray = ALPHANUMERIC, fold_case: bool = True):
        encoded = [(t.lower() if fold_case else t).encode("utf-8", "surrogatepass") for t in texts]
        self.data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
        inside = np.concatenate([[False], member[self.data]])
        inside[-1] = False
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.begins = np.cumsum([0] + [len(e) + 1 for e in encoded])
        self.bounds = np.searchsorted(self.start, self.begins)
        up, self._down = _powers(1 << int(len(self.data)).bit_length())
        self._total = np.concatenate([[np.uint64(0)], np.cumsum((self.data + np.uint64(1)) * up[: len(self.data)], dtype=np.uint64)])

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """Hashes of the words, or of their first bytes (shorter words: whole)."""
        end = self.end if first_bytes is None else np.minimum(self.end, self.start + first_bytes)
        return mix((self._total[end] - self._total[self.start]) * self._down[self.start])

    def text_of_word(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``size`` words; a shorter text that has words gives one run of all its words."""
    values, owner = words.hashes(), words.text_of_word()
    last = words.bounds[1:][owner]
    at = np.arange(len(values))
    keep = (at + size <= last) | (at == words.bounds[:-1][owner])
    at, last = at[keep], last[keep]
    padded = np.concatenate([values, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        word = padded[at + k] if k == 0 else np.where(at + k < last, padded[at + k], np.uint64(0))
        out = out * np.uint64(BASE) + word
    return owner[keep], mix(out)
