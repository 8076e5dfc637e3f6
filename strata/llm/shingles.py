"""Words of a text as stable 64-bit numbers, and numbers of runs of words."""

from __future__ import annotations

import re

import numpy as np
from xxhash import xxh3_64_intdigest

_WORD = re.compile(r"\w+")
_FACTOR = 0x9E3779B97F4A7C15
#: Words that a worker remembers; beyond it, memory is emptied.
MEMORY = 250_000


def number(word: str) -> int:
    return xxh3_64_intdigest(word.encode())


class Numbers(dict):
    """The number of each word, computed once per worker."""

    def __missing__(self, word: str) -> int:
        if len(self) > MEMORY:
            self.clear()
        found = self[word] = number(word)
        return found


_NUMBERS = Numbers()


def runs(codes: np.ndarray, size: int) -> np.ndarray:
    """A number for every run of ``size`` codes, in order."""
    n = len(codes) - size + 1
    if n < 1:
        return codes[:0]
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out = (out ^ codes[k : k + n]) * np.uint64(_FACTOR)
            out ^= out >> np.uint64(29)
    return out


def shingle_set(text: str, size: int) -> np.ndarray:
    """The distinct runs of ``size`` lower-case words, sorted; a shorter text is one run."""
    words = _WORD.findall(text.lower())
    codes = np.fromiter(map(_NUMBERS.__getitem__, words), np.uint64, len(words))
    return np.unique(runs(codes, min(size, len(codes)) or 1))
