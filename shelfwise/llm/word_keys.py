"""64-bit keys of all words of many texts, computed for whole blocks at once."""

from __future__ import annotations

from functools import cache

import numpy as np

from shelfwise.llm.texts import LOWER, mix

#: Text bytes that are worked on at once; a longer word is a block of its own.
BLOCK = 1 << 19
_BASE = 0xD1342543DE82EF95
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A random number for each byte, so that similar words get unlike keys.
_NUMBERS = mix(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)), dtype=np.uint64)


@cache
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, BLOCK), _powers(pow(_BASE, -1, 1 << 64), BLOCK)


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words, which are split at ASCII white space and lower-cased
    from A to Z, and where each text's words begin and end.

    A key is the sum of its bytes' numbers, each times a power for its place.
    """
    data = np.frombuffer(b" ".join([*texts, b""]).translate(LOWER), np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))  # words begin and end in turn
    begin, end = edges[::2], edges[1::2]
    keys = np.empty(len(begin), np.uint64)
    done = 0
    while done < len(begin):
        start = begin[done]
        upto = max(int(np.searchsorted(end, start + BLOCK, side="right")), done + 1)
        size = end[upto - 1] - start
        up, down = _block_powers() if size <= BLOCK else (_powers(_BASE, size), np.ones(1, np.uint64))
        sums = np.append(np.uint64(0), np.cumsum(_NUMBERS[data[start : start + size]] * up[:size], dtype=np.uint64))
        first, last = begin[done:upto] - start, end[done:upto] - start
        keys[done:upto] = (sums[last] - sums[first]) * down[first]
        done = upto
    bounds = np.cumsum([0, *[len(text) + 1 for text in texts]])
    return mix(keys), np.searchsorted(begin, bounds)
