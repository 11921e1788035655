"""Words of texts as 64-bit hashes, computed for whole batches at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of a word: everything but ASCII white space.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[32, *range(9, 14)]] = False
#: Bytes of a word: digits, lower-case letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers.get(name, ())) < n:
        row = np.full(n, base, np.uint64)
        row[0] = 1
        _powers[name] = np.multiply.accumulate(row)
    return _powers[name][:n]


def polynomial(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse: a difference of prefix sums over the first, times the second, hashes a substring."""
    return _power("up", _BASE, n), _power("down", pow(_BASE, -1, 1 << 64), n)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: list[bytes], word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, in order, and how many of them each text has.

    ``word_bytes`` tells for each byte value whether it belongs to words.
    """
    counts, hashes = np.zeros(len(texts), np.int64), []
    group: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        group.append(i)
        size += len(text) + 1
        if size >= _PIECE or i == len(texts) - 1:
            data = np.frombuffer(b" ".join([texts[j] for j in group]) + b" ", np.uint8)
            ends_of_texts = np.cumsum([len(texts[j]) + 1 for j in group])
            starts, h = _hash_block(data, word_bytes)
            counts[group] = np.diff(np.searchsorted(starts, ends_of_texts), prepend=0)
            hashes.append(h)
            group, size = [], 0
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), counts


def _hash_block(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word; long texts are hashed piece by piece, cut outside words."""
    data = _LOWER[data]
    inside = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        first = starts[a]
        b = max(a + 1, int(np.searchsorted(ends, first + 2 * _PIECE, side="right")))
        n = int(ends[b - 1] - first)
        up, down = polynomial(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data[first : first + n].astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
        s, e = starts[a:b] - first, ends[a:b] - first
        hashes[a:b] = (sums[e] - sums[s]) * down[s]
        a = b
    return starts, mixed(hashes)
