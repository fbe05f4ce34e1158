"""Word shingles of texts as 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np

#: Words in a shingle. A text with fewer is one shingle.
WORDS = 5
#: Values in a signature; the first BANDS * ROWS of them make up the bands. Two texts with a
#: similarity of 0.75 share no band with a probability of about 2e-5.
VALUES, BANDS, ROWS = 256, 40, 5

_random = np.random.default_rng(20_240_601)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACE = _random.integers(0, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = (_random.integers(0, 1 << 31, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)).astype(np.uint32)
_SHIFT = _random.integers(0, 1 << 32, VALUES, dtype=np.uint64).astype(np.uint32)
_BAND = _random.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class ShingleHasher:
    """Hashes the words of a whole text at once.

    A word's hash is the sum of its bytes' random numbers times powers of a base. The sums
    up to each byte give those of all words by subtraction.
    """

    def __init__(self):
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _reserve(self, n: int) -> None:
        if n > len(self.powers):
            size = max(n, 2 * len(self.powers))
            self.powers = np.cumprod(np.append(np.uint64(1), np.full(size, _BASE)), dtype=np.uint64)
            self.inverses = np.cumprod(np.append(np.uint64(1), np.full(size, _INVERSE)), dtype=np.uint64)

    def distinct(self, text: str | None) -> np.ndarray:
        """Hashes of the text's distinct shingles, sorted; empty if it has no words."""
        raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
        self._reserve(len(raw) + 1)
        letters = np.zeros(len(raw) + 2, dtype=bool)
        letters[1:-1] = ~_SPACE[raw]
        edges = np.flatnonzero(letters[1:] != letters[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[raw] * self.powers[: len(raw)], out=sums[1:])
        words = _mixed((sums[ends] - sums[starts]) * self.inverses[starts])
        size = min(WORDS, len(words))
        shingles = np.full(len(words) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            shingles += words[i : i + len(shingles)] * _PLACE[i]
        return np.unique(_mixed(shingles))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low halves of the least values that the shingles take under each hash function."""
    least = np.full(VALUES, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        some = short[at : at + 512]
        np.minimum(least, (_FACTOR[:, None] * some + _SHIFT[:, None]).min(axis=1), out=least)
    return least.astype(np.uint16)


def bands(signatures: np.ndarray) -> np.ndarray:
    """For each signature one number for each band, equal where the band's values are equal."""
    rows = signatures[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
    return _mixed((rows * _BAND).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)


def first_shared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The number of the first band that each two signatures (row by row) share."""
    equal = (one[:, : BANDS * ROWS] == other[:, : BANDS * ROWS]).reshape(-1, BANDS, ROWS).all(axis=2)
    return bands(one)[np.arange(len(one)), equal.argmax(axis=1)]


def similar(one: np.ndarray, other: np.ndarray, percent: int = 75) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)
