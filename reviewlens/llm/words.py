"""Words of whole batches of texts as numpy arrays.

A batch is one byte array. Words get a 64-bit hash from prefix sums over it, so no Python object is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers have inverses modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CHUNK = 1 << 16  # bytes of text handled at a time

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
MARKS = np.zeros(256, bool)  # all of ASCII but digits and letters
MARKS[:128] = [not chr(c).isalnum() for c in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; the map is one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base)]), dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * _CHUNK), _powers(_BASE_INVERSE, 2 * _CHUNK)


@dataclass
class Words:
    """Words of a batch: text i has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray  # the lower-cased bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def split_words(texts, lower: bool = True, between: np.ndarray = SPACE) -> Words:
    """Split texts at ASCII white space, or at the bytes of another set; null has no words. A-Z are lower-cased first,
    unless told otherwise."""
    encoded = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    if lower:
        data = _LOWER[data]
    lengths = np.fromiter((len(e) for e in encoded), np.int64, len(encoded)) + 1
    bounds = np.concatenate([[0], np.cumsum(lengths)])[: len(encoded) + 1]
    space = np.concatenate([[True], between[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[0::2], edges[1::2]
    return Words(data, starts, ends, _hashes(data, starts, ends), np.searchsorted(starts, bounds))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):  # chunks of whole words; a word beyond a chunk's size gets one of its own
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _CHUNK, "right")))
        a, b = starts[first:last], ends[first:last]
        low, span = int(a[0]), int(b[-1] - a[0])
        up, down = (_UP, _DOWN) if span <= len(_UP) else (_powers(_BASE, span + 1), _powers(_BASE_INVERSE, span + 1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data[low : low + span]] * up[:span], dtype=np.uint64)])
        out[first:last] = mix((sums[b - low] - sums[a - low]) * down[a - low])
        first = last
    return out
