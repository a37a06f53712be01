"""Vectorised hashing of the words of many texts at once.

Words are runs of bytes other than ASCII white space, with ASCII letters in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text that are hashed together, about; a longer text is taken alone.
GROUP_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.default_rng(20)
_VALUES = _rng.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; distinct values stay distinct."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _powers(size: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size + size // 4, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def word_hashes(parts: list[bytes]) -> list[np.ndarray]:
    """The 64-bit hash of each word, in order, per text."""
    data = np.frombuffer(b"\n".join([b"", *(x.lower() for x in parts), b""]), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data]))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    up, down = _powers(len(data))
    sums = np.cumsum(_VALUES[data] * up[: len(data)], dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    bounds = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in parts]))
    return np.split(hashes, bounds[:-1]) if parts else []


def grouped(parts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``GROUP_BYTES`` with the position of their first."""
    first, size = 0, 0
    for i, x in enumerate(parts):
        size += len(x)
        if size >= GROUP_BYTES:
            yield first, parts[first : i + 1]
            first, size = i + 1, 0
    if first < len(parts):
        yield first, parts[first:]
