"""Word shingles of many texts at once, as 64-bit hashes.

A group of texts is one array of bytes.  A polynomial hash over it gives the
hash of any stretch from two of its running sums, so words and runs of words
are hashed without a Python loop over them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

# A-Z count as a-z.
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32

# Words are runs of ASCII letters and digits and of characters beyond ASCII.
_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_IN_WORD[128:] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes with every bit spread over all others."""
    values = values ^ values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 to ``n`` - 1, modulo 2 to the power of 64."""
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers, out=powers)


def _running_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return sums


def hashed_stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the bytes from each of ``starts`` up to its end."""
    sums = _running_sums(data)
    # Shifted back to the front, equal stretches have equal sums.
    return mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts])


def hashed_windows(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each place that has so many."""
    n = max(0, len(data) - size + 1)
    sums = _running_sums(data)
    return mixed((sums[size : size + n] - sums[:n]) * _powers_of(_INVERSE, n))


def hashed_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the number of the text it stands in."""
    coded = [text.encode() for text in texts]
    data = np.frombuffer(b"\0".join([*coded, b""]), np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    hashes = hashed_stretches(_LOWERED[data], starts, ends)
    borders = np.cumsum([len(text) + 1 for text in coded])
    return hashes, np.searchsorted(borders, starts, "right")


def hashed_shingles(texts: Sequence[str], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words, and the number of its text.

    A text of fewer words, but not none, is one shingle.
    """
    words, owners = hashed_words(texts)
    if not len(words):
        return words, owners
    first = np.concatenate([[True], owners[1:] != owners[:-1]])
    runs = np.zeros(len(words), np.uint64)
    full = np.zeros(len(words), bool)
    factor = np.uint64(1)
    for k in range(size):
        n = len(words) - k
        if n <= 0:
            break
        same = owners[k:] == owners[:n]
        runs[:n] += np.where(same, words[k:] * factor, np.uint64(0))
        factor = np.multiply(factor, _STEP)
        if k == size - 1:
            full[:n] = same
    # A short text has no full run; its first word then carries all of it.
    counts = np.bincount(owners)
    kept = full | first & (counts[owners] < size)
    return mixed(runs[kept]), owners[kept]
