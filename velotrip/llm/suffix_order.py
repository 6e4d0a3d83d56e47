"""Sorting suffixes by a difference cover.

Of every three neighbouring positions two are sampled, so that any two
suffixes reach sampled positions by the same short step.  The sampled
suffixes are sorted first: their leading triples of letters are sorted and
named, and the names form a shorter text whose suffixes are sorted in the
same way.  The rest then sort by one letter and the rank behind it, and the
two lists are merged.
"""

from __future__ import annotations

import numpy as np


def _packed(columns: list[np.ndarray], limits: list[int]) -> np.ndarray:
    """One number for each row that sorts as its columns do."""
    packed = columns[0].astype(np.uint64)
    room = limits[0]
    for column, limit in zip(columns[1:], limits[1:]):
        if room * limit >= 2**64:  # too wide: ranks take the place of numbers
            values, packed = np.unique(packed, return_inverse=True)
            packed, room = packed.astype(np.uint64), len(values)
        packed = packed * np.uint64(limit) + column.astype(np.uint64)
        room *= limit
    return packed


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """The rank of each suffix of ``text``, whose letters are positive.

    Suffixes that agree in at least their first ``depth`` letters may share a
    rank; ranks start at 1 and otherwise follow the order of the suffixes.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    letters = np.concatenate([text, np.zeros(3, text.dtype)]).astype(np.int64)
    limit = int(letters.max()) + 1
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([one, two])
    triples = _packed([letters[sampled + k] for k in range(3)], [limit] * 3)
    order = np.argsort(triples, kind="stable")
    ordered = triples[order]
    names = np.empty(len(sampled), np.int64)
    names[order] = 1 + np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    if len(names) and names[order[-1]] < len(names) and depth > 3:
        names = suffix_ranks(names, -(-depth // 3))

    ranks = np.zeros(n + 3, np.int64)
    ranks[sampled] = names
    top = int(names.max(initial=0)) + 1
    rest = np.arange(0, n, 3)
    # A suffix of the rest is compared with either kind of sampled one by the
    # letters in front of the next position at which both are sampled.
    by_one = [letters, np.append(ranks[1:], 0)]
    by_two = [letters, np.append(letters[1:], 0), np.concatenate([ranks[2:], [0, 0]])]
    behind = np.zeros(len(rest), np.int64)
    before = {}
    for kind, columns, limits in ((one, by_one, [limit, top]), (two, by_two, [limit, limit, top])):
        kind = kind[kind < n]
        keys = _packed([column[np.concatenate([kind, rest])] for column in columns], limits)
        mine, others = keys[: len(kind)], keys[len(kind) :]
        behind += np.searchsorted(np.sort(mine), others, "left")
        before[id(kind)] = (kind, np.searchsorted(np.sort(others), mine, "left"))
    out = np.zeros(n, np.int64)
    own = _packed([column[rest] for column in by_one], [limit, top])
    out[rest] = np.searchsorted(np.sort(own), own, "left") + behind
    inside = sampled < n
    first = np.searchsorted(np.sort(names[inside]), names[inside], "left")
    out[sampled[inside]] = first
    for kind, smaller in before.values():
        out[kind] += smaller
    return out + 1
