"""DartMinHash signatures of weighted sets.

Imagine the weight of each element as a stretch on a line, with a second
axis for rank.  Hash functions throw the same darts onto every element's
region, evenly spread; a set is hit by the darts that fall within its
weights.  Each dart belongs to one of ``k`` coordinates, and a set's
signature holds, for each, its dart of lowest rank.  Two sets agree on a
coordinate with the probability of their weighted Jaccard similarity, and
only darts of low rank ever need to be thrown: about ``k ln k`` for a set,
however many elements it has.
"""

from __future__ import annotations

import math

import numpy as np

from velotrip.llm.shingles import mixed

_THROW = np.uint64(0xA0761D6478BD642F)
_UNIT = 2.0**-53


def unit_strips(elements: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """A hash for each occurrence of an element in its set.

    The n-th occurrence of an element has the same hash in every set.  An
    element that occurs w times so covers w strips of weight 1.
    """
    keys = mixed(elements + owners.astype(np.uint64) * _THROW)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    starts = np.flatnonzero(new)
    nth = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    strips = np.empty_like(keys)
    strips[order] = elements[order] + nth.astype(np.uint64) * _THROW
    return mixed(strips)


def dart_minhash(strips: np.ndarray, owners: np.ndarray, n_sets: int, k: int) -> np.ndarray:
    """Signatures (``n_sets`` x ``k``) of sets given as strips of weight 1.

    A set without strips has a signature of zeros.
    """
    signatures = np.zeros(n_sets * k, np.uint64)
    sizes = np.bincount(owners, minlength=n_sets)
    highest = (k * math.log(k) + 2 * k) / np.maximum(sizes, 1)  # rank that gives so many darts
    missing = sizes > 0
    while missing.any():
        some = missing[owners]
        strip, owner = strips[some], owners[some]
        rank = np.zeros(len(strip))
        ranks, places, darts = [], [], []
        throw = 0
        while len(strip):
            throw += 1
            dart = mixed(strip + np.array([throw], np.uint64) * _THROW)
            # Gaps between the ranks of an element's darts are exponential.
            rank = rank - np.log1p(-(dart >> np.uint64(11)).astype(float) * _UNIT)
            hit = rank < highest[owner]
            strip, owner, rank, dart = strip[hit], owner[hit], rank[hit], mixed(dart[hit])
            ranks.append(rank)
            places.append(owner * k + (dart % np.uint64(k)).astype(np.int64))
            darts.append(dart)
        order = np.argsort(np.concatenate(ranks))[::-1]
        found = np.concatenate(places)[order]
        signatures[found] = np.concatenate(darts)[order]  # the lowest rank is written last
        filled = np.zeros(n_sets * k, bool)
        filled[found] = True
        missing &= ~filled.reshape(n_sets, k).all(axis=1)
        highest *= 2
    return signatures.reshape(n_sets, k)
