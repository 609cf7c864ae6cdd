"""How far two places of a sequence agree, answered for many pairs of places at once.

Only the suffixes at places of a difference cover are sorted. A difference cover is a
set of remainders such that any two places reach it together within a few steps.
A query compares the few elements before that point one by one; the rest is the least
common prefix between the two sampled suffixes in sorted order, which a sparse table
of minima gives at once.
"""

from __future__ import annotations

import numpy as np

MODULUS, COVER = 13, (0, 1, 3, 9)  # every difference modulo 13 occurs between two of the four


def _steps_to_cover() -> np.ndarray:
    """For two remainders, the fewest steps after which both are in the cover."""
    r = np.arange(MODULUS)
    both = [np.isin((r[:, None] + d) % MODULUS, COVER) & np.isin((r + d) % MODULUS, COVER) for d in r]
    return np.argmax(both, axis=0)


STEPS = _steps_to_cover()


def _ranked(*keys: np.ndarray) -> np.ndarray:
    """The rank of every row of keys (first key first), equal for equal rows, from 1."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new) + 1
    return ranks


class CommonExtensions:
    """Answers for a sequence of whole numbers from 0.

    A number that occurs once ends every agreement: put one behind each of several
    sequences to ask about all of them at once.
    """

    def __init__(self, elements: np.ndarray):
        n = len(elements) + 1
        # Behind the end stand numbers that occur nowhere else; the first of them counts as a place.
        self.elements = np.append(elements, -1 - np.arange(MODULUS)).astype(np.int64)
        places = np.flatnonzero(np.isin(np.arange(n) % MODULUS, COVER))
        self.slot = np.full(n + MODULUS - 1, len(places))
        self.slot[places] = np.arange(len(places))
        self.places = places
        # Ranks by the first 13 elements, then twice as many each time, until all differ.
        # Rank 0 is that of suffixes which begin behind the end.
        levels = [np.append(_ranked(*(self.elements[places + i] for i in range(MODULUS))), 0)]
        while len(places) and levels[-1].max() < len(places):
            ranks = levels[-1]
            levels.append(np.append(_ranked(ranks[:-1], ranks[self._after(np.arange(len(places)), len(levels) - 1)]), 0))
        self.rank = levels[-1] - 1
        self._minima = self._sparse_table(levels)

    def _after(self, slots: np.ndarray, level: int) -> np.ndarray:
        """The slots of the places that lie 13 * 2**level further on."""
        place = np.append(self.places, len(self.slot))[slots] + (MODULUS << level)
        return self.slot[np.minimum(place, len(self.slot) - 1)]

    def _direct(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many elements agree from ``a`` and ``b`` on, up to ``most`` (13 at the most)."""
        agreed, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        for i in range(MODULUS):
            open_ = open_[most[open_] > i]
            open_ = open_[self.elements[a[open_] + i] == self.elements[b[open_] + i]]
            agreed[open_] += 1
        return agreed

    def _sparse_table(self, levels: list[np.ndarray]) -> list[np.ndarray]:
        """Minima, over 1, 2, 4 ... neighbours, of the agreement of sampled suffixes next in order."""
        if len(self.places) < 2:
            return [np.zeros(0, np.int32)]
        order = np.argsort(self.rank[:-1])
        a, b = order[:-1], order[1:]
        agreed = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = levels[level][a] == levels[level][b]
            agreed += same * (MODULUS << level)
            a, b = (np.where(same, self._after(x, level), x) for x in (a, b))
        # The rest is shorter than a step of the lowest level, and the suffixes differ before their end.
        agreed += self._direct(self.places[a], self.places[b], np.full(len(a), MODULUS))
        table = [agreed.astype(np.int32)]
        while (width := 1 << len(table)) <= len(agreed):
            table.append(np.minimum(table[-1][:-width // 2], table[-1][width // 2:]))
        return table

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many elements agree from ``a`` and ``b`` (other places) on."""
        steps = STEPS[a % MODULUS, b % MODULUS]
        agreed = self._direct(a, b, steps)
        far = np.flatnonzero(agreed == steps)
        ranks = np.sort([self.rank[self.slot[x[far] + steps[far]]] for x in (a, b)], axis=0)
        width = np.frexp(ranks[1] - ranks[0])[1] - 1  # of the largest power of two that fits between
        for level in np.unique(width):
            here, minima = width == level, self._minima[level]
            agreed[far[here]] += np.minimum(minima[ranks[0][here]], minima[ranks[1][here] - (1 << level)])
        return agreed
