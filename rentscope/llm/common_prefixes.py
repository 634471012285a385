"""Common prefixes of any two suffixes of a word sequence, after sorting only some of the suffixes.

Only suffixes that begin at places of a difference cover are sorted: for any two
places, the same few steps lead both to a place of the cover.  A query compares
the words on these steps, and reads the rest from the common prefixes of
neighbours in sorted order, whose minimum over any range a sparse table holds."""

from __future__ import annotations

import numpy as np

#: Places modulo 13 of the cover.  Each difference but 0 occurs exactly once among them.
MODULUS, COVER = 13, (0, 1, 3, 9)


def steps_to_cover() -> np.ndarray:
    """The fewest steps after which two places, given modulo MODULUS, are both in the cover."""
    at = np.arange(MODULUS)
    both = [np.isin(at + step, COVER + tuple(c + MODULUS for c in COVER)) for step in range(MODULUS)]
    return np.array([[next(s for s in range(MODULUS) if both[s][i] and both[s][j]) for j in at] for i in at])


STEPS = steps_to_cover()


class CommonPrefixes:
    """``words`` are integers from 0 on.  Two suffixes must differ somewhere before
    the shorter one ends, as they do if the last word occurs nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(2 * MODULUS, -1, words.dtype)])
        self.rows = len(words) // MODULUS + 2  # for each residue of the cover; at least the last row lies behind all words
        place = np.minimum(np.add.outer(COVER, MODULUS * np.arange(self.rows)).ravel(), len(words))
        n_behind = int((place == len(words)).sum())
        # Ranks by 1, 2, 4, ... blocks of MODULUS words, until all suffixes are told apart.
        ranks = [ranked(*(self.words[place + step] for step in range(MODULUS)))]
        while ranks[-1].max() < len(place) - n_behind:
            span = 1 << len(ranks) - 1
            later = np.zeros((len(COVER), self.rows), np.int64)
            later[:, :-span] = ranks[-1].reshape(len(COVER), self.rows)[:, span:]
            ranks.append(ranked(ranks[-1], later.ravel()))
        order = np.argsort(ranks[-1], kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.table = self.minima(self.neighbours(place, order, ranks))

    def neighbours(self, place: np.ndarray, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Common words of each sorted suffix and the one before it."""
        a, b, common = order[:-1], order[1:], np.zeros(len(order) - 1, np.int64)
        for level in reversed(range(len(ranks))):
            blocks = (ranks[level][a] == ranks[level][b]) << level
            a, b = np.minimum(a + blocks, len(order) - 1), np.minimum(b + blocks, len(order) - 1)
            common += MODULUS * blocks
        alike = np.ones(len(a), bool)
        for step in range(MODULUS):
            alike &= self.words[place[a] + step] == self.words[place[b] + step]
            common += alike
        return np.concatenate([[0], common])

    @staticmethod
    def minima(values: np.ndarray) -> np.ndarray:
        """Row k holds the minimum of 2**k values from each place on."""
        table = [values]
        for level in range(len(values).bit_length() - 1):
            row, half = table[-1].copy(), 1 << level
            row[:-half] = np.minimum(row[:-half], row[half:])
            table.append(row)
        return np.stack(table)

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words that the suffixes from ``i`` and from ``j`` on have in common, for each pair of different places."""
        steps, common, alike = STEPS[i % MODULUS, j % MODULUS], np.zeros(len(i), np.int64), np.ones(len(i), bool)
        for step in range(int(steps.max(initial=0))):
            alike &= (step >= steps) | (self.words[i + step] == self.words[j + step])
            common += alike & (step < steps)
        i, j = self.rank[self.sample((i + steps)[alike])], self.rank[self.sample((j + steps)[alike])]
        first, last = np.minimum(i, j) + 1, np.maximum(i, j)
        level = np.frexp(last - first + 1)[1] - 1
        common[alike] += np.minimum(self.table[level, first], self.table[level, last - (1 << level) + 1])
        return common

    def sample(self, place: np.ndarray) -> np.ndarray:
        """Numbers of places of the cover in the order in which they are held."""
        return np.searchsorted(COVER, place % MODULUS) * self.rows + place // MODULUS


def ranked(*keys: np.ndarray) -> np.ndarray:
    """For each column of ``keys``, most significant first, its place among the distinct columns in sorted order."""
    order = np.lexsort(keys[::-1])
    changed = np.zeros(len(order), bool)
    for key in keys:
        changed[1:] |= key[order][1:] != key[order][:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(changed)
    return ranks
