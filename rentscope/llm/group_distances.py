"""Sums of absolute differences between all rows of a sparse matrix, from a K²-tree with K = 2.

Each row has a value of its own that stands in all cells without a count.  The tree
halves rows and columns again and again; a quadrant without counts has no node, and
the smallest quadrants with counts are leaves of LEAF x LEAF values.  Two groups of
rows are compared by going down the tree for both at once.  Where neither has a
node, the price of each pair is its difference in those values times the columns."""

from __future__ import annotations

import numpy as np

#: Rows and columns of a leaf, and pairs of leaves compared at once.
LEAF, PAIRS = 8, 4096


def cells(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Quadrants as single numbers.  Halving both places gives the quadrant around them."""
    return rows << 32 | columns


class QuadTree:
    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, empty: np.ndarray, n_columns: int):
        """Cell (rows[i], columns[i]) holds values[i]; all other cells of row r hold empty[r]."""
        self.n_rows, self.n_columns = len(empty), n_columns
        side = max(-(-n // LEAF) for n in (self.n_rows, n_columns, 1))
        self.height = (side - 1).bit_length()
        self.empty = np.zeros(LEAF << self.height, np.int64)
        self.empty[: self.n_rows] = empty
        codes, leaf = np.unique(cells(rows // LEAF, columns // LEAF), return_inverse=True)
        self.nodes = [codes]
        for _ in range(self.height):
            codes = self.nodes[-1]
            self.nodes.append(np.unique(cells((codes >> 32) >> 1, (codes & 0xFFFFFFFF) >> 1)))
        self.leaves = np.repeat(self.empty.reshape(-1, LEAF)[self.nodes[0] >> 32][:, :, None], LEAF, axis=2)
        self.leaves[leaf, rows % LEAF, columns % LEAF] = values

    def find(self, level: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """The number of each quadrant's node, or -1."""
        codes, nodes = cells(rows, columns), self.nodes[level]
        at = np.minimum(np.searchsorted(nodes, codes), len(nodes) - 1)
        return np.where(nodes[at] == codes, at, -1) if len(nodes) else np.full(len(codes), -1)

    def distances(self) -> np.ndarray:
        """For each pair of rows, the sum of absolute differences over all columns."""
        used = -(-self.n_rows // LEAF)
        free = np.zeros((used, used), np.int64)  # columns in which neither block of rows has a node
        a, b, c = (np.zeros(1, np.int64) for _ in range(3))
        for level in range(self.height, -1, -1):
            if level < self.height:
                a, b, c = ((2 * x[:, None] + half).ravel() for x, half in zip((a, b, c), np.indices((2, 2, 2)).reshape(3, 8)))
                inside = (a <= b) & (b << level < used) & (c * LEAF << level < self.n_columns)
                a, b, c = a[inside], b[inside], c[inside]
            one, other = self.find(level, a, c), self.find(level, b, c)
            none = (one < 0) & (other < 0)
            here = np.zeros((-(-used >> level), -(-used >> level)), np.int64)
            first = c[none] * LEAF << level
            np.add.at(here, (a[none], b[none]), np.minimum(LEAF << level, self.n_columns - first))
            free += here.repeat(1 << level, axis=0).repeat(1 << level, axis=1)[:used, :used]
            a, b, c, one, other = (x[~none] for x in (a, b, c, one, other))
        total = np.zeros((used, used, LEAF, LEAF), np.int64)
        for at in range(0, len(a), PAIRS):
            i, j, k = a[at : at + PAIRS], b[at : at + PAIRS], c[at : at + PAIRS]
            left, right = self.values(one[at : at + PAIRS], i), self.values(other[at : at + PAIRS], j)
            inside = k[:, None] * LEAF + np.arange(LEAF) < self.n_columns
            apart = np.abs(left[:, :, None, :] - right[:, None, :, :]) * inside[:, None, None, :]
            np.add.at(total, (i, j), apart.sum(axis=3))
        square = lambda x: x.transpose(0, 2, 1, 3).reshape(used * LEAF, used * LEAF)[: self.n_rows, : self.n_rows]
        empty = self.empty[: self.n_rows]
        priced = square(np.broadcast_to(free[:, :, None, None], total.shape)) * np.abs(empty[:, None] - empty)
        upper = np.triu(square(total) + priced, 1)
        return upper + upper.T

    def values(self, leaf: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The values of leaves; where there is none, those of empty cells."""
        missing = np.repeat(self.empty.reshape(-1, LEAF)[rows][:, :, None], LEAF, axis=2)
        return np.where((leaf >= 0)[:, None, None], self.leaves[leaf], missing) if len(self.leaves) else missing
