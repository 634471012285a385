"""Finding similar sets in memory with a tree of bitmaps.

Every set has a bitmap with one bit for each of its members, by their hash.  A
node of the tree holds the bitmaps of its sets combined by OR and the range of
their sizes.  Two trees are walked together.  A pair of nodes is left out as
soon as the bits that both share are fewer than any linked pair below them would
need, or their sizes lie too far apart, or all their sets are already known to
belong together.
"""

from __future__ import annotations

import numpy as np

BITS = 4096
#: Sets are linked if their intersection is at least 4/5 of their union.
SHARE, WHOLE = 4, 5


def linked(x: np.ndarray, y: np.ndarray) -> bool:
    """If two sorted arrays of distinct hashes are similar enough."""
    if SHARE * max(len(x), len(y)) > WHOLE * min(len(x), len(y)):
        return False
    both = np.concatenate((x, y))
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return WHOLE * common >= SHARE * (len(both) - common)


class Node:
    """Some sets of a group, by their numbers."""

    __slots__ = ("items", "parts", "bits", "least", "most", "needed", "one")

    def __init__(self, items: list[int], parts: tuple, bits: int, least: int, most: int, needed: int):
        self.items, self.parts, self.bits, self.least, self.most, self.needed = items, parts, bits, least, most, needed
        self.one = len(items) == 1  # all sets are known to belong together


class SimilarSets:
    """Groups sets by their links; ``together`` says which belong together from the start."""

    def __init__(self, sets: list[np.ndarray], together: list[int] | None = None):
        self.sets, self.root, self.links = sets, list(range(len(sets))), []
        first: dict[int, int] = {}
        for i, label in enumerate(together or []):
            self.root[i] = first.setdefault(label, i)

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def tree(self, items: list[int]) -> Node:
        """A tree over the sets ``items``; sets that begin alike, and so are likely similar, come to stand together."""
        level = []
        for i in sorted(items, key=lambda i: (int(self.sets[i][0]), len(self.sets[i]))):
            x = self.sets[i]
            flags = np.zeros(BITS, bool)
            flags[x & np.uint64(BITS - 1)] = True
            bits = int.from_bytes(np.packbits(flags).tobytes(), "little")
            # A linked set lacks a fifth of these members at most, and so at most as many bits.
            level.append(Node([i], (), bits, len(x), len(x), bits.bit_count() - len(x) * (WHOLE - SHARE) // WHOLE))
        while len(level) > 1:
            pairs = [level[i : i + 2] for i in range(0, len(level), 2)]
            level = [p[0] if len(p) == 1 else Node(p[0].items + p[1].items, tuple(p), p[0].bits | p[1].bits, min(p[0].least, p[1].least), max(p[0].most, p[1].most), min(p[0].needed, p[1].needed)) for p in pairs]
        return level[0]

    def is_one(self, node: Node) -> bool:
        if not node.one:
            a, b = node.parts
            node.one = self.is_one(a) and self.is_one(b) and self.find(a.items[0]) == self.find(b.items[0])
        return node.one

    def join(self, a: Node, b: Node) -> None:
        """Links the sets of two nodes wherever that connects sets which weren't connected before."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if SHARE * b.least > WHOLE * a.most or SHARE * a.least > WHOLE * b.most:
                continue
            if a is not b and (a.bits & b.bits).bit_count() < max(a.needed, b.needed):
                continue
            if self.is_one(a) and self.is_one(b) and self.find(a.items[0]) == self.find(b.items[0]):
                continue
            if a is b:
                todo += [(a.parts[0], a.parts[1]), (a.parts[1], a.parts[1]), (a.parts[0], a.parts[0])]
            elif a.parts or b.parts:
                wide, other = (a, b) if len(a.items) >= len(b.items) else (b, a)
                todo += [(part, other) for part in wide.parts]
            elif linked(self.sets[a.items[0]], self.sets[b.items[0]]):
                self.links.append((a.items[0], b.items[0]))
                self.root[self.find(a.items[0])] = self.find(b.items[0])
