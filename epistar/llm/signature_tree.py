"""Find all pairs of token sets above a Jaccard similarity with a signature tree.

A set's signature is a bitmap of its tokens. Tree nodes hold the OR of their
members' bitmaps and the range of their sizes. Two nodes can only hold a similar
pair if their bitmaps share enough bits for the overlap that their sizes ask for, so
a traversal of the tree against itself drops most pairs of nodes near the top.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
SIGNATURE_BITS = 1 << 15
#: Pairs of bitmaps compared at once.
TOGETHER = 1 << 12


def least_overlap(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Tokens that sets of sizes n and m must share to reach ``percent`` similarity."""
    return -(-percent * (n + m) // (100 + percent))


class SignatureTree:
    """Sorted arrays of distinct 64-bit tokens, in a tree ordered by size class and least token."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        sizes = np.array([len(s) for s in sets], np.int64)
        least = np.array([s[0] for s in sets], np.uint64)
        self.order = np.lexsort((least, np.ceil(np.log(sizes) / np.log(100 / percent))))
        self.sets = [sets[i] for i in self.order]
        sizes = sizes[self.order]
        bits = np.zeros((len(sets), SIGNATURE_BITS // 64), np.uint64)
        for row, tokens in zip(bits, self.sets):
            place = np.unique(tokens & np.uint64(SIGNATURE_BITS - 1))
            heads = np.flatnonzero(np.append(True, np.diff(place >> np.uint64(6)) > 0))
            row[place[heads] >> np.uint64(6)] = np.bitwise_or.reduceat(
                np.uint64(1) << (place & np.uint64(63)), heads)
        # Tokens beyond the set's bits: several tokens may share one.
        hidden = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, hidden)]
        while len(self.levels[-1][1]) > FANOUT:
            bits, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of nodes could hold a similar pair, by the largest overlap possible."""
        bits, low, high, hidden = self.levels[level]
        keep = (100 * high[a] >= self.percent * low[b]) & (100 * high[b] >= self.percent * low[a])
        for k in range(0, len(a), TOGETHER):
            part = slice(k, k + TOGETHER)
            chosen = np.flatnonzero(keep[part]) + k
            shared = np.bitwise_count(bits[a[chosen]] & bits[b[chosen]]).sum(axis=1, dtype=np.int64)
            keep[chosen] = (shared + np.minimum(hidden[a[chosen]], hidden[b[chosen]])
                            >= least_overlap(low[a[chosen]], low[b[chosen]], self.percent))
        return keep

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sets whose parents could hold a similar pair; their own bitmaps are not compared."""
        a, b = np.triu_indices(len(self.levels[-1][1]))
        for level in range(len(self.levels) - 1, 0, -1):
            keep = self.possible(level, a, b)
            a, b = a[keep], b[keep]
            below = np.arange(FANOUT)
            a, b = (np.broadcast_to(x, (len(a), FANOUT, FANOUT)).ravel() for x in (
                (a[:, None] * FANOUT + below)[:, :, None], (b[:, None] * FANOUT + below)[:, None, :]))
            real = (a <= b) & (b < len(self.levels[level - 1][1]))
            a, b = a[real], b[real]
        return a[a < b], b[a < b]

    def similar(self, a: int, b: int) -> bool:
        x, y = self.sets[a], self.sets[b]
        both = np.concatenate([x, y])
        both.sort()
        return int((both[1:] == both[:-1]).sum()) >= least_overlap(len(x), len(y), self.percent)

    def links(self) -> list[tuple[int, int]]:
        """Links that connect exactly the sets that all similar pairs connect.

        Pairs already connected are skipped; each round takes up to twice as many
        pairs for each set as the one before.
        """
        a, b = self.candidates()
        order = np.lexsort((-a, b))
        a, b = a[order], b[order]
        group, found, each = np.arange(len(self.sets)), [], 1
        while len(a):
            nth = np.arange(len(b)) - np.searchsorted(b, b)
            now = nth < each
            x, y = a[now], b[now]
            keep = self.possible(0, x, y)
            for i, j in zip(x[keep].tolist(), y[keep].tolist()):
                if group[i] != group[j] and self.similar(i, j):
                    found.append((int(self.order[i]), int(self.order[j])))
                    group[group == group[j]] = group[i]
            left = ~now & (group[a] != group[b])
            a, b, each = a[left], b[left], each * 2
        return found
