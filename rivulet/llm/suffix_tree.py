"""Suffix trees of integer sequences, for longest common extensions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def build(symbols: Sequence[int], alphabet: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's construction over ``symbols``, whose last one occurs nowhere
    else; all are below ``alphabet``.

    Returns the edges (``node * alphabet + first symbol`` to the node below, the
    root being 0), the number of symbols above every inner node, and for every
    leaf the start of its suffix (-1 for inner nodes).
    """
    below: dict[int, int] = {}
    start, end, link, depth, suffix = [0], [0], [0], [0], [-1]
    total = len(symbols)
    node = edge = length = waiting = leaves = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * alphabet + symbols[edge]
            child = below.get(key)
            if child is not None:
                span = min(end[child], i + 1) - start[child]
                if length >= span:  # the active point lies below this node
                    edge, length, node = edge + span, length - span, child
                    continue
                if symbols[start[child] + length] == symbol:  # all shorter suffixes are there too
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = len(start)
                start.append(start[child])
                end.append(start[child] + length)
                link.append(0)
                depth.append(waiting - 1)
                suffix.append(-1)
                below[key] = inner
                start[child] += length
                below[inner * alphabet + symbols[start[child]]] = child
                above, key = inner, inner * alphabet + symbol
            else:
                above = node
            below[key] = len(start)
            start.append(i)
            end.append(total)
            link.append(0)
            depth.append(0)
            suffix.append(leaves)
            leaves += 1
            if unlinked:
                link[unlinked] = above
            unlinked = above
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return below, depth, suffix


class CommonPrefixes:
    """How far two suffixes of a sequence agree, in constant time each.

    Two suffixes agree down to the lowest common ancestor of their leaves. On an
    Euler tour of the tree that is the highest node between the two, so a tour
    that keeps the highest node between neighbouring leaves, and a table of
    minima over it, answer every query.
    """

    def __init__(self, symbols: Sequence[int]):
        """Symbols are above 0; the end of the sequence sorts before them."""
        alphabet = max(symbols, default=0) + 1
        below, depth, suffix = build([*symbols, 0], alphabet)
        keys = np.fromiter(below.keys(), "int64", len(below))
        order = np.argsort(keys)
        children = np.fromiter(below.values(), "int64", len(below))[order].tolist()
        first = np.searchsorted(keys[order] // alphabet, np.arange(len(depth) + 1)).tolist()
        leaves, highest = [], []
        reached, tour = 0, [0]
        while tour:
            node = tour.pop()
            if node < 0:  # back at an inner node, between two of its children
                reached = depth[~node]
            elif suffix[node] >= 0:
                leaves.append(suffix[node])
                highest.append(reached)
            else:
                *others, last = children[first[node] : first[node + 1]]
                tour.append(last)
                for child in reversed(others):
                    tour += (~node, child)
        self.rank = np.empty(len(leaves), "int64")  #: place of every suffix in sorted order
        self.rank[leaves] = np.arange(len(leaves))
        self._highest = np.asarray(highest, "int32")

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix length of the suffixes at ``a`` and ``b`` (never
        equal), which may lie at the very end."""
        low = np.minimum(self.rank[a], self.rank[b]) + 1
        high = np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        out, table = np.zeros(len(low), "int64"), self._highest
        for k in range(int(level.max(initial=-1)) + 1):  # table[i]: least of 2**k entries from i on
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
            table = np.minimum(table[: -(1 << k)], table[1 << k :])
        return out
