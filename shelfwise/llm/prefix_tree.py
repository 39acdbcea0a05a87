"""Exact similarity join of a bounded number of ordered sets with a prefix tree."""

from __future__ import annotations

from bisect import bisect_right
from collections import deque

import numpy as np

RUN = 16


class _Node:
    """A run of elements that all sets below share, after the runs above it."""

    __slots__ = ("children", "ends", "live", "longest", "run", "shortest")

    def __init__(self, run: tuple[int, ...]):
        self.run, self.children, self.ends = run, {}, []
        self.live, self.shortest, self.longest = 0, 1 << 62, 0


class PrefixTree:
    """Sets in ascending element order, stored so that equal beginnings are kept once.

    ``percent`` is the least Jaccard similarity of a match.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, [len(s) for s in sets]
        self.root, self.paths = _Node(()), []
        for at, elements in enumerate(sets):
            values, node = elements.tolist(), self.root
            path = [node]
            for start in range(0, len(values), RUN):
                run = tuple(values[start:start + RUN])
                if run not in node.children:
                    node.children[run] = _Node(run)
                node = node.children[run]
                path.append(node)
            node.ends.append(at)
            self.paths.append(path)
            for step in path:
                step.live += 1
                step.shortest, step.longest = min(step.shortest, len(values)), max(step.longest, len(values))

    def remove(self, at: int) -> None:
        """Take a set out of later searches."""
        for node in self.paths[at]:
            node.live -= 1
        self.paths[at][-1].ends.remove(at)

    def similar(self, elements: np.ndarray) -> list[int]:
        """The stored sets that match ``elements``.

        Overlap is counted once per shared beginning. A subtree is left as
        soon as the overlap so far plus what remains on the shorter side
        cannot reach what its smallest set needs.
        """
        values = elements.tolist()
        own, size, found = set(values), len(values), []
        stack = [(self.root, 0, 0)]
        while stack:
            node, overlap, depth = stack.pop()
            for at in node.ends:
                if 100 * overlap >= self.percent * (size + self.sizes[at] - overlap):
                    found.append(at)
            for child in node.children.values():
                if not child.live:
                    continue
                shared = overlap + len(own.intersection(child.run))
                deep = depth + len(child.run)
                rest = min(size - bisect_right(values, child.run[-1]), child.longest - deep)
                if (100 + self.percent) * (shared + rest) >= self.percent * (size + child.shortest):
                    stack.append((child, shared, deep))
        return found


def linked_groups(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first set that it reaches through matches.

    Sets leave the tree once they are reached, so a group of near copies
    costs one search per member and not one per pair, while every set is
    still searched against all that no group has reached.
    """
    tree, first = PrefixTree(sets, percent), [-1] * len(sets)
    for start in range(len(sets)):
        if first[start] >= 0:
            continue
        first[start] = start
        tree.remove(start)
        waiting = deque([start])
        while waiting and tree.root.live:
            for at in tree.similar(sets[waiting.popleft()]):
                first[at] = start
                tree.remove(at)
                waiting.append(at)
    return first
