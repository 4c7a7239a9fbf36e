"""Segment trees over byte positions, whose roots hold the leftmost pair of lowest rank.

There is one tree per row of pair ranks, and the row width is a power of two. Positions are flat
indices across all rows. Each node packs the rank in its high bits and the position in its low bits,
so taking the minimum breaks ties by leftmost position.
"""

from collections.abc import Iterator

import numpy as np

NO_PAIR = (1 << 30) - 1
_POSITION_MASK = (1 << 32) - 1


class VectorizedSegmentTrees:
    """Processes all trees at once: ranks and positions are arrays with one entry per active row."""

    def __init__(self, ranks: np.ndarray):
        self._width = ranks.shape[1]
        self._nodes = _build(ranks)
        self._heights = np.arange(self._width.bit_length())[:, None]

    def minima(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the roots' ranks and positions, re-read at each step, until no pairs remain."""
        roots = self._nodes[1 :: 2 * self._width]
        while len(active_roots := roots[roots < NO_PAIR << 32]):
            yield active_roots >> 32, active_roots & _POSITION_MASK

    def update(self, positions: np.ndarray, ranks: np.ndarray | int) -> None:
        """Set at most one leaf per row; recompute ancestors as a running minimum over siblings."""
        offsets = positions & (self._width - 1)
        path = 2 * (positions - offsets) + ((self._width + offsets) >> self._heights)
        values = np.empty_like(path)
        values[0], values[1:] = ranks << 32 | positions, self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(values)


class SequentialSegmentTrees:
    """Processes one tree at a time using Python ints, which is faster when there are few rows."""

    def __init__(self, ranks: np.ndarray):
        self._width = ranks.shape[1]
        self._nodes = memoryview(_build(ranks))

    def minima(self) -> Iterator[tuple[int, int]]:
        """Yield each root's rank and position, re-read at each step, until no pairs remain."""
        for root in range(1, len(self._nodes), 2 * self._width):
            while (min_value := self._nodes[root]) < NO_PAIR << 32:
                yield min_value >> 32, min_value & _POSITION_MASK

    def update(self, position: int, rank: int) -> None:
        """Set one leaf and update its ancestors, stopping at the first unchanged node."""
        nodes = self._nodes
        offset = position & (self._width - 1)
        tree_start = 2 * (position - offset)
        node = self._width + offset
        min_value = rank << 32 | position
        while node and nodes[index := tree_start + node] != min_value:
            nodes[index] = min_value
            if (sibling := nodes[index ^ 1]) < min_value:
                min_value = sibling
            node >>= 1


def _build(ranks: np.ndarray) -> np.ndarray:
    """Build all trees in one flat array, each in heap order: node 1 is the root, node 0 padding."""
    levels = [ranks << 32 | np.arange(ranks.size).reshape(ranks.shape)]
    while levels[0].shape[1] > 1:
        levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
    return np.hstack([levels[0], *levels]).ravel()
