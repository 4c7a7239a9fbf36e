"""Helpers for processing Arrow batches on executors."""

from collections.abc import Iterator

import numpy as np


def batch_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous slices that each cost at most ``budget`` plus one item."""
    batch_ids = (np.cumsum(costs, dtype=np.int64) - costs) // budget
    boundaries = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(costs)]
    return map(slice, boundaries, boundaries[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
