"""Bit-sliced Hamming search over 64-bit fingerprints.

A block is 64 transposed fingerprints: word p holds bit p of each, one per lane. One XOR then
compares a query bit with the whole block, and a few counter words accumulate the Hamming distances
of all 64 lanes in parallel.
"""

from collections.abc import Iterator

import numpy as np

from duecast.llm.batches import lengths_to_offsets, batch_slices

LANES = 64
PLANES_PER_CHECK = 8
BLOCKS_PER_STEP = 1 << 14
ALL_LANES = ~np.uint64(0)
# Entry n has the lanes below n set.
_LOWER_LANE_MASKS = np.array([(1 << n) - 1 for n in range(LANES + 1)], np.uint64)


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all (i, j) within ``radius`` where ``starts[i] <= j < ends[i]``."""
    planes = bit_planes(fingerprints)
    n_blocks = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    for batch in batch_slices(n_blocks, BLOCKS_PER_STEP):
        counts = n_blocks[batch]
        query = np.repeat(np.arange(batch.start, batch.stop), counts)
        block_offset = np.arange(len(query)) - np.repeat(
            lengths_to_offsets(counts)[:-1], counts
        )
        block = starts[query] // LANES + block_offset
        low, high = (
            np.clip(bound[query] - block * LANES, 0, LANES) for bound in (starts, ends)
        )
        excluded = _LOWER_LANE_MASKS[low] | ~_LOWER_LANE_MASKS[high]
        matches, lanes = _lanes_within_radius(
            planes, block, fingerprints[query], excluded, radius
        )
        hit, lane = np.nonzero(_bits(lanes))
        yield query[matches[hit]], block[matches[hit]] * LANES + lane


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64-bit words indexed by bit position and block."""
    blocks = _bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).reshape(
        -1, LANES, 64
    )
    packed = np.packbits(blocks.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)[..., 0]


def _lanes_within_radius(
    planes: np.ndarray,
    block: np.ndarray,
    query: np.ndarray,
    excluded: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block; return the indices and lane masks of those with matches.

    The counters are initialised to overflow as soon as the distance exceeds the radius, and an
    overflow excludes its lane. A block is pruned once all its lanes are excluded.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(block), ALL_LANES * (bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    active = np.arange(len(block))
    for plane in range(0, 64, 2):
        a, b = (planes[p][block] ^ -(query >> p & 1) for p in (plane, plane + 1))
        # A carry-save adder processes two planes at once, so only one carry propagates.
        partial_sum = a ^ b
        carry = (a & b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        excluded |= carry
        if (plane + 2) % PLANES_PER_CHECK == 0:
            remaining = np.flatnonzero(excluded != ALL_LANES)
            active, block, query, excluded, *counters = (
                state[remaining]
                for state in (active, block, query, excluded, *counters)
            )
    return active, ~excluded


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)
