"""Binary codes learned by iterative quantisation, and the Hamming tables that index them.

Iterative quantisation (Gong and Lazebnik, 2011) rotates the principal components so that the data
lies close to the vertices of a hypercube, which balances the bits. The tables are keyed by disjoint
substrings of the code, as in multi-index hashing (Norouzi, Punjani and Fleet, 2012); when one
partition of the bits gives too little recall, they are permuted and partitioned again.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from duecast.llm.vectors import normalize_rows

CODE_WORDS = 4
CODE_BITS = 64 * CODE_WORDS
ROTATION_STEPS = 25
# Centring on a mean with a larger norm would separate near duplicates that dominate the sample.
MAX_CENTRE_NORM = 0.5
N_PROBES = 4096
KEY_BITS = range(8, 33)
# Shuffling a row into a table costs about as much as comparing this many codes.
COMPARISONS_PER_ROW = 256


@dataclass(frozen=True)
class Quantizer:
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Quantizer":
        """Fit on unit vectors, using several rotations if there are fewer dimensions than bits."""
        mean = sample.mean(axis=0)
        centre = mean * MAX_CENTRE_NORM / max(np.linalg.norm(mean), MAX_CENTRE_NORM)
        centred = sample - centre
        components = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
        reduced = centred @ components
        n_rotations = -(-CODE_BITS // reduced.shape[1])
        rotations = np.hstack(
            [_learn_rotation(reduced, rng) for _ in range(n_rotations)]
        )
        return cls(centre, components @ rotations[:, :CODE_BITS])

    @property
    def width(self) -> int:
        return len(self.centre)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as ``CODE_WORDS`` 64-bit words."""
        return _pack_words((vectors - self.centre) @ self.projection > 0)


@dataclass(frozen=True)
class HammingTables:
    """Hash tables that pair codes matching under any mask and within Hamming ``radius`` overall."""

    masks: np.ndarray
    radius: int

    @classmethod
    def calibrate(
        cls,
        quantizer: Quantizer,
        sample: np.ndarray,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        rng: np.random.Generator,
    ) -> "HammingTables":
        """Build the cheapest tables that reach ``recall`` for pairs at exactly ``min_cosine``.

        Probe pairs are generated by rotating sample vectors towards each other. More similar pairs
        have higher recall. Longer keys need more tables but have smaller buckets.
        """
        anchors, targets = (
            sample[rng.integers(len(sample), size=N_PROBES)] for _ in range(2)
        )
        codes = quantizer.encode(anchors)
        probe_xors = codes ^ quantizer.encode(
            _rotate_towards(anchors, targets, min_cosine, rng)
        )
        probe_distances = hamming_weight(probe_xors)
        probe_agreement = max(1 - probe_distances.mean() / CODE_BITS, 0.5)
        random_agreement = (
            1 - hamming_weight(codes ^ quantizer.encode(targets)) / CODE_BITS
        )

        def estimate_cost(key_bits: int) -> float:
            bucket_rows = n_vectors * np.mean(
                random_agreement**key_bits * (random_agreement < 1)
            )
            return (COMPARISONS_PER_ROW + bucket_rows) / probe_agreement**key_bits

        radius = int(
            np.quantile(probe_distances, 1 - (1 - recall) / 4, method="higher")
        )
        masks, is_retrieved = [], np.zeros(N_PROBES, bool)
        for mask in _generate_substring_masks(min(KEY_BITS, key=estimate_cost), rng):
            masks.append(mask)
            is_retrieved |= ~(probe_xors & mask).any(axis=1) & (
                probe_distances <= radius
            )
            if is_retrieved.mean() >= recall:
                return cls(np.array(masks), radius)

    def first_meet_in(self, table: int, code_xors: np.ndarray) -> np.ndarray:
        """Return the indices of pairs, given as XORs of codes, that first collide in ``table``."""
        indices = np.flatnonzero(~(code_xors & self.masks[table]).any(axis=1))
        for mask in self.masks[:table]:
            if not len(indices):
                break
            indices = indices[(code_xors[indices] & mask).any(axis=1)]
        return indices


def hamming_weight(codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes).sum(axis=-1, dtype=np.int16)


def _learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Alternate between binarising the points and solving for the best-fitting rotation."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def _rotate_towards(
    anchors: np.ndarray, targets: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    # Add noise so that the direction is defined even when a vector is paired with itself.
    jittered = targets + 1e-6 * rng.standard_normal(targets.shape)
    tangent = normalize_rows(
        jittered - anchors * np.sum(anchors * jittered, axis=1, keepdims=True)
    )
    return cosine * anchors + np.sqrt(1 - cosine**2) * tangent


def _generate_substring_masks(
    key_bits: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while True:
        substring_ids = rng.permutation(CODE_BITS) // key_bits
        yield from _pack_words(
            substring_ids == np.arange(CODE_BITS // key_bits)[:, None]
        )


def _pack_words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
