"""Hash a text's shingles (overlapping word n-grams)."""

from itertools import islice, repeat

import numpy as np
import xxhash

# Same seed as Spark's `xxhash64`, so both produce identical hashes.
SEED = 42


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Return the XXH64 of each space-joined ``size``-word shingle; fewer words form one shingle."""
    shifted = (islice(words, start, None) for start in range(min(size, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
