"""Cluster near-duplicate texts by 64-bit SimHash fingerprint, using bit-sliced comparison.

The search is exact. Fingerprints are split into segments. Two within Hamming distance r differ in
at most r segments, so they share a bucket in at least one table keyed on all but r segments. A
larger corpus uses more segments to keep buckets small.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from duecast.llm.bit_slices import find_pairs_within_radius
from duecast.llm.buckets import Tiles, compare_in_tiles
from duecast.llm.columns import alias_columns, pack_row, unpack_row, wide_hash
from duecast.llm.components import UnionFind, with_component_ids
from duecast.llm.salting import salted_join, collect_salts, with_salt
from duecast.llm.shingles import shingle_hashes
from duecast.operators.records import first_per_key
from duecast.sources.scratch import materialize

MAX_RADIUS = 12
MEAN_BUCKET_ROWS = 1024
HASHES_PER_STEP = 1 << 15


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a bigint SimHash fingerprint as the bitwise majority of the shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Tied bits resolve to 0, so null
    text and text without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = ((value.as_py() or b"").lower().split() for value in texts)
        return pa.array(
            [_bitwise_majority(shingle_hashes(w, shingle_words)) for w in words],
            pa.int64(),
        )

    column = col(text) if isinstance(text, str) else text
    return arrow_udf(compute_fingerprints, "bigint")(column.cast("binary"))


def simhash_groups(
    docs: DataFrame,
    max_distance: int = 4,
    shingle_words: int = 4,
    chunk_rows: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the row's connected component. Null and empty texts have fingerprint 0 and are
    clustered normally. Duplicate rows are preserved. Rows with a null id are clustered but do not
    determine the component id. Texts are never truncated, and empty input returns no rows.

    Each distinct fingerprint is searched once, and buckets larger than ``chunk_rows`` are split.
    """
    hashed_df = docs.select(
        col(id_col).alias("id"), simhash(text_col, shingle_words).alias("node")
    )
    return _with_components(hashed_df, max_distance, chunk_rows).select(
        col("id").alias(id_col), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 4,
    shingle_words: int = 4,
    chunk_rows: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per cluster found by ``simhash_groups``.

    The row with the smallest id is kept. Ties between equal or null ids are broken by row hash.
    """
    hash_cols = wide_hash("doc", id_col, text_col)
    hashed_df = docs.select(
        alias_columns(
            id=col(id_col), node=simhash(text_col, shingle_words), **hash_cols
        )
    )
    clustered_df = _with_components(hashed_df, max_distance, chunk_rows)
    min_id_df = clustered_df.filter(col("id").eqNullSafe(col("component_id")))
    canonical_df = first_per_key(min_id_df, ["component"], list(hash_cols)).select(
        *hash_cols
    )
    distinct_df = first_per_key(pack_row(docs, **hash_cols), list(hash_cols), [lit(0)])
    return unpack_row(distinct_df.join(canonical_df, list(hash_cols), "left_semi"))


def table_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return the signed 64-bit mask that selects the key bits of each hash table."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The distance must be between 0 and {MAX_RADIUS}")
    n_segments = radius + 1
    while n_fingerprints > MEAN_BUCKET_ROWS * 2 ** (64 * (1 - radius / n_segments)):
        n_segments += 1
    # Interleave segments so the first bit planes compared are never all part of the bucket key.
    segments = [
        sum(1 << bit for bit in range(s, 64, n_segments)) for s in range(n_segments)
    ]
    masks = [sum(subset) for subset in combinations(segments, n_segments - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _with_components(hashed_df: DataFrame, radius: int, chunk_rows: int) -> DataFrame:
    """Add connected component columns to rows with an ``id`` and a fingerprint in ``node``."""
    hashed_df = materialize(
        with_salt(hashed_df, monotonically_increasing_id()), "fingerprints"
    )
    nodes = hashed_df.groupBy("node").agg(
        F.min("id").alias("first_id"), collect_salts()
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    bucket_keys = (
        col("node").bitwiseAND(mask) for mask in table_masks(nodes.count(), radius)
    )
    bucketed_df = nodes.select(
        "node", posexplode(array(*bucket_keys)).alias("table", "bucket")
    )
    edges = compare_in_tiles(
        bucketed_df, partial(_find_edges, radius), "a bigint, b bigint", chunk_rows
    )
    return salted_join(hashed_df, with_component_ids(nodes, edges), ["node"], "left")


def _find_edges(radius: int, tiles: Tiles) -> Iterator[pa.RecordBatch]:
    fingerprints = tiles.rows["node"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    union_find = UnionFind(len(nodes))
    for i, j in find_pairs_within_radius(
        fingerprints.view(np.uint64), *tiles.partner_ranges(), radius
    ):
        union_find.link(node_indices[i], node_indices[j])
    roots = nodes[union_find.roots]
    yield pa.record_batch({"a": nodes[roots != nodes], "b": roots[roots != nodes]})


def _bitwise_majority(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_STEP):
        chunk = hashes[start : start + HASHES_PER_STEP].view(np.uint8)
        bit_counts += np.unpackbits(chunk).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
