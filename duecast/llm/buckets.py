"""Compare the rows that share a hash bucket, in tiles of bounded size.

A skewed bucket is split into chunks, with one tile for each pair of chunks, including a chunk with
itself. Every row pair in a bucket therefore falls in exactly one tile, tiles are distributed across
all tasks, and pairs are never materialised as rows. The chunks of a clique, whose rows are already
known to match, are not compared with each other, so its cost is linear in its size.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from duecast.llm.salting import salted_join, collect_salts, with_salt
from duecast.sources.scratch import materialize

BUCKET_KEY = ["table", "bucket"]
TILE_KEY = [*BUCKET_KEY, "low_chunk", "high_chunk"]
NO_CLIQUE = -1


class Tiles(NamedTuple):
    """Complete tiles, stored contiguously in ``rows``.

    Tile t pairs the rows from ``starts[t]`` to ``splits[t]`` with those from there to ``ends[t]``.
    If its split equals its end, it pairs its rows with each other.
    """

    rows: pa.Table
    starts: np.ndarray
    splits: np.ndarray
    ends: np.ndarray

    def partner_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each row, the range of later rows to compare it with."""
        split, end = (
            np.repeat(bound, self.ends - self.starts)
            for bound in (self.splits, self.ends)
        )
        row = np.arange(len(self.rows))
        return np.where(split == end, row + 1, np.where(row < split, split, end)), end

    def sides(self) -> Iterator[tuple[slice, slice]]:
        """Yield each multi-row tile's left and right slices, which are equal for a single chunk."""
        has_pairs = self.ends - self.starts > 1
        for start, split, end in zip(
            self.starts[has_pairs], self.splits[has_pairs], self.ends[has_pairs]
        ):
            yield slice(start, split), slice(start if split == end else split, end)


def compare_in_tiles(
    entries: DataFrame,
    compare: Callable[[Tiles], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_rows: int,
) -> DataFrame:
    """Run ``compare`` on all tiles and return its output as a DataFrame.

    ``entries`` has the integer columns ``table`` and ``bucket``, a ``node`` that is unique within a
    bucket, and any columns ``compare`` needs. A tile has at most about ``2 * chunk_rows`` rows.
    If there is a ``clique`` column, pairs within a skewed bucket's largest clique are skipped.
    """
    tiled = (
        _replicate_to_tiles(entries, chunk_rows)
        .withColumns(
            {
                "low_chunk": least("chunk", "other"),
                "high_chunk": greatest("chunk", "other"),
            }
        )
        .drop("other")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_complete_tiles(batches):
            yield from compare(tiles)

    ordered = tiled.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "chunk")
    return ordered.mapInArrow(compare_partition, schema)


def _replicate_to_tiles(entries: DataFrame, chunk_rows: int) -> DataFrame:
    """Assign each entry a ``chunk`` and replicate it per ``other`` chunk it is compared with."""
    clique = col("clique") if "clique" in entries.columns else lit(NO_CLIQUE)
    salted = with_salt(entries, "node").withColumn("clique", clique)
    n_regular = coalesce("n_loose", lit(1))
    n_clique = coalesce("n_linked", lit(0))
    in_clique = col("clique") == col("largest_clique")
    node_hash = xxhash64("node")
    chunk = when(in_clique, n_regular + pmod(node_hash, n_clique)).otherwise(
        pmod(node_hash, n_regular)
    )
    n_replicas = when(in_clique, n_regular).otherwise(n_regular + n_clique)
    return salted_join(
        salted, _find_skewed_buckets(salted, chunk_rows), BUCKET_KEY, "left"
    ).select(
        *entries.columns,
        chunk.cast("int").alias("chunk"),
        explode(when(n_replicas > 0, sequence(lit(0), n_replicas - 1))).alias("other"),
    )


def _find_skewed_buckets(salted: DataFrame, chunk_rows: int) -> DataFrame:
    """Return each oversized bucket's ``largest_clique``, with chunk counts for it and the rest."""
    largest_clique = F.max(when(col("clique") != NO_CLIQUE, struct("n", "clique")))
    clique_size = coalesce("largest.n", lit(0))
    skewed_buckets = (
        salted.groupBy(*BUCKET_KEY, "clique")
        .agg(count("*").alias("n"), collect_salts())
        .groupBy(BUCKET_KEY)
        .agg(
            F.sum("n").alias("n"),
            bit_or("salts").alias("salts"),
            largest_clique.alias("largest"),
        )
        .filter(col("n") > chunk_rows)
        .select(
            *BUCKET_KEY,
            "salts",
            col("largest.clique").alias("largest_clique"),
            ceil(clique_size / chunk_rows).cast("int").alias("n_linked"),
            ceil((col("n") - clique_size) / chunk_rows).cast("int").alias("n_loose"),
        )
    )
    return materialize(skewed_buckets, "crowded-buckets")


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tiles]:
    """Yield complete tiles, buffering each batch's last tile as it may continue in the next."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*buffered, batch])
        last_tile_start = _run_starts(rows, TILE_KEY)[-1]
        if last_tile_start:
            yield _build_tiles(rows[:last_tile_start])
        buffered = rows[last_tile_start:].to_batches()
    if buffered:
        yield _build_tiles(pa.Table.from_batches(buffered))


def _build_tiles(rows: pa.Table) -> Tiles:
    starts = _run_starts(rows, TILE_KEY)
    chunk_offsets = np.append(_run_starts(rows, [*TILE_KEY, "chunk"]), len(rows))
    splits = chunk_offsets[np.searchsorted(chunk_offsets, starts, side="right")]
    ends = np.append(starts[1:], len(rows))
    low, high = (rows[name].to_numpy()[starts] for name in ("low_chunk", "high_chunk"))
    # A chunk paired with an empty chunk must not be compared with itself a second time.
    splits = np.where((splits == ends) & (low != high), starts, splits)
    return Tiles(rows.combine_chunks(), starts, splits, ends)


def _run_starts(rows: pa.Table, columns: list[str]) -> np.ndarray:
    keys = (rows[name].to_numpy() for name in columns)
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(np.append(True, key_changed))
