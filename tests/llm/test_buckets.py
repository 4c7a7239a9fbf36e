"""Tests that tiles cover each pair in a bucket once and split skewed buckets across tasks."""

from itertools import combinations

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, floor, lit, when

from duecast.llm.buckets import NO_CLIQUE, compare_in_tiles


def collect_compared_pairs(entries, chunk_rows: int) -> list:
    def list_pairs(tiles):
        nodes = tiles.rows["node"].to_pylist()
        max_tile_rows = int(max(tiles.ends - tiles.starts))
        pairs = [
            {
                "pair": sorted([nodes[i], nodes[j]]),
                "task": TaskContext.get().partitionId(),
            }
            | {"largest_tile": max_tile_rows}
            for i, (start, end) in enumerate(zip(*tiles.partner_ranges()))
            for j in range(start, end)
        ]
        return [pa.RecordBatch.from_pylist(pairs)] if pairs else []

    schema = "pair array<long>, task long, largest_tile long"
    return compare_in_tiles(entries, list_pairs, schema, chunk_rows).collect()


def test_skewed_bucket_is_split_across_tasks_without_losing_pairs(spark, as_if_large):
    node = col("id")
    bucket = when(node < 100, 0).otherwise(floor(node / 2))
    entries = spark.range(300).withColumns(
        {"node": node, "table": lit(0), "bucket": bucket}
    )
    actual = collect_compared_pairs(entries, chunk_rows=10)
    expected = [*combinations(range(100), 2), *((n, n + 1) for n in range(100, 300, 2))]
    assert sorted(tuple(row.pair) for row in actual) == expected
    assert max(row.largest_tile for row in actual) < 40
    assert len({row.task for row in actual if row.pair[0] < 100}) == 8


@pytest.mark.parametrize("chunk_rows", [1, 10])
def test_skips_only_pairs_within_largest_clique(spark, chunk_rows):
    cliques = [7] * 40 + [3] * 12 + [NO_CLIQUE] * 45
    rows = [(node, 0, 0, clique) for node, clique in enumerate(cliques)]
    rows += [(node, 0, 1, 7) for node in range(100, 130)]
    entries = spark.createDataFrame(
        rows, "node long, table int, bucket long, clique int"
    )
    actual = sorted(
        tuple(row.pair) for row in collect_compared_pairs(entries, chunk_rows)
    )
    assert actual == [
        (a, b) for a, b in combinations(range(len(cliques)), 2) if b >= 40
    ]
