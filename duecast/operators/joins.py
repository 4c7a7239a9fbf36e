"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from duecast.operators.bloom import bloom_might_contain

MAX_PREFILTER_KEYS = 500_000


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per join key.

    Adaptive query execution (AQE) broadcasts a side that turns out to be small and otherwise splits
    skewed partitions. Splitting requires that both sides come directly from the join's own shuffle
    and that nothing downstream relies on its partitioning. A lookup just grouped by ``keys`` has no
    such shuffle, so the keys' hash is added as an extra join key to force one.

    Skew is measured in compressed bytes and duplicate rows compress to almost nothing, so
    pre-aggregate duplicates into counts before the join. Null keys never match.
    """
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if any(row_types[key] != lookup_types[key] for key in keys):
        raise TypeError(
            f"Join keys {list(keys)} must have the same types on both sides"
        )
    key_hash = xxhash64(*keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def prefilter(
    tables: Iterable[DataFrame], keys_df: DataFrame, approximate: bool = False
) -> list[DataFrame]:
    """Filter each table at scan time to the rows that match ``keys_df`` on their shared columns.

    This is only an optimisation for a downstream join. It uses a broadcast semi-join, so tables
    are returned unfiltered if ``keys_df`` exceeds ``MAX_PREFILTER_KEYS`` rows. Set ``approximate``
    to fall back to a bounded-size Bloom filter, which keeps all matches and some false positives.
    """
    n_keys = keys_df.count()
    if n_keys > MAX_PREFILTER_KEYS:
        return (
            _prefilter_approximately(tables, keys_df, n_keys)
            if approximate
            else list(tables)
        )
    broadcast_df = broadcast(keys_df)
    return [
        df.join(
            broadcast_df,
            [name for name in keys_df.columns if name in df.columns],
            "left_semi",
        )
        for df in tables
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _prefilter_approximately(
    tables: Iterable[DataFrame], keys_df: DataFrame, n_keys: int
) -> list[DataFrame]:
    @cache
    def might_match(*key_cols: str) -> Column:
        return bloom_might_contain(keys_df.select(*key_cols), n_keys)

    # Equal values of different types hash differently, so skip columns with mismatched types.
    return [
        df.filter(
            might_match(
                *(key for key, dtype in keys_df.dtypes if (key, dtype) in df.dtypes)
            )
        )
        for df in tables
    ]
