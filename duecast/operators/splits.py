"""Exact-size random splits that are independent of partitioning and row order.

Keys are ordered by a seeded hash and split at exact ranks. Only the thresholds at those ranks are
collected. Each row then compares its hash with the thresholds, so the input rows themselves are
neither sorted nor shuffled.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)


def assign_train_test_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: Fraction,
    seed: int,
    unique: bool = True,
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``ceil(test_fraction * n)`` of n keys, else ``train``.

    Pass ``unique=False`` when several rows share a key; they are assigned to the same split.
    """
    unique_df = df if unique else df.select(*keys).distinct()
    split_index = random_split_index(unique_df, keys, [test_fraction], f"split {seed}")
    return df.withColumn("split", when(split_index == 0, "test").otherwise("train"))


def assign_stratified_folds(
    df: DataFrame, keys: Sequence[str], label: str, n_folds: int, seed: int
) -> DataFrame:
    """Add a zero-based ``fold`` column, distributing each class as evenly as possible."""
    fractions = [Fraction(fold, n_folds) for fold in range(1, n_folds)]
    return df.withColumn(
        "fold", random_split_index(df, keys, fractions, f"folds {seed}", label)
    )


def random_split_index(
    df: DataFrame,
    keys: Sequence[str],
    fractions: Sequence[Fraction],
    seed: str,
    label: str | None = None,
) -> Column:
    """Return an expression for each row's zero-based split index, given cumulative ``fractions``.

    ``keys`` must be non-null and uniquely identify a row of ``df``. If ``label`` names a
    low-cardinality column, the split is stratified by it.
    """
    stratum = lit(0) if label is None else col(label)
    sort_key = struct(xxhash64(lit(seed), *keys).alias("hash"), *keys)
    hashed_df = df.select(stratum.alias("stratum"), sort_key.alias("draw"))
    split_index = lit(0)
    for row in _compute_split_thresholds(hashed_df, fractions).collect():
        threshold = struct(*map(lit, row.draw)).cast(hashed_df.schema["draw"].dataType)
        split_index += (stratum.eqNullSafe(row.stratum) & (sort_key > threshold)).cast(
            "int"
        )
    return split_index


def _compute_split_thresholds(
    hashed_df: DataFrame, fractions: Sequence[Fraction]
) -> DataFrame:
    """Return the sort key at rank ``ceil(fraction * n)`` for each fraction and stratum.

    A histogram of the leading hash bits locates the bucket containing each rank, and only those
    buckets, one per fraction and stratum, are ranked. The histogram and each bucket have about
    sqrt(n) rows, e.g. a million for a trillion keys.
    """
    bucket_bits = hashed_df.count().bit_length() // 2 + 1
    hashed_df = hashed_df.withColumn(
        "bucket", shiftright("draw.hash", 64 - bucket_bits)
    )
    stratum_window = Window.partitionBy("stratum")
    histogram = (
        hashed_df.groupBy("stratum", "bucket")
        .agg(count("*").alias("size"))
        .withColumn("n", F.sum("size").over(stratum_window))
        .withColumn(
            "before", F.sum("size").over(stratum_window.orderBy("bucket")) - col("size")
        )
    )
    ranks = array(
        *(
            ceil(col("n") * p.numerator / p.denominator) - col("before")
            for p in fractions
        )
    )
    target_buckets = histogram.select(
        "stratum",
        "bucket",
        F.filter(ranks, lambda rank: rank.between(1, col("size"))).alias("ranks"),
    ).filter(size("ranks") > 0)
    row_number = F.row_number().over(
        Window.partitionBy("stratum", "bucket").orderBy("draw")
    )
    return (
        hashed_df.join(broadcast(target_buckets), ["stratum", "bucket"])
        .withColumn("place", row_number)
        .withColumn("rank", explode("ranks"))
        .filter(col("place") == col("rank"))
        .select("stratum", "draw")
    )
