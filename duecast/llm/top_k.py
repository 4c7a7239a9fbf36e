"""Exact top-k search by integer inner product, with one KD-tree per shard.

The corpus is hash-partitioned into shards and the queries into blocks; a task searches one shard
for one block. Each query first searches a single shard. Its kth hit becomes the initial pruning
threshold for the remaining shards, which return only higher-ranked hits.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from duecast.llm.kd_tree import HIGHEST, LOWEST, TopKHits, KdTree
from duecast.llm.vectors import is_finite, to_matrix
from duecast.sources.scratch import materialize

CELL_KEY = ["shard", "block"]
HITS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("query", "query_id", "id", "score")}
)


def quantize(vector: Column | str, scale: float = 1024) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantized)


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_rows: int = 32_768,
    block_rows: int = 8192,
    leaf_rows: int = 128,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, corpus id and ``score``.

    Both inputs need integer ids and integer vectors (see ``quantize``). The score is the inner
    product clamped to the bigint range, with ties broken by the smaller id. ``skip_own_id``
    excludes corpus rows with the same id as the query.

    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded. Both
    inputs are deduplicated on id and vector, so different vectors sharing an id remain separate.
    If there are fewer than ``k`` candidates, all are returned. If either input is empty, the result
    is empty. Other columns are ignored.

    A task holds about ``shard_rows`` rows and ``block_rows`` queries, even if vectors are skewed.
    """
    if min(k, shard_rows, block_rows, leaf_rows) < 1:
        raise ValueError(
            "k and the sizes of shards, blocks and leaves must be positive"
        )
    points = materialize(_select_valid_vectors(corpus, id_col, vector_col), "points")
    valid_queries = _select_valid_vectors(queries, id_col, vector_col).toDF(
        "query_id", "vector", "query"
    )
    valid_queries = materialize(valid_queries, "queries")
    n_points = points.count()
    n_queries = valid_queries.count()
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_points / shard_rows), min(parallelism, n_points // leaf_rows), 1
    )
    points = points.select("id", "vector", pmod("digest", lit(n_shards)).alias("shard"))
    initial_shard = pmod("query", lit(n_shards))

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_cell(block, shard, k, skip_own_id, leaf_rows)

    def search_shards(routed_queries: DataFrame, queries_per_shard: float) -> DataFrame:
        n_blocks = max(math.ceil(queries_per_shard / block_rows), 1)
        blocks = routed_queries.withColumn(
            "block", pmod(xxhash64("query"), lit(n_blocks))
        )
        replicated_points = points.withColumn("block", _explode_range(n_blocks))
        cogrouped = blocks.groupBy(CELL_KEY).cogroup(
            replicated_points.groupBy(CELL_KEY)
        )
        schema = ", ".join(f"{name} bigint" for name in HITS_SCHEMA.names)
        return cogrouped.applyInArrow(search_cell, schema)

    default_threshold = {"bar_score": lit(LOWEST), "bar_id": lit(HIGHEST)}
    initial_hits = search_shards(
        valid_queries.withColumns({"shard": initial_shard, **default_threshold}),
        n_queries / n_shards,
    )
    initial_top_k = materialize(_rank_top_k(initial_hits, k), "first-hits")
    thresholds = initial_top_k.filter(col("rank") == k).select(
        "query", "query_id", col("score").alias("bar_score"), col("id").alias("bar_id")
    )
    fanout_queries = (
        valid_queries.join(thresholds, ["query", "query_id"], "left")
        .withColumns(
            {
                name: coalesce(name, default)
                for name, default in default_threshold.items()
            }
        )
        .withColumn("shard", _explode_range(n_shards))
        .filter(col("shard") != initial_shard)
    )
    hits = initial_top_k.drop("rank").unionByName(
        search_shards(fanout_queries, n_queries)
    )
    return _rank_top_k(hits, k).select(
        "query_id", "rank", col("id").alias(id_col), "score"
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    element_type = df.select(vector_col).schema[0].dataType.elementType.simpleString()
    if element_type not in ("tinyint", "smallint", "int", "bigint"):
        raise TypeError(
            f"{vector_col} holds {element_type} values; quantize them first"
        )
    return (
        df.select(col(id_col).cast("bigint"), col(vector_col).cast("array<bigint>"))
        .toDF("id", "vector")
        .filter(col("id").isNotNull() & forall("vector", lambda x: x.isNotNull()))
        .distinct()
        .withColumn("digest", xxhash64("id", "vector"))
    )


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(n - 1)))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query", "query_id").orderBy(desc("score"), "id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _search_cell(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool, leaf_rows: int
) -> pa.Table:
    if not len(queries) or not len(shard):
        return HITS_SCHEMA.empty_table()
    points = to_matrix(shard["vector"])
    tree = KdTree(shard["id"].to_numpy(), points, leaf_rows)
    top_hits = TopKHits(
        queries["bar_score"].to_numpy(), queries["bar_id"].to_numpy(), k
    )
    excluded_ids = queries["query_id"].to_numpy() if skip_own_id else None
    tree.search(to_matrix(queries["vector"], points.shape[1]), excluded_ids, top_hits)
    query_indices, ids, scores = top_hits.found()
    query_keys = queries.select(["query", "query_id"]).take(query_indices)
    return pa.table([*query_keys.columns, ids, scores], schema=HITS_SCHEMA)
