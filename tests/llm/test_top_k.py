"""Tests for exact top-k search against brute-force scoring."""

import numpy as np
import pytest

from duecast.llm import queries
from duecast.llm.kd_tree import HIGHEST, LOWEST, TopKHits, KdTree
from duecast.llm.top_k import quantize, top_k
from tests.llm.support import (
    assert_matches_corpus_sql,
    make_embeddings_df,
    with_extra_columns,
)
from tests.support import values


def reference_top_k(
    query_rows: list[tuple], corpus_rows: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in query_rows:
        scored = [
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in corpus_rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1)
        ]
    return sorted(hits)


def test_query_matches_reference_sql(spark, folders):
    result_df = queries.nearest_neighbours(spark, folders["sf0.1"])
    assert_matches_corpus_sql(
        result_df, queries.NEAREST_NEIGHBOURS_SQL, folders["sf0.1"]
    )


@pytest.mark.parametrize(("width", "spread", "shard_rows"), [(2, 2, 100), (8, 1000, 5)])
def test_matches_brute_force_with_ties_across_shards_and_blocks(
    spark, as_if_large, width, spread, shard_rows
):
    points = np.random.default_rng(11).integers(-spread, spread + 1, (300, width))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), start=-50))
    query_df, corpus = (
        make_embeddings_df(spark, side, "int64") for side in (rows[::7], rows)
    )
    result_df = top_k(
        query_df, corpus, k=6, shard_rows=shard_rows, block_rows=16, leaf_rows=3
    )
    assert values(result_df) == reference_top_k(rows[::7], rows, 6)


def test_bounding_boxes_and_score_threshold_prune_search():
    rng = np.random.default_rng(12)
    points = rng.integers(-999, 999, (20_000, 3))
    query_vectors = rng.integers(-999, 999, (50, 3))
    expected = np.sort(query_vectors @ points.T, axis=1)[:, ::-1]

    def search(thresholds: np.ndarray) -> tuple[list[int], int]:
        tree = KdTree(np.arange(20_000), points, 16)
        hits = TopKHits(thresholds, np.full(50, HIGHEST), 50)
        tree.search(query_vectors, None, hits)
        return hits.found()[2].tolist(), tree.n_scored

    (scores, n_scored), (thresholded_scores, n_scored_thresholded) = search(
        np.full(50, LOWEST)
    ), search(expected[:, 0])
    assert (
        scores == expected[:, :50].ravel().tolist()
        and thresholded_scores == expected[:, 0].tolist()
    )
    assert n_scored_thresholded < n_scored / 2 and n_scored < expected.size / 20


def test_handles_edge_case_vectors_ids_and_column_collisions(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 0.0, 9.0]),
    ]
    rows += [
        (4, None),
        (5, [1.0, None]),
        (6, [np.nan]),
        (7, [-np.inf]),
        (None, [1.0, 1.0]),
    ]
    quantized = make_embeddings_df(spark, rows).withColumn(
        "embedding", quantize("embedding")
    )
    corpus = with_extra_columns(quantized, "score", "rank", "id", "shard")
    valid_rows = [(0, [1024, -1]), (1, [512]), (2, []), (3, [-1024, 0, 9216])]
    assert values(top_k(corpus, corpus)) == reference_top_k(valid_rows, valid_rows, 10)
    assert (
        values(top_k(corpus.limit(0), corpus))
        == values(top_k(corpus, corpus.limit(0)))
        == []
    )
    with pytest.raises(TypeError, match="quantize"):
        top_k(corpus, make_embeddings_df(spark, rows))


def test_scores_remain_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 0]), (2, [2**30, 2]), (3, [2**62, 0])]
    corpus = make_embeddings_df(spark, rows, "int64")
    result_df = top_k(corpus.filter("vec_id = 0"), corpus, skip_own_id=False)
    assert [row[2:] for row in values(result_df)] == [
        (3, HIGHEST),
        (2, 2**60 + 2),
        (0, 2**60 + 1),
        (1, 2**60),
    ]
