"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from duecast.llm import binary_codes, queries
from duecast.llm.binary_codes import Quantizer
from duecast.llm.buckets import NO_CLIQUE
from duecast.llm.cliques import Cliques
from duecast.llm.embedding_dedup import embedding_groups
from duecast.llm.vectors import normalize_rows
from tests.llm.support import (
    make_embeddings_df,
    reference_connected_components,
    with_extra_columns,
)
from tests.support import values


def make_vectors_at_cosine(anchors: np.ndarray, cosines: np.ndarray, rng) -> np.ndarray:
    noise = rng.standard_normal(anchors.shape)
    orthogonal = normalize_rows(
        noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * anchors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def reference_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency)
    )
    return [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in components.items()
    ]


@pytest.mark.parametrize(("width", "offset"), [(64, 0.0), (300, 1.0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, width, offset):
    rng = np.random.default_rng(8)
    anchors = normalize_rows(rng.standard_normal((1000, width)) + offset)
    cosines = np.where(np.arange(1000) < 700, 0.9001, 0.8999)
    vectors = np.vstack([anchors, 3 * make_vectors_at_cosine(anchors, cosines, rng)])
    groups = embedding_groups(
        make_embeddings_df(spark, enumerate(vectors)), sample_rows=1200
    )
    actual = np.array([n_links for _, n_links in values(groups, "vec_id", "n_links")])
    expected = np.array([row[1] for row in reference_duplicate_groups(vectors)])
    assert (actual <= expected).all() and actual.sum() >= 0.93 * expected.sum() > 1000


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(9)
    background = normalize_rows(rng.standard_normal((300, 32)))
    cluster = make_vectors_at_cosine(
        np.repeat(background[:1], 150, axis=0), np.full(150, 0.995), rng
    )
    chain = [
        background[1] * np.cos(angle) + background[2] * np.sin(angle)
        for angle in np.arange(9) / 3.5
    ]
    vectors = rng.permutation(np.vstack([background, cluster, cluster[:40], chain]))
    groups = embedding_groups(
        make_embeddings_df(spark, enumerate(vectors)), recall=0.999, chunk_rows=32
    )
    assert values(groups) == reference_duplicate_groups(vectors)


def test_preserves_links_between_clique_and_partially_connected_neighbours(
    spark, as_if_large
):
    rng = np.random.default_rng(11)
    background = normalize_rows(rng.standard_normal((200, 32)))
    cosines = np.append(np.full(200, 0.998), rng.uniform(0.93, 0.985, 100))
    cluster = make_vectors_at_cosine(
        np.repeat(background[:1], len(cosines), axis=0), cosines, rng
    )
    vectors = rng.permutation(np.vstack([background, cluster, cluster[190:210]]))
    groups = embedding_groups(
        make_embeddings_df(spark, enumerate(vectors)), recall=0.9999, chunk_rows=32
    )
    assert values(groups) == reference_duplicate_groups(vectors)


def test_counts_billion_link_clique_without_pairwise_comparison(spark):
    rng, size = np.random.default_rng(12), 45_000
    centre, *background = normalize_rows(rng.standard_normal((500, 64)))
    cluster = make_vectors_at_cosine(
        np.tile(centre, (size, 1)), np.full(size, 0.99), rng
    )
    groups = embedding_groups(
        make_embeddings_df(spark, enumerate([*cluster, *background]))
    )
    assert values(groups.groupBy("component_id", "n_links").count()) == [
        (0, size - 1, size),
        *((vec_id, 0, 1) for vec_id in range(size, size + len(background))),
    ]


def test_clique_radius_is_half_threshold_angle_on_full_vectors():
    half_angle = np.arccos(0.9) / 2
    vectors = [
        [np.cos(angle), np.sin(angle), 0]
        for angle in (0.999 * half_angle, -1.001 * half_angle)
    ]
    cliques = Cliques(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.9)
    assert list(cliques.assign(np.array([*vectors, [1, 0, 1]]))) == [
        1,
        NO_CLIQUE,
        NO_CLIQUE,
    ]


def test_handles_edge_case_vectors_ids_and_column_collisions(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 0.0],
    ]
    rows = [
        (10, [1e300, 0.0]),
        (11, [1e-300]),
        (None, [1.0, 0.01, 0.0]),
        *[(12, [0.0, 2.0])] * 2,
    ]
    vectors = make_embeddings_df(spark, [*enumerate(invalid), *rows])
    assert values(
        embedding_groups(with_extra_columns(vectors, "node", "id", "kept"))
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid))),
        (10, 2, 10, True),
        (11, 2, 10, False),
        *[(12, 1, 12, True)] * 2,
        (None, 2, 10, False),
    ]
    assert values(embedding_groups(vectors.limit(0))) == []


def test_learned_rotation_balances_bits_and_reduces_quantization_error(monkeypatch):
    rng = np.random.default_rng(10)
    sample = normalize_rows(
        rng.standard_normal((2000, 16)) * np.geomspace(5, 0.2, 16) + 0.5
    )
    trained = Quantizer.fit(sample, np.random.default_rng(0))
    monkeypatch.setattr(binary_codes, "ROTATION_STEPS", 0)
    baseline = Quantizer.fit(sample, np.random.default_rng(0))

    def compute_mse(quantizer: Quantizer) -> float:
        projected = (sample - quantizer.centre) @ quantizer.projection
        return np.square(np.sign(projected) - projected).mean()

    bit_means = np.unpackbits(trained.encode(sample).view(np.uint8), axis=1).mean(
        axis=0
    )
    assert (
        compute_mse(trained) < compute_mse(baseline)
        and np.abs(bit_means - 0.5).max() < 0.06
    )


def test_query_matches_brute_force(spark, folders):
    embeddings_df = queries.read_corpus_table(spark, folders["sf0.01"], "embeddings")
    vectors = np.array(
        [vector for _, vector in values(embeddings_df, "vec_id", "embedding")]
    )
    assert values(
        queries.embedding_duplicates(spark, folders["sf0.01"])
    ) == reference_duplicate_groups(vectors)
