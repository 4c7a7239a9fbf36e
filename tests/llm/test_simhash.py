"""Tests for SimHash grouping and bit-sliced search against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from duecast.llm import queries
from duecast.llm.bit_slices import find_pairs_within_radius
from duecast.llm.simhash import drop_near_duplicates, simhash_groups, table_masks
from tests.llm.support import (
    documents,
    generate_random_text,
    load_sample_texts,
    reference_connected_components,
    with_extra_columns,
)
from tests.support import values


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, 42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(
    texts: dict[int, str | None],
) -> list[tuple[int, int, int]]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 12])
def test_bit_sliced_search_finds_exact_pairs_within_radius_in_each_range(radius):
    rng = np.random.default_rng(radius)
    flips = np.packbits(rng.random((300, 64)) < rng.random((300, 1)) / 8, axis=1).view(
        np.uint64
    )
    fingerprints = (
        rng.choice(rng.integers(2**64, size=3, dtype=np.uint64), 300) ^ flips[:, 0]
    )
    starts, ends = np.sort(rng.integers(301, size=(2, 300)), axis=0)
    actual = [
        pair
        for batch in find_pairs_within_radius(fingerprints, starts, ends, radius)
        for pair in zip(*batch)
    ]
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    assert actual == [
        (i, j)
        for i in range(300)
        for j in range(starts[i], ends[i])
        if within_radius[i, j]
    ]


@pytest.mark.parametrize(("n", "n_tables"), [(10, 5), (10**8, 15), (10**11, 35)])
def test_fingerprints_at_hamming_distance_four_share_a_table_key(n, n_tables):
    masks, rng = table_masks(n, 4), random.Random(n)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(5000)
    )
    assert len(masks) == n_tables
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )


def test_query_matches_brute_force(spark, folders):
    expected = reference_duplicate_groups(load_sample_texts(folders["sf0.01"]))
    rows = values(queries.simhash_duplicates(spark, folders["sf0.01"]))
    assert rows == [
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in expected
    ]


def test_groups_transitive_duplicates_across_tiles_and_batches(
    spark, settings, as_if_large
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(7)
    words = generate_random_text(rng, 900).split()
    texts = [None, "", " \n", "ONE two", "one\tTWO", "É", "é"]
    for _ in range(120):
        words[rng.randrange(len(words))] = generate_random_text(rng, 1)
        texts.append(" ".join(words))
    texts.append(generate_random_text(rng, 100_000))
    rng.shuffle(texts)
    expected = reference_duplicate_groups(dict(enumerate(texts)))
    rows = values(simhash_groups(documents(spark, texts), chunk_rows=4))
    assert [
        (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in rows
    ] == expected
    assert max((row[1] ^ expected[row[2]][1]).bit_count() for row in expected) > 4


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    ids_by_text = {
        "repeated": [5, 5, 6],
        "Cased": [1],
        "cased": [1],
        "nameless": [None, None],
    }
    ids_by_text |= {"half named": [None, 9], "other text, same id": [5]}
    rows = [
        {"doc_id": doc_id, "text": text}
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    docs = with_extra_columns(
        documents(spark, rows), "node", "id", "row", "doc_1", "_place"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = values(deduped_df, "doc_id", "text", "node")
    assert [(doc_id, text.lower(), node) for doc_id, text, node in actual] == [
        (1, "cased", "my node"),
        (5, "other text, same id", "my node"),
        (5, "repeated", "my node"),
        (9, "half named", "my node"),
        (None, "nameless", "my node"),
    ]
    assert simhash_groups(docs).count() == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
