"""Tests for temperature-based source mixing: exponent search and per-source token budgets."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from duecast.llm import queries
from duecast.llm.mixing import find_exponent, mix_sources
from tests.llm.support import documents, load_sample_texts, with_extra_columns
from tests.support import values

SOURCE_SIZES = {"web": 900, "books": 150, "code": 40, None: 15}


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(6)
    sources = [source for source, n_docs in SOURCE_SIZES.items() for _ in range(n_docs)]
    return [{"source": source, "n_chars": rng.randrange(1, 40)} for source in sources]


@pytest.mark.parametrize(
    ("entropy", "epochs"), [(0.1, 9), (0.9, 900), (0.9, 3), (1, 9e9), (1, 1)]
)
def test_exponent_matches_grid_search(entropy, epochs):
    totals = np.array([10, 300, 9000])
    n_sources = np.array([3, 1, 1])
    sizes = np.repeat(totals, n_sources)
    grid = np.linspace(0, 1, 10_001)
    weights = sizes ** grid[:, None] / (sizes ** grid[:, None]).sum(
        axis=1, keepdims=True
    )
    meets_entropy = (
        -(weights * np.log(weights)).sum(axis=1) >= entropy * np.log(5) - 1e-12
    )
    within_epoch_limit = (weights * sizes.sum() / sizes).max(axis=1) <= epochs + 1e-12
    actual = find_exponent(totals, n_sources, sizes.sum(), entropy, epochs)
    assert actual == pytest.approx(
        max(grid[meets_entropy].max(), grid[within_epoch_limit].min()), abs=1e-4
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="more than 2 epochs"):
        find_exponent(np.array([10]), np.array([1]), 21, 0.9, 2)


def test_sources_meet_token_budgets_in_contiguous_blocks(spark, rows, as_if_large):
    options = {
        "tokens": "n_chars",
        "budget": 15_000,
        "max_epochs": 3.5,
        "block_tokens": 300,
    }
    mixture = mix_sources(documents(spark, rows), **options)
    plan = mixture.plan.collect()
    samples = mixture.documents.orderBy("position").collect()
    normalizer = sum(source.tokens**mixture.exponent for source in plan)
    assert max(source.epochs for source in plan) == pytest.approx(3.5, abs=0.01)
    doc_counts = Counter(sample.doc_id for sample in samples)
    for source in plan:
        assert source.weight == pytest.approx(
            source.tokens**mixture.exponent / normalizer
        )
        assert source.budget == pytest.approx(15_000 * source.weight, abs=1)
        assert (
            0
            <= source.budget
            - sum(s.n_chars for s in samples if s.source == source.source)
            < 40
        )
        repeat_counts = {
            doc_counts[i]
            for i, row in enumerate(rows)
            if row["source"] == source.source
        }
        assert repeat_counts <= {int(source.epochs), int(source.epochs) + 1}

    blocks = [
        key for key, _ in groupby(samples, lambda s: (s.source, s.epoch, s.block))
    ]
    assert (
        len(blocks) == len(set(blocks))
        and 0 <= samples[0].position < samples[-1].position <= 1
    )
    first_epoch, second_epoch = (
        [b for *source_epoch, b in blocks if source_epoch == ["books", epoch]]
        for epoch in (0, 1)
    )
    assert (
        sorted(first_epoch)
        != first_epoch
        != second_epoch + first_epoch[len(second_epoch) :]
    )
    repartitioned_mix = mix_sources(
        documents(spark, rows).repartition(5), **options
    ).documents
    assert values(repartitioned_mix) == values(mixture.documents)


def test_handles_nulls_duplicates_long_texts_and_column_collisions(spark):
    edge_cases = [
        None,
        "",
        "word " * 200_000,
        *[{"doc_id": None, "text": "a b", "source": None}] * 2,
    ]
    zero_token_row = {"source": "silent", "text": None}
    docs = with_extra_columns(
        documents(spark, [*edge_cases, zero_token_row]),
        "tokens",
        "doc",
        "stream",
        "epoch",
    )
    mixed_df = mix_sources(docs, target_entropy=0).documents
    passthrough_cols = docs.drop("epoch").columns
    assert values(mixed_df, *passthrough_cols) == values(
        docs.limit(len(edge_cases)), *passthrough_cols
    )
    assert set(values(mixed_df, "epoch")) == {(0,)}


def test_empty_input_returns_empty_mixture(spark):
    mixture = mix_sources(documents(spark, []))
    assert (mixture.documents.count(), mixture.plan.count(), mixture.exponent) == (
        0,
        0,
        1,
    )


def test_query_token_total_approximates_corpus_word_count(spark, folders):
    word_counts = {
        doc_id: len(text.split())
        for doc_id, text in load_sample_texts(folders["sf0.01"]).items()
    }
    samples = queries.source_mixture(spark, folders["sf0.01"]).collect()
    assert all(sample.n_tokens == word_counts[sample.doc_id] for sample in samples)
    assert sum(sample.n_tokens for sample in samples) == pytest.approx(
        sum(word_counts.values()), rel=0.05
    )
