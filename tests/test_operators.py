"""Tests that compare the generic operators with pure Python results on multi-partition input."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, nullif

from duecast.operators import bloom, joins
from duecast.operators.graphs import connected_components, find_roots
from duecast.operators.joins import lookup_join, prefilter
from duecast.operators.ordering import number_rows, running_max, running_totals
from duecast.operators.quantiles import compute_summary_stats
from duecast.operators.splits import assign_train_test_split, assign_stratified_folds
from tests.support import assert_same_rows, values

pytestmark = pytest.mark.usefixtures("as_if_large")

TEST_FRACTION = Fraction(1, 5)


def test_row_numbers_are_contiguous_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 7, 7, rng.randrange(50)]), serial) for serial in range(2000)
    ]
    numbered_df, row_count = number_rows(
        spark.createDataFrame(rows, "x int, serial int"),
        [desc_nulls_last("x"), "serial"],
        "n",
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert row_count == 2000
    assert_same_rows(
        values(numbered_df), [(*row, n) for n, row in enumerate(sorted_rows)]
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    sizes = {"a": 900, "b": 1, "c": 99}
    amounts = {key: rng.choices(range(-3, 9), k=size) for key, size in sizes.items()}
    rows = [(key, day, x) for key, xs in amounts.items() for day, x in enumerate(xs)]
    totals = running_totals(
        spark.createDataFrame(rows, ["k", "day", "x"]), ["k"], ["day"], ["x"]
    )
    assert values(totals, "k", "day", "running_x", "total_x") == [
        (key, day, running_total, sum(xs))
        for key, xs in amounts.items()
        for day, running_total in enumerate(accumulate(xs))
    ]


def test_running_max_propagates_only_within_key(spark):
    rng = random.Random(6)
    series = [
        rng.choices(range(999), k=size) for size in [3] * 30 + [700, 1, 400] + [2] * 40
    ]
    series[30][5] = 1000
    rows = [(key, day, x) for key, xs in enumerate(series) for day, x in enumerate(xs)]
    max_df = running_max(
        spark.createDataFrame(rows, ["k", "day", "x"]), ["k"], ["day"], "x", "peak"
    )
    assert values(max_df, "k", "day", "peak") == [
        (key, day, expected_max)
        for key, xs in enumerate(series)
        for day, expected_max in enumerate(accumulate(xs, max))
    ]


@pytest.mark.parametrize("accuracy", [10, 50, 2000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(3)
    columns = {
        "single": [5.0],
        "four": [1.0, 2.0, 3.0, 4.0],
        "ascending": np.arange(5002.0),
        "long tail": rng.lognormal(0, 4, 4001),
        "two values": [0.0] * 2500 + [1.0] * 2500,
        "mostly one value": [*rng.normal(size=2000), *[0.25] * 3000],
        **{f"short {n}": rng.normal(size=n) for n in (19, 20, 21, 99, 100, 102)},
    }
    rows = [
        (column_no, float(x))
        for column_no, xs in enumerate(columns.values())
        for x in xs
    ]
    quantiles = {"low": 0.0, "q1": 0.25, "q2": 0.5, "q3": 0.75, "tail": 0.999}
    summary = compute_summary_stats(
        spark.createDataFrame(rows, ["column_no", "value"]), quantiles, accuracy
    )
    assert_same_rows(
        values(summary),
        [
            (
                column_no,
                len(xs),
                np.mean(xs),
                np.std(xs, ddof=1) if len(xs) > 1 else None,
            )
            + (min(xs), *np.quantile(xs, list(quantiles.values())), max(xs))
            for column_no, xs in enumerate(columns.values())
        ],
    )


@pytest.mark.parametrize("n_rows", [0, 1, 10, 11, 300_001])
def test_split_has_exact_sizes(spark, n_rows):
    split_df = assign_train_test_split(
        spark.range(n_rows), ["id"], TEST_FRACTION, seed=123
    )
    sizes = Counter(dict(values(split_df.groupBy("split").count())))
    assert (sizes["test"], sizes.total()) == (math.ceil(n_rows / 5), n_rows)


def test_split_is_uniform_and_deterministic_given_rows_and_seed(spark):
    def get_test_ids(df, seed):
        split_df = assign_train_test_split(df, ["id"], TEST_FRACTION, seed)
        return {row.id for row in split_df.filter("split = 'test'").collect()}

    df = spark.range(20_000)
    test_ids = get_test_ids(df, 123)
    assert (
        get_test_ids(df.repartition(5).sortWithinPartitions(desc("id")), 123)
        == test_ids
    )
    assert len(get_test_ids(df, 124) & test_ids) == pytest.approx(800, rel=0.15)
    for bucket_size in Counter(row_id // 4000 for row_id in test_ids).values():
        assert bucket_size == pytest.approx(800, rel=0.15)


@pytest.mark.parametrize("n_rows", [15, 1003])
def test_folds_are_stratified_by_label(spark, n_rows):
    df = spark.range(n_rows).withColumn("label", (col("id") % 3 == 0).cast("int"))
    sizes = Counter(
        values(
            assign_stratified_folds(df, ["id"], "label", 5, seed=123), "label", "fold"
        )
    )
    assert sizes.total() == n_rows
    for label in (0, 1):
        fold_sizes = [sizes[label, fold] for fold in range(5)]
        assert min(fold_sizes) >= 1 and max(fold_sizes) - min(fold_sizes) <= 1


def test_find_roots_resolves_root_unless_path_has_cycle(spark):
    parents = {node: node - 1 for node in range(1, 300)}
    parents |= {node: 150 for node in range(1000, 1400)}
    parents |= {500: 501, 501: 502, 502: 500, 503: 502, 504: 503, 600: 601, 601: 600}

    def get_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots = find_roots(spark.createDataFrame(parents.items(), "node long, parent long"))
    assert_same_rows(
        values(roots), [(node, *get_root_and_depth(node)) for node in parents]
    )


def test_connected_components_on_shuffled_chain_star_and_random_graph(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(200, 399)),
        (5, 5),
        (7, None),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(130)]
    members = {node: {node} for node in range(610)}
    for a, b in edges:
        merged = members[a] | members.get(b, set())
        members |= dict.fromkeys(merged, merged)

    components = connected_components(
        spark.range(610).toDF("node"), spark.createDataFrame(edges, "a long, b long")
    )
    assert values(components) == [
        (node, min(component)) for node, component in members.items()
    ]


@pytest.mark.parametrize(("limit", "kept"), [(3, [(2,)]), (2, [(0,), (1,), (2,)])])
def test_prefilter_applies_only_within_key_limit(spark, monkeypatch, limit, kept):
    monkeypatch.setattr(joins, "MAX_PREFILTER_KEYS", limit)
    keys_df = spark.createDataFrame(
        [(2, 7), (2, None), (None, 8)], "id long, other long"
    )
    (filtered_df,) = prefilter([spark.range(3)], keys_df)
    assert values(filtered_df) == kept


def test_approximate_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).withColumn("other", nullif(col("id") % 7, lit(0)))
    matching_df = df.filter("id % 10 = 0")
    null_keys_df = spark.createDataFrame(
        [(None, 1), (None, None)], "id long, other long"
    )
    keys_df = matching_df.union(matching_df.limit(100)).union(null_keys_df)
    for filtered_df in prefilter([df, df.select("id")], keys_df, approximate=True):
        assert values(filtered_df.filter("id % 10 = 0"), "id") == values(
            matching_df, "id"
        )
        assert filtered_df.count() < 3000


def test_approximate_prefilter_keeps_matches_when_key_types_differ(spark):
    keys_df = spark.range(50).select(col("id").cast("int"))
    (filtered_df,) = prefilter([spark.range(50)], keys_df, approximate=True)
    assert filtered_df.count() == 50


def test_approximate_prefilter_returns_no_rows_for_empty_keys(spark):
    (filtered_df,) = prefilter([spark.range(50)], spark.range(0), approximate=True)
    assert filtered_df.isEmpty()


@pytest.mark.parametrize(("max_bits", "is_built"), [(4096, True), (1024, False)])
def test_bloom_filter_has_no_false_negatives_at_size_limit(
    spark, settings, max_bits, is_built
):
    settings({bloom.MAX_BITS_SETTING: max_bits})
    (filtered_df,) = prefilter([spark.range(5000)], spark.range(1000), approximate=True)
    assert filtered_df.filter("id < 1000").count() == 1000
    assert (filtered_df.count() < 5000) == is_built


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"]
        )
