"""Tests for query plan properties that determine scalability on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, spark_partition_id, when

from duecast import Portfolio
from duecast.model.categories import CategoryLookup
from duecast.operators.records import latest_per_key
from duecast.plans import billing, features, repayment
from duecast.queries import get_query_catalog
from duecast.sources.schemas import LOAN_KEY
from duecast.sources.scratch import materialize
from tests.support import executed_plan, portfolio, values

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_LEVEL_QUERIES = [
    "apply_scorecard",
    "arrears_ageing",
    "collection_worklist",
    "installment_reconciliation",
    "last_payment_status",
    "late_payment_rows",
    "payment_month_gaps",
    "point_in_time_features",
    "prediction_reasons",
    "short_payment_streaks",
    "trailing_payment_totals",
    "training_features",
]


@pytest.fixture
def skewed(spark, folders, settings):
    """Return a factory for portfolios where about a third of each table's rows share a hot key.

    Spark's skew join thresholds are scaled down to match the test data.
    """
    settings(
        {
            "spark.sql.shuffle.partitions": 24,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    sample = Portfolio.from_folder(spark, folders["sf0.1"])

    def build_skewed_portfolio(*keys: str) -> Portfolio:
        def load_table(name: str):
            df = sample.table(name)
            is_hot = (
                pmod(F.hash(*(key for key in LOAN_KEY if key in df.columns)), 3) == 0
            )
            exprs = {
                key: when(is_hot, 1).otherwise(df[key])
                for key in {*keys} & {*df.columns}
            }
            return materialize(df.withColumns(exprs).repartition(8), name)

        return Portfolio(spark, load_table)

    return build_skewed_portfolio


def max_partition_share(df) -> float:
    max_hash = F.max(F.hash(*df.columns))
    stats = (
        df.groupBy(spark_partition_id()).agg(count("*").alias("n"), max_hash).collect()
    )
    return max(partition.n for partition in stats) / sum(
        partition.n for partition in stats
    )


@pytest.mark.parametrize("name", ROW_LEVEL_QUERIES)
def test_row_level_queries_stay_distributed_and_avoid_python_udfs(spark, folders, name):
    plan = executed_plan(get_query_catalog()[name](spark, folders["sf0.001"]))
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan
    )
    # The only forced broadcast is in running_max: one carry-over row per range partition.
    assert plan.count("BroadcastExchange") == (1 if name == "late_payment_rows" else 0)


def test_last_payment_status_shuffles_once_and_prunes_columns(spark, folders):
    plan = executed_plan(
        get_query_catalog()["last_payment_status"](spark, folders["sf0.001"])
    )
    assert plan.count("Exchange") == 1
    assert "product" not in plan and "source_app" not in plan


@pytest.mark.parametrize("name", ["explore_payments", "explore_outcomes"])
def test_profiling_scans_table_at_most_three_times(spark, folders, name):
    assert (
        executed_plan(get_query_catalog()[name](spark, folders["sf0.001"])).count(
            "FileScan"
        )
        <= 3
    )


def test_hot_category_in_high_cardinality_feature_does_not_skew_partitions(spark):
    id_col = col("id")
    note = when(id_col % 10 > 0, "usual").otherwise(id_col.cast("string"))
    df = spark.range(5000).withColumn("note", note)
    counts = df.groupBy(
        lit("note").alias("feature"), col("note").alias("category")
    ).count()
    lookup = CategoryLookup(
        counts.withColumnRenamed("count", "n_rows"), ["note"], "n_rows"
    )
    assert max_partition_share(lookup.attach(df, "found")) < 0.2


def test_latest_per_key_applies_partial_group_limit_before_shuffle(spark, folders):
    scores = Portfolio.from_folder(spark, folders["sf0.001"]).scores
    plan = executed_plan(latest_per_key(scores, LOAN_KEY, ["score_cutoff"]))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_history_arrays_are_dropped_before_profile_join(spark, monkeypatch):
    dtypes, original_join = {}, features.lookup_join

    def spy_lookup_join(rows, lookup, keys):
        dtypes.update(rows.dtypes)
        return original_join(rows, lookup, keys)

    monkeypatch.setattr(features, "lookup_join", spy_lookup_join)
    features.point_in_time_features(portfolio(spark))
    assert dtypes and not [
        name for name, dtype in dtypes.items() if dtype.startswith("array")
    ]


def test_timeline_is_pruned_to_records_that_outcomes_can_match(spark, monkeypatch):
    timeline_inputs = {}
    original_timeline = features.timeline

    def spy_timeline(rows, keys, month, columns, name):
        timeline_inputs[name] = rows
        return original_timeline(rows, keys, month, columns, name)

    monkeypatch.setattr(features, "timeline", spy_timeline)
    tables = portfolio(
        spark,
        loan_outcomes=[{"period": 202309}, {"period": 202310}],
        loan_payments=[{"cutoff": 20230015 + 100 * month} for month in range(1, 13)],
    )
    features.point_in_time_features(tables)
    assert values(timeline_inputs["payment"], "cutoff") == [(20230815,), (20230915,)]


def test_history_is_prefiltered_when_key_set_is_too_large_to_broadcast(spark, folders):
    tables = Portfolio.from_folder(spark, folders["sf0.01"])
    filtered_records = features.LatestRecords.of(tables, needed_for=tables.scoring)
    for filtered_df, full_df in zip(
        filtered_records, features.LatestRecords.of(tables)
    ):
        assert 0 < filtered_df.count() < full_df.count() / 2


def test_hot_customer_key_does_not_skew_partitions(skewed):
    tables = skewed("customer_id")
    latest_records = features.LatestRecords.of(tables)
    assert max_partition_share(features.build_training_loans(latest_records)) < 0.15
    assert max_partition_share(features.point_in_time_features(tables)) < 0.15
    assert (
        max_partition_share(repayment.compute_share_of_customer(tables.payments)) < 0.15
    )


def test_hot_loan_key_does_not_skew_partitions(skewed):
    assert (
        max_partition_share(billing.late_payment_rows(skewed(*LOAN_KEY).payments)) < 0.2
    )
