"""Tests for the exploration job, row previews, approximate aggregates and empty-table profiling."""

import json
import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit, when

from duecast import Portfolio
from duecast.jobs import exploration_run
from duecast.plans import audits, sketches
from duecast.queries import exploration, payments
from duecast.queries.sql import load_statement
from duecast.sources.portfolio import TABLE_NAMES, read_table
from tests.support import assert_same_rows, portfolio, run_sql, table, values


def test_run_writes_all_reports_and_rerun_overwrites_them(spark, folders, tmp_path):
    exploration.exploration_run(spark, folders["sf0.001"], str(tmp_path))
    manifest = dict(
        values(exploration.exploration_run(spark, folders["messy"], str(tmp_path)))
    )
    assert {path.name for path in tmp_path.iterdir()} == set(manifest)
    assert len(manifest) == 14 and manifest.pop("preview_rows") == 25
    assert manifest == {
        name: len(run_sql(load_statement(name), folders["messy"])) for name in manifest
    }


def test_run_scans_payments_at_most_seven_times(spark, folders, tmp_path):
    source_tables = Portfolio.from_folder(spark, folders["messy"]).tables()
    payments_df = source_tables["loan_payments"]
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    source_tables["loan_payments"] = payments_df.mapInArrow(
        count_rows_read, payments_df.schema
    )
    exploration_run.run_exploration(Portfolio(spark, source_tables.get), str(tmp_path))
    assert 0 < n_rows_read.value <= 7 * payments_df.count()


@pytest.mark.parametrize("data", ["messy", "empty"])
def test_shared_scan_reports_match_standalone_reports(spark, folders, data):
    source_tables = Portfolio.from_folder(spark, folders[data]).tables()
    extra_columns = {
        "copies": lit(3),
        "notes": when(col("seq") % 2 == 0, array("product")),
    }
    payments_df = source_tables["loan_payments"].withColumns(extra_columns)
    # With constant categorical columns, rows differ mainly in their amounts and missing values.
    near_duplicates_df = payments_df.withColumns(
        dict.fromkeys(["product", "segment", "source_app", "bank_adjustment"], lit("a"))
        | {"cutoff": lit(20240131)}
    )
    source_tables["loan_payments"] = payments_df.union(payments_df).union(
        near_duplicates_df
    )
    tables = Portfolio(spark, source_tables.get)
    for name, shared_df in exploration_run._build_payment_reports(tables).items():
        standalone_df = exploration_run.REPORTS[name](tables)
        assert shared_df.dtypes == standalone_df.dtypes
        assert_same_rows(values(shared_df), values(standalone_df))


def test_manifest_lists_empty_reports_with_zero_rows(spark, folders):
    manifest = dict(values(exploration.exploration_run(spark, folders["empty"])))
    assert len(manifest) == 14 and manifest["explore_payments"] == 3
    assert manifest["first_scores"] == manifest["payment_cadence"] == 0


def test_empty_review_sheets_are_written_with_headers(spark, folders, tmp_path):
    exploration.review_sheets_export(spark, folders["empty"], str(tmp_path))
    assert {
        path.parent.name: path.read_text() for path in tmp_path.glob("*/part-*.csv")
    } == {
        "products_per_segment": "segment,products,n_products\n",
        "payment_cadence": "customer_id,obligation_id,cutoffs,gap_months,cadence\n",
    }


def test_audit_flags_invalid_values_in_all_date_and_amount_columns(spark):
    amount_columns = "amount overdue principal total_debt installment paid_before_due month_paid".split()
    violations = {
        "scoring_loans": {"period_not_a_month": {"period": 202499}},
        "loan_outcomes": {
            "period_not_a_month": {"period": 20231201},
            **{f"negative_{name}": {name: -0.01} for name in amount_columns},
        },
        "loan_payments": {
            "cutoff_not_a_date": {"cutoff": 20230229},
            "first_paid_on_not_a_date": {"first_paid_on": 20230230},
            "last_paid_on_not_a_date": {"last_paid_on": 20231345},
            "negative_installment": {"installment": -1.0},
            "negative_payment": {"total_paid": -1.0},
        },
        "loan_scores": {"score_cutoff_not_a_month": {"score_cutoff": 202319}},
    }
    valid_row = {
        "period": 202312,
        "cutoff": 20240229,
        "last_paid_on": 20240229,
        "score_cutoff": 202301,
    }
    tables = portfolio(
        spark,
        **{name: [*rows.values(), valid_row] for name, rows in violations.items()},
    )
    flagged_df = audits.audit_invalid_values(tables).filter("n_rows > 0")
    assert values(flagged_df, "table_name", "rule", "n_rows", "first_seq") == sorted(
        (name, rule, 1, seq)
        for name, rules in violations.items()
        for seq, rule in enumerate(rules)
    )


def test_spelling_variants_are_found_in_all_eight_text_features(spark):
    features = {
        "loan_outcomes": ["product", "division", "segment"],
        "loan_payments": ["bank_adjustment"],
        "customer_profiles": [
            "customer_type",
            "party_status",
            "subsegment",
            "office_region",
        ],
    }
    texts = ["NINGUNO", "NINGUNO", " ningúno", "OTRO", None]
    rows = {
        name: [dict.fromkeys(columns, text) for text in texts]
        for name, columns in features.items()
    }
    assert values(audits.find_spelling_variants(portfolio(spark, **rows))) == sorted(
        (
            feature,
            " NINGÚNO" if name == "loan_outcomes" else " ningúno",
            1,
            "NINGUNO",
            2,
        )
        for name, columns in features.items()
        for feature in columns
    )


def test_run_propagates_report_failure(spark, folders, monkeypatch):
    reports = {
        "broken": lambda tables: tables.scoring.selectExpr(
            "raise_error('no luck') || 'x'"
        )
    }
    monkeypatch.setattr(exploration_run, "REPORTS", reports)
    with pytest.raises(Exception, match="no luck"):
        exploration.exploration_run(spark, folders["messy"])


def test_empty_table_profiles_report_zero_counts(spark, folders):
    data_dir = folders["empty"]
    summary_stats = values(exploration.describe_numeric(spark, data_dir))
    assert len(summary_stats) == 46 and {row[2:] for row in summary_stats} == {
        (0, *[None] * 7)
    }
    null_counts = values(exploration.null_ranking(spark, data_dir), "n_missing")
    assert null_counts == [(0,)] * (4 + 2 * 32 + 2 * 13 + 13 + 7)
    assert values(exploration.explore_scoring_loans(spark, data_dir), "n") == [(0,)] * 7
    assert (
        values(exploration.impossible_value_audit(spark, data_dir), "n_rows")
        == [(0,)] * 22
    )
    duplicates = values(exploration.duplicate_audit(spark, data_dir))
    assert duplicates == [(name, 0, 0, 0, 0, 0) for name in sorted(TABLE_NAMES)]


def test_preview_returns_first_rows_in_arrival_order(spark, folders):
    def to_json_value(value):
        if isinstance(value, float) and not math.isfinite(value):
            return None if math.isnan(value) else "Infinity"
        return value

    expected = []
    for name in sorted(TABLE_NAMES):
        first_rows = (
            pq.read_table(f"{folders['messy']}/{name}.parquet")
            .sort_by("seq")[:5]
            .to_pylist()
        )
        for row_no, row in enumerate(first_rows, start=1):
            seq = row.pop("seq")
            expected.append(
                (name, row_no, seq, {k: to_json_value(v) for k, v in row.items()})
            )
    preview = values(exploration.preview_rows(spark, folders["messy"]))
    assert [(*row[:3], json.loads(row[3])) for row in preview] == expected


@pytest.mark.parametrize("data", ["sf0.1", "messy", "empty"])
def test_approx_quantiles_are_within_rank_error_bound(spark, folders, data):
    estimates = values(payments.approx_quantiles(spark, folders[data]))
    assert len(estimates) == 30
    for table_name, column, pct, n, estimate in estimates:
        raw_values = pq.read_table(f"{folders[data]}/{table_name}.parquet")[
            column
        ].to_numpy()
        sorted_values = np.sort(raw_values[np.isfinite(raw_values)])
        assert n == len(sorted_values) and (estimate is None) == (n == 0)
        if n:
            ranks = np.flatnonzero(sorted_values == estimate) + 1
            assert np.abs(ranks - n * pct / 100).min() <= 0.001 * n + 1


@pytest.mark.parametrize("data", ["sf0.1", "messy", "empty"])
def test_monthly_sketch_distinct_counts_are_within_tolerance(spark, folders, data):
    sql = "SELECT cutoff // 100, customer_id, obligation_id FROM loan_payments"
    loans_by_month = defaultdict(list)
    for month, *loan in run_sql(
        f"{sql} WHERE cutoff IS NOT NULL", folders[data]
    ).fetchall():
        loans_by_month[month].append(tuple(loan))

    def count_distinct(pairs: set) -> list[int]:
        return [
            len({pair[0] for pair in pairs} - {None}),
            sum(None not in pair for pair in pairs),
        ]

    results = values(payments.approx_distinct_customers(spark, folders[data]))
    loans_to_date = set()
    assert [row[0] for row in results] == sorted(loans_by_month)
    for month, n_rows, *estimates in results:
        loans_to_date.update(loans_by_month[month])
        assert n_rows == len(loans_by_month[month])
        assert estimates == pytest.approx(
            count_distinct(set(loans_by_month[month])) + count_distinct(loans_to_date),
            rel=0.03,
        )


def test_duplicate_rows_do_not_change_distinct_count_estimates(spark, folders):
    def estimate_counts(df):
        return values(
            sketches.estimate_cumulative_distinct_counts(
                sketches.build_monthly_sketches(df)
            ).drop("n_rows")
        )

    df = read_table(spark, folders["sf0.1"], "loan_payments")
    assert estimate_counts(df.union(df).repartition(7)) == estimate_counts(df)


def test_finds_heavy_hitter_among_many_low_frequency_customers(spark):
    customers = [1] * 50 + [2] * 49 + list(range(100, 10_001))
    df = table(
        spark, "loan_payments", [{"customer_id": customer} for customer in customers]
    )
    for n_partitions in (1, 16):
        assert values(
            sketches.find_heavy_hitter_customers(df.repartition(n_partitions))
        ) == [(1, 50, 10_000)]
