"""End-to-end tests for the batch jobs, using both the library API and the CLI."""

import datetime
import logging

import numpy as np
import pyarrow.parquet as pq
import pytest

from duecast import MissingColumnsError, Portfolio
from duecast.cli import main
from duecast.jobs import saved_model
from duecast.jobs.model_refresh import refresh_model
from duecast.jobs.scoring_run import run_scoring
from duecast.plans.modelling import build_labelled_point_in_time_features
from duecast.queries import preparation, scoring
from duecast.queries.sql import load_statement
from duecast.reports import ReportError, run_reports
from duecast.sources.portfolio import read_table
from duecast.sources.schemas import FEED_TABLES
from duecast.sources.spanish_headers import SPANISH_HEADERS
from duecast.sources.stored import AppendTable
from tests.plain_model import ReferenceModel, f1, load_feature_rows, labels
from tests.support import read_prediction_file, assert_matches_sql, table, values


def run(command: str) -> None:
    main(command.split())


def test_missing_column_fails_before_writing_output(spark, folders, tmp_path):
    source_tables = Portfolio.from_folder(spark, folders["sf0.001"]).tables()
    invalid_portfolio = Portfolio(spark, lambda name: source_tables[name].drop("age"))
    with pytest.raises(MissingColumnsError, match="customer_profiles lacks age"):
        run_scoring(invalid_portfolio, str(tmp_path), datetime.date(2024, 2, 5))
    assert list(tmp_path.iterdir()) == []


def test_cleaning_stages_log_output_row_counts(spark, folders, caplog):
    with caplog.at_level(logging.INFO, "duecast"):
        outcomes = preparation.clean_outcomes(spark, folders["messy"])
        payments = preparation.monthly_payments(spark, folders["messy"])
    assert f"loan_outcomes: kept {outcomes.count()} rows" in caplog.text
    assert f"loan_payments: kept {payments.count()} rows" in caplog.text


def test_direct_csv_scoring_matches_warehouse_scoring(spark, folders, tmp_path):
    (tmp_path / "csv").mkdir()
    for feed, name in FEED_TABLES.items():
        pdf = (
            pq.read_table(f"{folders['sf0.001']}/{name}.parquet")
            .sort_by("seq")
            .to_pandas()
        )
        pdf = pdf.drop(columns="seq").rename(columns=SPANISH_HEADERS)
        pdf.to_csv(
            tmp_path / f"csv/{feed.replace('payments', 'cuotas')}.csv", index=False
        )
    with open(tmp_path / "csv/scoring.csv", "a") as file:
        file.write("unreadable,1,1,202401\n")  # Synthetic corrupt record.

    extract_args = (
        f"--extracts {tmp_path}/csv --spanish-headers --pattern payments=cuotas*"
    )
    run(f"score-files {extract_args} --output {tmp_path}/direct --run-date 2024-02-05")
    payments_path = tmp_path / "csv/cuotas.csv"
    payments_path.write_text(payments_path.read_text().replace("\n", "\n\n", 40))
    run(f"load {extract_args} --output {tmp_path}/store")
    run(
        f"score --warehouse {tmp_path}/store --output {tmp_path}/loaded --run-date 2024-02-05"
    )

    ids = sorted(
        row["id"] for row in load_feature_rows("scoring_features", folders["sf0.001"])
    )
    assert [loan_id for loan_id, _ in read_prediction_file(tmp_path / "direct")] == ids
    assert read_prediction_file(tmp_path / "direct") == read_prediction_file(
        tmp_path / "loaded"
    )
    quarantine = spark.read.parquet(f"{tmp_path}/direct/quarantine_2024-02-05")
    assert values(
        quarantine.where("feed = 'scoring'"), "line_no", "reason", "at_fault"
    ) == [(len(ids) + 2, "bad_number", "nit_enmascarado")]

    run(
        f"query customer_coverage latest_scores --warehouse {tmp_path}/store --output {tmp_path}"
    )
    coverage = spark.read.parquet(f"{tmp_path}/customer_coverage")
    assert_matches_sql(
        coverage, load_statement("customer_coverage"), folders["sf0.001"]
    )
    run(f"profile-files --extracts {tmp_path}/csv --output {tmp_path} --format csv")
    for name in ("latest_scores", "column_profile"):
        assert (tmp_path / name / "_SUCCESS").exists()


def test_unknown_or_failed_report_raises_with_report_name(spark, folders, tmp_path):
    with pytest.raises(ReportError, match="no report named nothing"):
        run_reports(
            spark, folders["empty"], ["latest_scores", "nothing"], str(tmp_path)
        )
    assert list(tmp_path.iterdir()) == []
    with pytest.raises(ReportError, match="latest_scores has failed"):
        run_reports(spark, str(tmp_path), ["latest_scores"], str(tmp_path))


def test_refresh_publishes_better_model_atomically(
    spark, folders, tmp_path, monkeypatch
):
    data_dir = folders["sf0.001"]
    model_dir = str(tmp_path)
    tables = Portfolio.from_folder(spark, data_dir)
    empty_scorecard = table(spark, "scorecard", [])
    rows = load_feature_rows("point_in_time_features", data_dir)
    period = max(row["period"] for row in rows)
    holdout = [row for row in rows if row["period"] == period]
    reference = ReferenceModel([row for row in rows if row["period"] < period])
    predicted = reference.probabilities(holdout) > 0.5
    comparison = refresh_model(tables, empty_scorecard, model_dir)
    assert values(comparison, "model", "test_period", "n_test", "f1", "published") == [
        (
            "candidate",
            period,
            len(holdout),
            pytest.approx(f1(labels(holdout), predicted)),
            True,
        ),
        ("stored", period, len(holdout), 0.0, False),
    ]
    test_df = build_labelled_point_in_time_features(tables).where(f"period = {period}")
    scored_df = saved_model.load_model(spark, model_dir).score(test_df)
    assert [
        label for _, label in values(scored_df, "seq", "prediction")
    ] == predicted.tolist()

    active_scorecard = read_table(spark, model_dir, "scorecard")
    write = AppendTable.write
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        fail_expr = "raise_error('stopped by the test') IS NULL"
        patch.setattr(
            AppendTable,
            "write",
            lambda self, df, n: write(self, df.where(fail_expr), n),
        )
        saved_model.publish_model(active_scorecard.limit(1), model_dir)
    assert values(read_table(spark, model_dir, "scorecard")) == values(active_scorecard)
    tied_comparison = refresh_model(tables, active_scorecard, model_dir)
    assert values(tied_comparison, "model", "published") == [
        ("candidate", False),
        ("stored", True),
    ]
    assert values(read_table(spark, model_dir, "scorecard")) == values(active_scorecard)


def test_cli_runs_query_by_name(spark, folders, tmp_path):
    run(f"query training_funnel --tables {folders['messy']} --output {tmp_path}")
    output_df = spark.read.parquet(f"{tmp_path}/training_funnel")
    assert_matches_sql(output_df, load_statement("training_funnel"), folders["messy"])
