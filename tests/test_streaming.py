"""Tests for the streaming jobs, covering late data, duplicates and mid-batch failures."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duecast import streaming
from duecast.model.scorecard import Scorecard
from duecast.plans.features import FEATURES
from duecast.session import SPARK_CONF
from duecast.sources.stored import AppendTable
from duecast.streaming import ledger, scores
from tests.support import make_arrow_table, portfolio, table, values


class LandingZone:
    def __init__(self, base_dir: Path):
        self.folders = str(base_dir / "inbox"), str(base_dir / "output")
        self.output = base_dir / "output"
        self._next_seq = 0

    def deliver(self, table_name: str, *rows: dict) -> None:
        rows_with_seq = [
            {"seq": self._next_seq + offset} | row for offset, row in enumerate(rows)
        ]
        self._next_seq += len(rows)
        path = Path(self.folders[0], table_name)
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows_with_seq),
            path / f"{uuid.uuid4()}.parquet",
        )


@pytest.fixture
def inbox(tmp_path) -> LandingZone:
    return LandingZone(tmp_path)


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job after its nth table write, before Spark commits the batch."""

    def run(job: streaming.DeliveryStream, after_writes: int = 1) -> None:
        original_write = AppendTable.write
        completed_writes = []

        def write_then_fail(self, rows, commit_no):
            original_write(self, rows, commit_no)
            completed_writes.append(commit_no)
            if len(completed_writes) == after_writes:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job.catch_up()

    return run


def test_ingest_stores_quarantines_or_drops_each_row_once(spark, inbox):
    bill = {
        "cutoff": 20230228,
        "product": "Tarjeta de Crédito",
        "paid_pct": float("nan"),
    }
    inactive = {"installment": 0.0, "total_paid": 0.0}
    inbox.deliver(
        "loan_payments", bill, bill | inactive, inactive, bill | {"customer_id": None}
    )
    streaming.PaymentIngest(spark, *inbox.folders).catch_up()
    inbox.deliver("loan_payments", bill, {"cutoff": 20190131})
    job = streaming.PaymentIngest(spark, *inbox.folders)
    job.catch_up()
    job.catch_up()
    assert values(job.result(), "seq", "bill_month", "product", "paid_pct") == [
        (0, 202302, "TARJETA DE CREDITO", None),
        (4, 202302, "TARJETA DE CREDITO", None),
        (5, 201901, None, None),
    ]
    assert values(job.quarantine(), "seq") == [(2,), (3,)]
    assert (inbox.output / "payments/bill_month=201901").is_dir()


def test_ingest_coalesces_late_rows_and_splits_skewed_partition(spark, inbox, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    for _ in range(6):
        inbox.deliver(
            "loan_payments", {"cutoff": 20230131}, *[{"cutoff": 20231231}] * 3000
        )
    job = streaming.PaymentIngest(spark, *inbox.folders)
    job.catch_up()
    late_files, skewed_files = (
        list(inbox.output.glob(f"payments/bill_month={month}/*.parquet"))
        for month in (202301, 202312)
    )
    assert len(late_files) == 1 and len(skewed_files) > 1
    assert values(job.result(), "seq") == [(seq,) for seq in range(6 * 3001)]


def test_late_bill_corrects_cadence_and_only_changed_loans_are_emitted(
    spark, inbox, crash, settings
):
    settings(
        {
            key: value
            for key, value in SPARK_CONF.items()
            if key.endswith("providerClass")
        }
    )
    job = streaming.CadenceTracker(spark, *inbox.folders)
    other_loan = {"obligation_id": 11}
    inbox.deliver(
        "loan_payments", {"cutoff": 20230131}, {"cutoff": 20230331}, other_loan
    )
    job.catch_up()
    assert values(job.result(), "obligation_id", "cadence") == [(10, "2"), (11, None)]

    inbox.deliver("loan_payments", {"cutoff": 20230228})
    crash(job)
    job.catch_up()
    inbox.deliver("loan_payments", {"cutoff": 20230430}, {"cutoff": 20230131})
    job.catch_up()
    assert values(job.result()) == [
        (1, 10, 4, 20230131, 20230430, "1"),
        (1, 11, 0, None, None, None),
    ]
    assert (
        spark.read.parquet(str(inbox.output / "cadence/changes/commit_no=2")).count()
        == 1
    )


def test_profile_upsert_is_idempotent_on_replay_and_late_rows_do_not_overwrite(
    spark, inbox, crash
):
    job = streaming.ProfileUpsert(spark, *inbox.folders)
    null_key_row = {"customer_id": None}
    inbox.deliver(
        "customer_profiles", {"ingestion_year": 2023, "age": 30}, null_key_row
    )
    job.catch_up()
    inbox.deliver("customer_profiles", {"ingestion_year": 2024}, null_key_row)
    crash(job)
    inbox.deliver(
        "customer_profiles",
        {"ingestion_year": 2022},
        {"ingestion_year": 2024, "age": 9},
    )
    job.catch_up()
    assert values(job.result(), "customer_id", "seq", "age", "n_snapshots") == [
        (1, 2, None, 4),
        (None, 1, None, 2),
    ]


@pytest.mark.parametrize("after_writes", [1, 2])
def test_collections_deduplicate_bills_keeping_first_record(
    spark, inbox, crash, after_writes
):
    job = streaming.MonthlyCollections(spark, *inbox.folders)
    january = {"cutoff": 20230131}
    february = {"cutoff": 20230228}
    inactive = {"installment": 0.0, "total_paid": 0.0}
    underpaid = {"total_paid": 40.0, "paid_pct": 40.0}
    inbox.deliver("loan_payments", january | underpaid, january, february | inactive)
    job.catch_up()
    assert values(job.result()) == [(202301, None, 1, 1, 100.0, 40.0)]

    late_bill = january | {"obligation_id": 11, "total_paid": float("inf")}
    inbox.deliver(
        "loan_payments", january | {"product": "renamed"}, february, late_bill
    )
    crash(job, after_writes)
    job.catch_up()
    inbox.deliver("loan_payments", inactive)
    job.catch_up()
    assert values(job.result()) == [
        (202301, None, 2, 1, 200.0, 40.0),
        (202302, None, 1, 0, 100.0, 100.0),
    ]


@pytest.mark.parametrize("after_writes", [1, 2])
def test_outcome_score_join_emits_pairs_after_both_sides_arrive(
    spark, inbox, crash, after_writes
):
    job = streaming.OutcomeScoreMatch(spark, *inbox.folders)
    outcome = {"period": 202401, "label": 1}
    score = {"score_cutoff": 202312}
    inbox.deliver("loan_outcomes", outcome, outcome | {"label": None})
    inbox.deliver("loan_scores", {"score_cutoff": 202401})
    job.catch_up()
    assert values(job.result()) == []

    inbox.deliver("loan_scores", score)
    crash(job, after_writes)
    job.catch_up()
    inbox.deliver("loan_outcomes", outcome)
    inbox.deliver("loan_scores", score)
    job.catch_up()
    assert values(job.result(), "outcome_seq", "score_seq") == [
        (0, 3),
        (0, 5),
        (4, 3),
        (4, 5),
    ]


def test_late_bill_with_lower_seq_replaces_aggregated_bill(spark, inbox):
    job = streaming.MonthlyCollections(spark, *inbox.folders)
    for seq in (9, 1, 5):
        bill = {
            "seq": seq,
            "product": str(seq),
            "total_paid": float(seq),
            "paid_pct": 20.0 * seq,
        }
        inbox.deliver("loan_payments", {"cutoff": 20230131} | bill)
        job.catch_up()
    assert values(job.result()) == [(202301, "1", 1, 1, 100.0, 1.0)]
    assert spark.read.parquet(str(inbox.output / "bills/level_0")).count() == 2


def test_append_log_reads_compacted_files_and_prunes_month_partitions(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(ledger, "FOLD_EVERY", 2)
    log = ledger.MonthlyAppendLog(spark, str(tmp_path), "delivery int, month bigint")
    for n in range(7):
        log.append(
            spark.sql(f"SELECT {n} AS delivery, explode(array(1L, 2L)) AS month"), n
        )
    first_month_df = spark.sql("SELECT 1L AS month")
    assert len(log.before(7, first_month_df).inputFiles()) == 3 * 2
    for pruned_file in tmp_path.glob("*/*/month=2/part-*"):
        pruned_file.write_text("unreadable on purpose")
    assert values(log.before(7, first_month_df)) == [(n, 1) for n in range(7)]


def test_join_key_skewed_on_both_sides_is_split_across_tasks(
    spark, inbox, monkeypatch, as_if_large
):
    monkeypatch.setattr(scores, "PAIRING_BLOCK_ROWS", 10)
    inbox.deliver("loan_outcomes", *[{"period": 202401, "label": 1}] * 100)
    inbox.deliver("loan_scores", *[{"score_cutoff": 202312}] * 80)
    job = streaming.OutcomeScoreMatch(spark, *inbox.folders)
    job.catch_up()
    pairs = values(job.result(), "outcome_seq", "score_seq")
    assert pairs == [
        (outcome, score) for outcome in range(100) for score in range(100, 180)
    ]
    part_files = inbox.output.glob("pairs/*/part-*")
    assert max(pq.read_metadata(path).num_rows for path in part_files) < len(pairs) / 4


def test_every_request_is_scored_exactly_once(spark, inbox, crash):
    history = portfolio(spark, loan_scores=[{"p_pay": 0.9}])
    weights_df = table(
        spark, "scorecard", [{"feature": "pay_band", "category": "Alta", "weight": 1}]
    )
    job = streaming.RequestScoring(
        spark, *inbox.folders, history, Scorecard(weights_df, FEATURES)
    )
    inbox.deliver("scoring_loans", {}, {"customer_id": None})
    crash(job)
    inbox.deliver("scoring_loans", {})
    (query,) = job.start(interval="1 second")
    query.processAllAvailable()
    query.stop()
    assert values(job.result(), "seq", "id", "prediction") == [
        (0, "1#nan#10", 1),
        (1, "nan#nan#10", 0),
        (2, "1#nan#10", 1),
    ]
