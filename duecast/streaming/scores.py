"""Streaming jobs that score loans and match earlier models' scores to observed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from duecast.functions.dates import month_number
from duecast.model.scorecard import Scorecard
from duecast.operators.joins import lookup_join, prefilter
from duecast.plans.cleaning import all_not_null, is_labelled
from duecast.plans.features import LatestRecords, scoring_features
from duecast.sources.portfolio import Portfolio
from duecast.sources.schemas import LOAN_KEY
from duecast.sources.scratch import materialize
from duecast.sources.stored import COMMIT_COLUMN, AppendTable
from duecast.streaming.deliveries import DeliveryStream, commit_per_batch
from duecast.streaming.ledger import MonthlyAppendLog

LOAN_MONTH_KEY = [*LOAN_KEY, "month"]
PAIRING_BLOCK_ROWS = 1000


class RequestScoring(DeliveryStream):
    """Scores a stream of loans using a stored model and static historical data.

    The latest records for each loan are materialized once, when the job is created.
    """

    _SCHEMA = "seq bigint, id string, probability double, prediction int"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        history: Portfolio,
        scorecard: Scorecard,
    ):
        super().__init__(spark, inbox, output_dir)
        self._latest = LatestRecords.of(history).materialized()
        self._scorecard = scorecard
        self._predictions = AppendTable(
            spark, f"{output_dir}/predictions", self._SCHEMA
        )

    def result(self) -> DataFrame:
        return self._predictions.read().drop(COMMIT_COLUMN)

    def _writers(self) -> dict[str, DataStreamWriter]:
        requests = self._arriving("scoring_loans")
        return {
            "predictions": commit_per_batch(requests, self._predictions, self._score)
        }

    def _score(self, requests: DataFrame, batch_id: int) -> DataFrame:
        filtered_history = LatestRecords(
            *prefilter(self._latest, requests.select(LOAN_KEY))
        )
        scored = self._scorecard.score(scoring_features(requests, filtered_history))
        return scored.select("seq", "id", "probability", "prediction")


class OutcomeScoreMatch(DeliveryStream):
    """Joins each labelled outcome to its loan's previous-month scores, in either arrival order.

    Outcomes and scores share one append log, keyed by the outcome month. A pair is emitted in the
    micro-batch where the later of its two rows arrives. Skewed loan-month keys are salted into
    blocks to distribute the join across tasks.
    """

    _LEDGER_SCHEMA = """
        customer_id bigint, obligation_id bigint, outcome_seq bigint, period bigint, label int,
        score_seq bigint, p_pay double, month bigint"""
    _PAIR_SCHEMA = """
        outcome_seq bigint, score_seq bigint, customer_id bigint, obligation_id bigint,
        period bigint, label int, p_pay double"""

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        super().__init__(spark, inbox, output_dir)
        self._ledger = MonthlyAppendLog(
            spark, f"{output_dir}/arrived", self._LEDGER_SCHEMA
        )
        self._pairs = AppendTable(spark, f"{output_dir}/pairs", self._PAIR_SCHEMA)

    def result(self) -> DataFrame:
        return self._pairs.read().drop(COMMIT_COLUMN)

    def _writers(self) -> dict[str, DataStreamWriter]:
        outcomes = self._arriving("loan_outcomes").filter(is_labelled())
        outcomes = outcomes.select(
            *LOAN_KEY,
            month_number(col("period")).alias("month"),
            col("seq").alias("outcome_seq"),
            "period",
            "label",
        )
        scores = self._arriving("loan_scores").select(
            *LOAN_KEY,
            (month_number(col("score_cutoff")) + 1).alias("month"),
            col("seq").alias("score_seq"),
            "p_pay",
        )
        events = outcomes.unionByName(scores, allowMissingColumns=True)
        valid_events = events.filter(all_not_null(*LOAN_KEY, "month"))
        return {"pairs": commit_per_batch(valid_events, self._pairs, self._new_pairs)}

    def _new_pairs(self, delivery: DataFrame, batch_id: int) -> DataFrame:
        new_df = self._ledger.append(delivery, batch_id)
        prior_df = self._ledger.before(batch_id, new_df)
        all_df = prior_df.unionByName(new_df)
        block_counts = all_df.groupBy(LOAN_MONTH_KEY).agg(
            ceil(count("outcome_seq") / PAIRING_BLOCK_ROWS).alias("outcome_blocks"),
            ceil(count("score_seq") / PAIRING_BLOCK_ROWS).alias("score_blocks"),
        )
        skewed_keys = block_counts.filter(
            col("outcome_blocks") * col("score_blocks") > 1
        )
        skewed_keys = materialize(skewed_keys, "heavy-loan-months")
        return _join_outcomes_to_scores(new_df, all_df, skewed_keys).unionByName(
            _join_outcomes_to_scores(prior_df, new_df, skewed_keys)
        )


def _join_outcomes_to_scores(
    outcome_source: DataFrame, score_source: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    def salt_join_side(
        df: DataFrame, side: str, other_side: str, *columns: str
    ) -> DataFrame:
        """Hash each row to one block on its side and replicate it to every block on the other."""
        side_df = df.filter(all_not_null(f"{side}_seq"))
        n_blocks, n_other_blocks = (
            coalesce(f"{name}_blocks", lit(1)) for name in (side, other_side)
        )
        return lookup_join(side_df, skewed_keys, LOAN_MONTH_KEY).select(
            *LOAN_MONTH_KEY,
            f"{side}_seq",
            *columns,
            pmod(xxhash64(f"{side}_seq"), n_blocks).alias(f"{side}_block"),
            explode(sequence(lit(0), n_other_blocks - 1)).alias(f"{other_side}_block"),
        )

    outcomes = salt_join_side(outcome_source, "outcome", "score", "period", "label")
    scores = salt_join_side(score_source, "score", "outcome", "p_pay")
    tile_key = ["month", "outcome_block", "score_block"]
    return outcomes.join(scores, [*LOAN_KEY, *tile_key]).drop(*tile_key)
