"""Monthly scoring pipeline: clean, join, derive features, train, evaluate, score and export."""

import datetime
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duecast.concurrency import map_concurrently
from duecast.jobs.extract_load import log_load
from duecast.model.training import CrossValidation
from duecast.operators.joins import union_all
from duecast.plans.coverage import compute_row_counts
from duecast.plans.features import (
    LatestRecords,
    build_labelled_features,
    scoring_features,
)
from duecast.plans.modelling import ValidatedModel, train_and_validate
from duecast.sources.exports import export_predictions, export_table
from duecast.sources.extracts import (
    ParsedFeed,
    read_lines_from_folder,
    parse_feeds,
    with_manifest_ids,
)
from duecast.sources.portfolio import Portfolio
from duecast.sources.schemas import FEED_TABLES
from duecast.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringRun:
    """A run's trained model and exported predictions (``seq``, ``id`` and ``prediction``)."""

    model: ValidatedModel
    predictions: DataFrame


def run_scoring(
    portfolio: Portfolio,
    output_dir: str,
    run_date: datetime.date,
    validation: CrossValidation = CrossValidation(),
) -> ScoringRun:
    """Predict which loans in the scoring table will take up a payment option, and export the result.

    Scoring uses the evaluated model without refitting it on the holdout set.
    Predictions are materialized before an existing file for the same date is overwritten.
    """
    portfolio.check_schemas()
    latest_records = LatestRecords.of(portfolio).materialized()
    for counts in sorted(compute_row_counts(portfolio, latest_records).collect()):
        log.info(
            "%s: read %d rows, kept %d",
            counts.table_name,
            counts.rows_read,
            counts.rows_kept,
        )

    model = train_and_validate(
        build_labelled_features(portfolio, latest_records), validation
    )
    scored = model.scorecard.score(scoring_features(portfolio.scoring, latest_records))
    predictions = materialize(scored.select("seq", "id", "prediction"), "predictions")
    export_predictions(predictions, output_dir, run_date)
    log.info("Wrote the predictions of %s to %s", run_date, output_dir)
    return ScoringRun(model, predictions)


def run_scoring_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: datetime.date,
    patterns: Mapping[str, str] | None = None,
    header_names: Mapping[str, str] | None = None,
    validation: CrossValidation = CrossValidation(),
    manifest: DataFrame | None = None,
) -> ScoringRun:
    """Parse the five CSV extracts and pass them to ``run_scoring``.

    A row's ``seq`` is its position among its feed's accepted lines in path order or, if a
    ``manifest`` is given, the ``line_id`` for its ``file`` and ``line_no``. In both cases, rejected
    lines do not affect predictions. They are written to ``quarantine_<run date>`` and per-file line
    counts to ``files_<run date>``, alongside the predictions file.
    """
    lines = read_lines_from_folder(spark, input_dir, patterns)
    if manifest is not None:
        lines = with_manifest_ids(lines, manifest)
    parsed = parse_feeds(lines, header_names=header_names)
    rejected = union_all(feed.rejected() for feed in parsed)
    export_table(rejected, output_dir, f"quarantine_{run_date}")
    files = union_all(feed.files() for feed in parsed)
    log_load(export_table(files, output_dir, f"files_{run_date}"))
    get_rows = ParsedFeed.renumbered if manifest is None else ParsedFeed.accepted
    tables = {
        FEED_TABLES[feed.feed]: df.withColumnRenamed("line_id", "seq")
        for feed, df in zip(parsed, map_concurrently(spark, get_rows, parsed))
    }
    return run_scoring(Portfolio(spark, tables.get), output_dir, run_date, validation)
