"""Run duecast's jobs and queries from the command line."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from duecast import streaming
from duecast.jobs import saved_model, table_updates
from duecast.jobs.exploration_run import run_exploration
from duecast.jobs.extract_load import ExtractWarehouse
from duecast.jobs.model_refresh import refresh_model
from duecast.jobs.scoring_run import run_scoring, run_scoring_from_files
from duecast.queries import get_query_catalog
from duecast.reports import EXPORTERS, run_reports
from duecast.session import session_builder
from duecast.sources.column_profiles import profile_folder
from duecast.sources.portfolio import Portfolio, read_table
from duecast.sources.schemas import FEED_TABLES, conform_to_schema
from duecast.sources.spanish_headers import SPANISH_HEADERS

STREAMS = {
    "ingest": streaming.PaymentIngest,
    "cadence": streaming.CadenceTracker,
    "collections": streaming.MonthlyCollections,
    "profiles": streaming.ProfileUpsert,
    "score-match": streaming.OutcomeScoreMatch,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duecast").setLevel(logging.INFO)
    args.run(session_builder().getOrCreate(), args)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate, predict and write the dated predictions file."""
    run_scoring(_load_portfolio(spark, args), args.output, args.run_date)


def _run_score_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the score command directly on the five CSV extracts."""
    run_scoring_from_files(
        spark,
        args.extracts,
        args.output,
        args.run_date,
        dict(args.pattern),
        args.header_names,
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new CSV extracts into a warehouse of typed tables."""
    warehouse = ExtractWarehouse(spark, args.output)
    warehouse.load_folder(args.extracts, dict(args.pattern), args.header_names)


def _run_explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all the exploration reports."""
    run_exploration(_load_portfolio(spark, args), args.output)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model on all labelled rows and save it."""
    saved_model.train_and_save(_load_portfolio(spark, args), args.output, args.c)


def _run_apply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dated predictions file using a saved model."""
    portfolio = _load_portfolio(spark, args)
    saved_model.export_with_saved_model(
        portfolio, args.model, args.output, args.run_date
    )


def _run_refresh_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain, compare with a saved model on the latest month, and publish the better one."""
    stored_weights = read_table(spark, args.model, "scorecard")
    refresh_model(_load_portfolio(spark, args), stored_weights, args.output).show()


def _run_profile_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the columns of a directory of CSV files that have no schema."""
    EXPORTERS[args.format](
        profile_folder(spark, args.extracts), args.output, "column_profile"
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run named queries and write each result under its name."""
    run_reports(
        spark, args.warehouse or args.tables, args.names, args.output, args.format
    )


def _run_merge_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of scores into the stored table of latest scores."""
    table = table_updates.open_latest_scores(spark, args.output)
    new_scores = conform_to_schema(spark.read.parquet(args.delivery), "loan_scores")
    _show_action_counts(table_updates.merge_scores(table, new_scores))


def _run_refresh_payments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a batch of payments to the stored table of monthly payments."""
    table = table_updates.open_monthly_payments(spark, args.output)
    new_payments = conform_to_schema(spark.read.parquet(args.delivery), "loan_payments")
    history = (
        spark.read.parquet(*args.history) if args.history else new_payments.limit(0)
    )
    _show_action_counts(
        table_updates.refresh_payments(
            table, conform_to_schema(history, "loan_payments"), new_payments
        )
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the files in an inbox directory with one of the streaming jobs."""
    _run_streaming_job(
        spark, STREAMS[args.job](spark, args.inbox, args.output), args.interval
    )


def _run_stream_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the requests in an inbox directory with a saved model."""
    model = saved_model.load_model(spark, args.model)
    job = streaming.RequestScoring(
        spark, args.inbox, args.output, _load_portfolio(spark, args), model
    )
    _run_streaming_job(spark, job, args.interval)


def _load_portfolio(spark: SparkSession, args: argparse.Namespace) -> Portfolio:
    if args.warehouse:
        return ExtractWarehouse(spark, args.warehouse).portfolio()
    return Portfolio.from_folder(spark, args.tables)


def _show_action_counts(loans: DataFrame) -> None:
    loans.groupBy("action").count().orderBy("action").show()


def _run_streaming_job(
    spark: SparkSession, job: streaming.DeliveryStream, interval: str | None
) -> None:
    if interval:
        job.start(interval)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _parse_feed_pattern(text: str) -> tuple[str, str]:
    feed, _, glob = text.partition("=")
    if feed not in FEED_TABLES or not glob:
        raise argparse.ArgumentTypeError(
            f"expected FEED=GLOB for one of {', '.join(FEED_TABLES)}"
        )
    return feed, glob


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--output", required=True, help="the folder to write to")
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("score", _score, _add_portfolio_options, _add_run_date_option)
    add_command(
        "score-files", _run_score_files, _add_extract_options, _add_run_date_option
    )
    add_command("load", _run_load, _add_extract_options)
    add_command("explore", _run_explore, _add_portfolio_options)
    train_parser = add_command("train", _run_train, _add_portfolio_options)
    train_parser.add_argument(
        "--c", type=float, default=1.0, help="inverse penalty strength (default: 1)"
    )
    add_command(
        "apply",
        _run_apply,
        _add_portfolio_options,
        _add_model_option,
        _add_run_date_option,
    )
    add_command(
        "refresh-model", _run_refresh_model, _add_portfolio_options, _add_model_option
    )
    add_command(
        "query",
        _run_query,
        _add_query_options,
        _add_portfolio_options,
        _add_format_option,
    )
    profile_parser = add_command(
        "profile-files", _run_profile_files, _add_format_option
    )
    profile_parser.add_argument(
        "--extracts", required=True, help="holds a file or folder per feed"
    )
    add_command("merge-scores", _run_merge_scores, _add_delivery_option)
    refresh_parser = add_command(
        "refresh-payments", _run_refresh_payments, _add_delivery_option
    )
    refresh_parser.add_argument(
        "--history", nargs="*", required=True, help="all earlier deliveries"
    )
    add_command("stream", _run_stream, _add_inbox_options).add_argument(
        "job", choices=STREAMS
    )
    add_command(
        "stream-requests",
        _run_stream_requests,
        _add_inbox_options,
        _add_portfolio_options,
        _add_model_option,
    )
    return parser


def _add_portfolio_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="a folder of <table>.parquet")
    source_group.add_argument(
        "--warehouse", help="a folder written by the load command"
    )


def _add_extract_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--extracts", required=True, help="the folder of CSV extracts")
    parser.add_argument(
        "--pattern",
        type=_parse_feed_pattern,
        action="append",
        default=[],
        metavar="FEED=GLOB",
        help="a feed's files, if their names do not start with the feed's",
    )
    parser.add_argument(
        "--spanish-headers",
        dest="header_names",
        action="store_const",
        const=SPANISH_HEADERS,
        help="the files use the source systems' Spanish column names",
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "names",
        nargs="+",
        choices=get_query_catalog(),
        metavar="NAME",
        help="see below",
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in get_query_catalog().items()
    )


def _add_format_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--format", choices=EXPORTERS, default="parquet")


def _add_run_date_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-date",
        type=datetime.date.fromisoformat,
        default=datetime.date.today(),
        help="YYYY-MM-DD, which names the answer file (default: today)",
    )


def _add_model_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model", required=True, help="a folder that holds a scorecard"
    )


def _add_delivery_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--delivery", required=True, help="the new rows, as Parquet")


def _add_inbox_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--inbox", required=True, help="Parquet files arrive in <inbox>/<table>/"
    )
    parser.add_argument(
        "--interval", help="keep running, and look this often, e.g. '5 minutes'"
    )
