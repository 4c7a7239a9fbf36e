"""Load CSV extracts into typed tables, tracking the status of every input line."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    explode,
    lit,
    split,
    xxhash64,
)

from duecast.concurrency import map_concurrently
from duecast.operators.joins import lookup_join, union_all
from duecast.operators.ordering import running_totals
from duecast.sources.extracts import (
    FILE_KEY,
    STATUSES,
    ParsedFeed,
    read_lines_from_folder,
    parse_feeds,
    with_manifest_ids,
)
from duecast.sources.portfolio import Portfolio
from duecast.sources.scratch import materialize
from duecast.sources.stored import COMMIT_COLUMN
from duecast.sources.warehouse import WarehouseTables

log = logging.getLogger(__name__)


class ExtractWarehouse:
    """A directory with one typed table per feed, a quarantine table and a registry of loaded files.

    Loads are incremental: files already registered with the same name and content are skipped.
    A changed file with an existing name is treated as new and loaded in full. The registry is
    written last and readers only see registered loads, so an interrupted load is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._stored = WarehouseTables(spark, path)

    def load(
        self, lines: DataFrame, header_names: Mapping[str, str] | None = None
    ) -> None:
        """Load the new files in ``lines``, preserving each row's ``line_id``."""
        self._load_with_ids(lines, self._new_files(lines), header_names)

    def load_folder(
        self,
        input_dir: str,
        patterns: Mapping[str, str] | None = None,
        header_names: Mapping[str, str] | None = None,
        manifest: DataFrame | None = None,
    ) -> None:
        """Load the new files in a directory.

        Accepted lines are numbered in path order, continuing from the highest loaded id, unless a
        ``manifest`` maps each ``file`` and ``line_no`` to a ``line_id``. Previously loaded files
        are reread to compare their content, so put each large batch in its own directory.
        """
        lines = read_lines_from_folder(
            self._spark, input_dir, patterns, all_feeds=False
        )
        files = self._new_files(lines)
        if manifest is not None:
            lines = with_manifest_ids(lines, manifest)
            if self._stored.register.commits():
                # Previously loaded files are not parsed, so only this scan detects any of their
                # lines that are missing from the manifest.
                lookup_join(lines, files, FILE_KEY, "left_anti").agg(
                    F.max("line_id")
                ).collect()
            self._load_with_ids(lines, files, header_names)
            return
        end_offsets = running_totals(files, ["feed"], ["file"], ["n_lines"])
        line_id = col("running_n_lines") - col("n_lines") + col("line_no")
        new_lines = lookup_join(
            lines, materialize(end_offsets, "new-files"), FILE_KEY, "inner"
        )
        new_lines = new_lines.withColumn("line_id", line_id).select(lines.columns)
        last_id = self.files().agg(F.max("last_line_id")).first()[0] or 0
        parsed = parse_feeds(new_lines, header_names=header_names)
        self._commit(parsed, files, lambda feed: feed.renumbered(after=last_id))

    def files(self) -> DataFrame:
        """Return every loaded file with its line counts by status."""
        return self._stored.register.read().drop(COMMIT_COLUMN)

    def quarantine(self) -> DataFrame:
        """Return every rejected line with its file, line number, text and rejection reason."""
        return self._stored.quarantine.read(self._stored.register.commits()).drop(
            COMMIT_COLUMN
        )

    def portfolio(self) -> Portfolio:
        """Return a snapshot of the typed tables, with ``line_id`` as their arrival order."""
        commits = self._stored.register.commits()
        return Portfolio(self._spark, lambda table: self._stored.read(table, commits))

    def _new_files(self, lines: DataFrame) -> DataFrame:
        files = lines.groupBy(FILE_KEY).agg(
            count("*").alias("n_lines"),
            bit_xor(xxhash64("line_no", "line_text")).alias("fingerprint"),
        )
        return materialize(
            files.join(self.files(), [*FILE_KEY, "fingerprint"], "left_anti"), "files"
        )

    def _load_with_ids(
        self, lines: DataFrame, files: DataFrame, header_names: Mapping[str, str] | None
    ) -> None:
        new_lines = lookup_join(lines, files, FILE_KEY, "left_semi")
        self._commit(
            parse_feeds(new_lines, header_names=header_names),
            files,
            ParsedFeed.accepted,
        )

    def _commit(
        self,
        parsed: list[ParsedFeed],
        files: DataFrame,
        get_rows: Callable[[ParsedFeed], DataFrame],
    ) -> None:
        tables = self._stored
        commit_id = len(tables.register.commits())

        def write_feed(feed: ParsedFeed) -> DataFrame:
            tables.typed[feed.feed].write(get_rows(feed), commit_id)
            df = tables.typed[feed.feed].read([commit_id])
            return df.agg(
                lit(feed.feed).alias("feed"), F.max("line_id").alias("last_line_id")
            )

        last_ids = union_all(map_concurrently(self._spark, write_feed, parsed))
        tables.quarantine.write(
            union_all(feed.rejected() for feed in parsed), commit_id
        )
        entries = union_all(feed.files() for feed in parsed).join(
            files.drop("n_lines"), FILE_KEY
        )
        tables.register.write(entries.join(broadcast(last_ids), "feed"), commit_id)
        log_load(tables.register.read([commit_id]))


def log_load(files: DataFrame) -> None:
    """Log accepted and rejected line counts per feed, and warn about missing columns."""
    n_rejected = sum(col(f"n_{status}") for status in STATUSES if status != "accepted")
    feed_counts = files.groupBy("feed").agg(
        count("*"), F.sum("n_accepted"), F.sum(n_rejected)
    )
    for counts in sorted(feed_counts.collect()):
        log.info("%s: %d files, %d rows loaded, %d lines set aside", *counts)
    missing_cols = files.select(
        *FILE_KEY, explode(split("missing_columns", ", ")).alias("column")
    )
    for row in sorted(
        missing_cols.groupBy("feed", "column").agg(count("*"), F.min("file")).collect()
    ):
        log.warning("%s: column %s is missing from %d file(s), such as %s", *row)
