"""Read CSV extracts as numbered lines and parse them into typed rows.

A lines DataFrame has ``line_id`` (arrival order within the feed), ``feed``, ``file``, ``line_no``
(1 is the header) and ``line_text``. Records never span lines, so each line can be parsed
independently once it is joined to its file's header.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    floor,
    format_string,
    get,
    inline,
    is_valid_utf8,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_replace,
    rtrim,
    size,
    struct,
    transform,
    when,
)

from duecast.concurrency import map_concurrently
from duecast.functions import csv_fields
from duecast.functions.numbers import sum_or_zero
from duecast.operators.joins import lookup_join, union_all
from duecast.operators.ordering import running_totals
from duecast.operators.records import first_per_key
from duecast.sources.files import batched_listing, glob_paths
from duecast.sources.schemas import FEED_TABLES, column_types
from duecast.sources.scratch import materialize

FILE_KEY = ["feed", "file"]
STATUSES = ("accepted", "blank", "missing_column", "malformed", "bad_number")
LINES_PER_PAGE = 4096


def read_lines_from_table(extract_lines: DataFrame) -> DataFrame:
    """Read extract lines from a landing table, using ``file_id`` as the file name."""
    return extract_lines.withColumn("file", col("file_id").cast("string")).drop(
        "file_id"
    )


def read_lines_from_folder(
    spark: SparkSession,
    input_dir: str,
    patterns: Mapping[str, str] | None = None,
    all_feeds: bool = True,
) -> DataFrame:
    """Read the lines of the five feeds, numbered from 1 per feed in file path order.

    By default, a feed matches every file or directory in ``input_dir`` prefixed with its name;
    ``patterns`` overrides the glob per feed. Raises ``FileNotFoundError`` if no feed is found, or
    if any feed is missing and ``all_feeds`` is true.
    """
    globs = {
        feed: f"{input_dir}/{(patterns or {}).get(feed, feed + '*')}"
        for feed in FEED_TABLES
    }
    unmatched = [glob for glob in globs.values() if not glob_paths(spark, glob)]
    if unmatched and (all_feeds or len(unmatched) == len(globs)):
        raise FileNotFoundError(f"No extract matches {', '.join(unmatched)}")
    return read_lines_from_files(
        spark, {feed: glob for feed, glob in globs.items() if glob not in unmatched}
    )


def read_lines_from_files(spark: SparkSession, globs: Mapping[str, str]) -> DataFrame:
    """Read the files matching each feed's glob, numbering lines from 1 per feed in path order.

    Large files are read in parallel blocks, so a line's number is its position within its block
    plus the line count of all preceding blocks.
    """
    with batched_listing(spark):
        scans = {
            feed: spark.read.text(glob, lineSep="\n", recursiveFileLookup=True)
            for feed, glob in globs.items()
        }
    line = col("value")
    raw_lines = union_all(
        scan.select(
            lit(feed).alias("feed"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            when(line.endswith("\r") & is_valid_utf8(line), rtrim(line, lit("\r")))
            .otherwise(line)
            .alias("line_text"),
        )
        for feed, scan in scans.items()
    )
    raw_lines = materialize(
        raw_lines.withColumn("serial", monotonically_increasing_id()), "lines"
    )

    blocks = raw_lines.groupBy(*FILE_KEY, "block").agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("lines")
    )
    block_offset = col("running_lines") - col("lines")
    offsets = running_totals(blocks, ["feed"], ["file", "block"], ["lines"]).select(
        *FILE_KEY,
        "block",
        (block_offset + 1 - col("first_serial")).alias("shift"),
        F.min(block_offset).over(Window.partitionBy(FILE_KEY)).alias("before_file"),
    )
    line_id = col("serial") + col("shift")
    return lookup_join(
        raw_lines, materialize(offsets, "blocks"), [*FILE_KEY, "block"], "inner"
    ).select(
        line_id.alias("line_id"),
        *FILE_KEY,
        (line_id - col("before_file")).alias("line_no"),
        "line_text",
    )


def with_manifest_ids(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Replace ``line_id`` with the ID in the sender's manifest, joining on ``file`` and ``line_no``.

    File paths can be longer than the lines, so they are encoded as integers for the shuffle. The
    manifest is materialized with ``feed``, so filtering the result by feed joins only its rows.
    """
    files = (
        lines.select(FILE_KEY)
        .distinct()
        .withColumn("file_no", monotonically_increasing_id())
    )
    files = materialize(files, "file-numbers")
    join_keys = ["file_no", "line_no", "feed"]
    ids = lookup_join(
        manifest.select("file", "line_no", "line_id"), files, ["file"], "inner"
    )
    ids = materialize(ids.select(*join_keys, "line_id"), "manifest")
    encoded_lines = lookup_join(lines.drop("line_id"), files, FILE_KEY, "inner").drop(
        "file"
    )
    # Force a sort-merge join: sequential IDs compress so well that Spark could broadcast millions.
    with_ids = encoded_lines.join(ids.hint("merge"), join_keys, "left")
    with_paths = lookup_join(with_ids, files.drop("feed"), ["file_no"], "inner")
    missing_id_error = raise_error(
        format_string("The manifest lacks %s, line %d", "file", "line_no")
    )
    return with_paths.withColumn("line_id", coalesce("line_id", missing_id_error)).drop(
        "file_no"
    )


@dataclass(frozen=True)
class ParsedFeed:
    """All lines of one feed, with their parse ``status`` and any successfully parsed values."""

    feed: str
    lines: DataFrame

    def accepted(self) -> DataFrame:
        """Return the accepted rows with ``line_id`` and the feed's schema columns."""
        accepted = self.lines.filter(col("status") == "accepted")
        return accepted.select("line_id", *feed_columns(self.feed))

    def renumbered(self, after: int = 0) -> DataFrame:
        """Return the accepted rows with consecutive IDs starting at ``after + 1``.

        Input IDs must be contiguous from 1. Each ID is reduced by the number of skipped lines
        before it, using a lookup table with one row per page of lines to avoid sorting the rows.
        """
        line_id = col("line_id")
        page = floor(line_id / LINES_PER_PAGE).alias("page")
        skipped_id = when(col("status") != "accepted", line_id)
        pages = self.lines.groupBy("feed", page).agg(
            collect_list(skipped_id).alias("skipped"), F.count(skipped_id).alias("n")
        )
        pages = materialize(
            running_totals(pages, ["feed"], ["page"], ["n"]), "skipped-lines"
        )
        n_skipped_after = size(F.filter("skipped", lambda other_id: other_id > line_id))
        row_number = line_id - (col("running_n") - n_skipped_after)
        rows = self.accepted().select("*", page).join(pages, "page")
        return rows.select(
            (row_number + after).alias("line_id"), *feed_columns(self.feed)
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with the reason and any missing or invalid columns."""
        rejected = self.lines.filter(~col("status").isin("header", "accepted"))
        return rejected.select(
            *FILE_KEY,
            "line_id",
            "line_no",
            "line_text",
            col("status").alias("reason"),
            "at_fault",
        )

    def files(self) -> DataFrame:
        """Return each file's line counts by status and its missing columns."""
        status = col("status")
        missing_columns = when(status.isin("header", "missing_column"), col("at_fault"))
        # max() on a string column forces a sort-based aggregate, so pre-aggregate the lines.
        counts = self.lines.groupBy(
            *FILE_KEY, "status", missing_columns.alias("lacking")
        ).count()
        status_counts = {
            name: when(status == name, col("count")).otherwise(0) for name in STATUSES
        }
        return counts.groupBy(FILE_KEY).agg(
            *(
                sum_or_zero(count).alias(f"n_{name}")
                for name, count in status_counts.items()
            ),
            F.max("lacking").alias("missing_columns"),
        )


def feed_columns(feed: str) -> dict[str, str]:
    """Return a feed's required columns, mapped to their SQL types."""
    return {
        name: dtype
        for name, dtype in column_types(FEED_TABLES[feed]).items()
        if name != "seq"
    }


def parse_feeds(
    lines: DataFrame,
    feeds: tuple[str, ...] = tuple(FEED_TABLES),
    header_names: Mapping[str, str] | None = None,
) -> list[ParsedFeed]:
    """Parse and materialize each feed, matching its schema columns by header name.

    ``header_names`` maps column names to CSV header names where the two differ.
    """
    headers = parse_file_headers(lines.filter(col("feed").isin(*feeds)))

    def parse_feed(feed: str) -> ParsedFeed:
        feed_filter = col("feed") == feed
        parsed = _parse(
            lines.filter(feed_filter),
            headers.filter(feed_filter),
            feed_columns(feed),
            header_names or {},
        )
        return ParsedFeed(feed, materialize(parsed, feed))

    return map_concurrently(lines.sparkSession, parse_feed, feeds)


def parse_accepted_rows(lines: DataFrame, feed: str) -> DataFrame:
    """Return the same rows as ``ParsedFeed.accepted`` without materializing the parsed feed."""
    lines = lines.filter(col("feed") == feed)
    columns = feed_columns(feed)
    parsed = _parse(lines, parse_file_headers(lines), columns, {})
    # Avoid a filter: predicate pushdown would re-evaluate the parsing expressions at every reference.
    row = when(col("status") == "accepted", array(struct("line_id", *columns)))
    return parsed.select(inline(row))


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_id`` and column ``names`` (empty if the header is unparseable).

    The result is materialized so that Spark knows its size when planning the join. As long as it
    is small enough to broadcast, the lines are not shuffled.
    """
    first_lines = first_per_key(
        lines.filter(col("line_no") == 1), FILE_KEY, ["line_id"]
    )
    text = regexp_replace("line_text", "\\A\ufeff", "")
    names = when(text != "", csv_fields.split_fields(text))
    headers = first_lines.select(
        *FILE_KEY,
        col("line_id").alias("header_id"),
        coalesce(names, array()).alias("names"),
    )
    return materialize(headers, "headers")


def _parse(
    lines: DataFrame,
    headers: DataFrame,
    columns: Mapping[str, str],
    header_names: Mapping[str, str],
) -> DataFrame:
    sorted_columns = sorted(columns, key=columns.get)
    source_names = {name: header_names.get(name, name) for name in sorted_columns}
    fields = {
        name: get("fields", col("places")[i]) for i, name in enumerate(sorted_columns)
    }
    values = {
        name: csv_fields.parse_value(fields[name], dtype)
        for name, dtype in columns.items()
    }
    invalid_columns = [
        when(
            isnull(name) & csv_fields.null_if_missing(fields[name]).isNotNull(),
            source_name,
        )
        for name, source_name in source_names.items()
        if columns[name] != "string"
    ]
    rows = _bind_fields(lines, headers, lit(list(source_names.values()))).withColumns(
        values
    )
    return _with_status(
        rows.withColumn("unreadable", array_compact(array(invalid_columns)))
    ).select(
        *FILE_KEY,
        "line_id",
        "line_no",
        "status",
        "at_fault",
        when(col("status") != "accepted", make_valid_utf8("line_text")).alias(
            "line_text"
        ),
        *columns,
    )


def _bind_fields(lines: DataFrame, headers: DataFrame, required: Column) -> DataFrame:
    """Add the split ``fields``, the required columns' indexes (``places``) and ``missing`` names."""
    indexes = transform(
        required, lambda name: array_position("names", name).cast("int") - 1
    )
    layouts = headers.select(
        "file",
        "header_id",
        size("names").alias("width"),
        array_except(required, "names").alias("missing"),
        indexes.alias("places"),
    )
    return (
        lookup_join(lines, layouts, ["file"])
        .withColumn("missing", coalesce("missing", required))
        .withColumn("fields", csv_fields.split_fields(col("line_text")))
    )


def _with_status(rows: DataFrame) -> DataFrame:
    """Add the first matching ``status`` and the missing or invalid columns (``at_fault``)."""
    status = (
        when(col("line_id") == col("header_id"), "header")
        .when(col("line_text") == "", "blank")
        .when(size("missing") > 0, "missing_column")
        .when(~is_valid_utf8("line_text"), "malformed")
        .when(col("fields").isNull() | (size("fields") > col("width")), "malformed")
        .when(size("unreadable") > 0, "bad_number")
        .otherwise("accepted")
    )
    error_columns = when(
        col("status").isin("header", "missing_column"), col("missing")
    ).when(col("status") == "bad_number", col("unreadable"))
    error_text = nullif(array_join(error_columns, ", "), lit(""))
    return rows.withColumn("status", status).withColumn("at_fault", error_text)
