"""Column profiling and type inference for CSV files, using a full scan and no predefined schema."""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from duecast.functions import csv_fields
from duecast.functions.numbers import is_finite
from duecast.operators.joins import lookup_join
from duecast.sources.extracts import FILE_KEY, parse_file_headers, read_lines_from_files
from duecast.sources.files import glob_paths

log = logging.getLogger(__name__)

# Ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")
COUNT_COLUMNS = ["n_rows", "n_missing", "n_numbers"]


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the narrowest type that fits all values, and the null count, per file and column.

    Integer columns with nulls are widened to ``double``, matching tools without nullable integers.
    """
    return _profile_file_columns(lines, parse_file_headers(lines)).select(
        *FILE_KEY,
        (col("place") + 1).alias("column_no"),
        "column_name",
        _type_name(col("type_no")).alias("inferred_type"),
        "n_missing",
    )


def profile_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run ``profile_columns``, treating each file or subdirectory as a feed of the same name."""
    paths = {
        path.rpartition("/")[2]: path
        for path in glob_paths(spark, f"{input_dir}/[!._]*")
    }
    if not paths:
        raise FileNotFoundError(f"There is no extract in {input_dir}")
    escaped_paths = {
        feed: re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for feed, path in paths.items()
    }
    return profile_columns(read_lines_from_files(spark, escaped_paths))


def profile_columns(lines: DataFrame) -> DataFrame:
    """Compute file, null, numeric and text counts, types and finite min/max per feed and column.

    If a header has duplicate column names, only the first occurrence is profiled. Files without a
    readable header are skipped and logged by name.
    """
    headers = parse_file_headers(lines)
    is_readable = size("names") > 0
    for feed, file in headers.filter(~is_readable).select(FILE_KEY).toLocalIterator():
        log.warning("%s: %s has no readable header and is left out", feed, file)
    file_counts = (
        headers.filter(is_readable).groupBy("feed").agg(count("*").alias("feed_files"))
    )
    column_stats = (
        _profile_file_columns(lines, headers)
        .filter("is_first")
        .groupBy("feed", "column_name")
        .agg(
            count("*").alias("n_files"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            sort_array(collect_set("type_no")).alias("type_nos"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )
    return column_stats.join(file_counts, "feed").select(
        "feed",
        "column_name",
        "n_files",
        (col("feed_files") - col("n_files")).alias("n_files_lacking"),
        *COUNT_COLUMNS,
        (col("n_rows") - col("n_missing") - col("n_numbers")).alias("n_text"),
        _type_name(array_max("type_nos")).alias("inferred_type"),
        transform("type_nos", _type_name).alias("file_types"),
        "min_value",
        "max_value",
    )


def _profile_file_columns(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row of statistics per file and header field.

    Empty lines, malformed lines and lines with more fields than the header are ignored.
    """
    widths = headers.select(*FILE_KEY, "header_id", size("names").alias("width"))
    records = (
        lookup_join(lines, widths, FILE_KEY, "inner")
        .filter((col("line_id") != col("header_id")) & (col("line_text") != ""))
        .withColumn("fields", csv_fields.split_fields(col("line_text")))
    )
    padding = col("width") - size("fields")
    padded = when(padding >= 0, concat("fields", array_repeat(lit(""), padding)))
    text, number = col("text"), col("number")
    type_no = (
        when(csv_fields.parse_digits(text).isNotNull(), 0)
        .when(text.isNull() | number.isNotNull(), 1)
        .otherwise(2)
    )
    column_stats = (
        records.select(
            *FILE_KEY,
            posexplode(csv_fields.normalize_null_fields(padded)).alias("place", "text"),
        )
        .withColumn("number", csv_fields.parse_double(text))
        .groupBy(*FILE_KEY, "place")
        .agg(
            F.max(type_no).alias("type_no"),
            count("*").alias("n_rows"),
            count_if(text.isNull()).alias("n_missing"),
            count(number).alias("n_numbers"),
            F.min(when(is_finite(number), number)).alias("min_value"),
            F.max(when(is_finite(number), number)).alias("max_value"),
        )
    )
    columns = headers.select(
        *FILE_KEY, "names", posexplode("names").alias("place", "column_name")
    )
    is_first = array_position("names", col("column_name")) == col("place") + 1
    columns = columns.withColumn("is_first", is_first).drop("names")
    return columns.join(column_stats, [*FILE_KEY, "place"], "left").fillna(
        0, COUNT_COLUMNS
    )


def _type_name(type_no: Column) -> Column:
    """Map a type index to its name, defaulting to ``string`` for columns with no valid rows."""
    return lit(list(INFERRED_TYPES))[coalesce(type_no, lit(2))]
