"""Remove boilerplate lines shared by many documents, such as menus, notices and licence lines."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from duecast.llm.columns import let, alias_columns, pack_row, unpack_row, wide_hash
from duecast.llm.salting import salted_join, collect_salts, with_salt
from duecast.sources.scratch import materialize

DOC_KEY = ["doc_1", "doc_2"]
LINE_KEY = ["line_1", "line_2"]


def drop_common_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines whose normalized key occurs in at least ``min_docs`` documents.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; lines with keys shorter than ``min_chars`` are never dropped. Retained lines keep
    their original order and content. Adds ``n_lines`` (counted before dropping) and ``n_dropped``.

    Null or empty text counts as one empty line and is returned unchanged; a text that loses all its
    lines becomes empty. A document is a distinct (id, text) pair, with null treated as a regular
    id, so duplicate rows count once but are all returned. Texts are never truncated, and empty
    input produces empty output.

    Only hashes and positions are aggregated and joined. Texts are shuffled at most once, to join
    with their dropped positions, and not at all if Spark can broadcast that table.
    """
    text = col("row")[text_col]
    lines = split(coalesce(text, lit("")), "\n")
    keyed_docs = pack_row(docs, **wide_hash("doc", id_col, text_col))
    occurrences = (
        keyed_docs.select(
            *DOC_KEY, posexplode(transform(lines, _line_key)).alias("position", "key")
        )
        .filter(length("key") >= min_chars)
        .select(*DOC_KEY, "position", *alias_columns(**wide_hash("line", "key")))
    )
    common_positions = _find_common_line_positions(
        materialize(occurrences, "line-hashes"), min_docs
    )
    dropped_positions = col("dropped")
    cleaned_text = let(
        lines, lambda line_array: _rebuild_text(line_array, dropped_positions)
    )
    return unpack_row(
        keyed_docs.join(
            materialize(common_positions, "dropped-lines"), DOC_KEY, "left"
        ),
        **{text_col: when(dropped_positions.isNull(), text).otherwise(cleaned_text)},
        n_lines=size(lines).cast("bigint"),
        n_dropped=coalesce(array_size(dropped_positions), lit(0)).cast("bigint"),
    )


def _line_key(line: Column) -> Column:
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    lowercased = when(octet_length(line) == length(line), lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return btrim(lowercased, lit(string.whitespace))


def _find_common_line_positions(occurrences: DataFrame, min_docs: int) -> DataFrame:
    """Return the positions of common lines as ``dropped``, for each document that has any."""
    salted = with_salt(occurrences, *DOC_KEY)
    common_lines = (
        salted.drop("position")
        .distinct()
        .groupBy(LINE_KEY)
        .agg(count("*").alias("n_docs"), collect_salts())
        .filter(col("n_docs") >= min_docs)
    )
    return (
        salted_join(salted, common_lines, LINE_KEY, "left_semi")
        .groupBy(DOC_KEY)
        .agg(collect_set("position").alias("dropped"))
    )


def _rebuild_text(lines: Column, dropped_positions: Column) -> Column:
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    return array_join(
        transform(retained_positions, lambda position: get(lines, position)), "\n"
    )
