"""Tests for line deduplication against reference SQL and hand-written cases."""

import re

from duecast.llm import queries
from duecast.llm.line_dedup import drop_common_lines
from tests.llm.support import assert_matches_corpus_sql, documents, with_extra_columns
from tests.support import executed_plan, values


def test_query_matches_reference_sql_without_python_udfs_or_broadcasts(
    spark, folders, as_if_large
):
    result_df = queries.deduplicated_lines(spark, folders["sf0.01"])
    assert_matches_corpus_sql(
        result_df, queries.DEDUPLICATED_LINES_SQL, folders["sf0.01"]
    )
    assert not re.search("Python|Arrow|Broadcast", executed_plan(result_df))


def test_dedup_keys_ignore_only_ascii_case_and_surrounding_whitespace(spark):
    cases = {
        "Menu\none\n\nÉté": ("one\n\nÉté", 4, 1),
        "two\n \t\x0bMENU\x0c\r\n\nété\n": ("two\n\nété\n", 5, 1),
        "menu\nmenu": ("", 2, 2),
        "menu\xa0\n\nété\nOlé": ("menu\xa0\n\nété", 4, 1),
        "same\nsame\nsame\nOLé": ("same\nsame\nsame", 4, 1),
        "olé ": ("", 1, 1),
        "": ("", 1, 0),
        None: (None, 1, 0),
    }
    deduped_df = drop_common_lines(documents(spark, cases), min_docs=3)
    assert [
        row[1:] for row in values(deduped_df, "doc_id", "text", "n_lines", "n_dropped")
    ] == list(cases.values())


def test_duplicate_rows_count_once_and_extra_columns_pass_through(spark):
    rows = [{"doc_id": 1, "text": "a\nb"}] * 3 + [
        {"doc_id": 1, "text": "c\na"},
        {"doc_id": None, "text": "d\ne\na"},
    ]
    docs = with_extra_columns(
        documents(spark, rows), "row", "dropped", "doc_1", "n_lines"
    )
    deduped_df = drop_common_lines(docs, min_docs=3)
    assert deduped_df.columns == [*docs.columns, "n_dropped"]
    expected = [*[(1, "b", 2)] * 3, (1, "c", 2), (None, "d\ne", 3)]
    assert values(deduped_df, "doc_id", "text", "n_lines", "row", "dropped") == [
        (*row, "my row", "my dropped") for row in expected
    ]


def test_handles_long_text_and_empty_input(spark):
    unique_lines = [f"line {n}" for n in range(50_000)]
    deduped_df = drop_common_lines(
        documents(spark, ["\nad\n".join(unique_lines), "ad"]), min_docs=2
    )
    assert values(deduped_df, "n_dropped", "text") == [
        (1, ""),
        (49_999, "\n".join(unique_lines)),
    ]
    assert drop_common_lines(documents(spark, [])).count() == 0
