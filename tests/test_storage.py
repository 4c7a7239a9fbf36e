"""Tests for exports, stored tables and the scratch directory."""

import datetime
import tempfile
from types import SimpleNamespace

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from duecast.sources.exports import export_predictions, export_sheet
from duecast.sources.scratch import materialize, new_scratch_path
from duecast.sources.stored import UpsertTable
from tests.support import values

# Synthetic edge-case values: delimiters, quotes, escapes, Unicode and null-like strings.
TEXT_STRATEGY = st.text(" ,\"\\\n\r\t#'añ🙂", max_size=8) | st.sampled_from(
    ["null", "NA", "NaN", "\\N"]
)
ROW_STRATEGY = st.tuples(
    st.none() | TEXT_STRATEGY,
    st.none() | st.floats(allow_nan=False),
    st.none() | TEXT_STRATEGY,
)


@hypothesis.settings(max_examples=12, deadline=None, derandomize=True, database=None)
@hypothesis.given(cells=st.lists(ROW_STRATEGY, min_size=40, max_size=80))
def test_export_sheet_round_trips_values(spark, tmp_path_factory, cells):
    rows = [(seq, *row) for seq, row in enumerate(cells)]
    df = spark.createDataFrame(rows, "seq long, a string, x double, b string").coalesce(
        1
    )
    exported_df = export_sheet(df, str(tmp_path_factory.mktemp("sheet")), "sheet")
    assert values(exported_df) == [
        (seq, a or None, x, b or None) for seq, a, x, b in rows
    ]
    output_dir = str(tmp_path_factory.mktemp("sheet"))
    assert values(export_sheet(df, output_dir, "sheet", keep_empty_text=True)) == rows


def test_export_sheet_round_trips_array_columns(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, ['a,"b"', None]), (2, [])], "seq long, items array<string>"
    )
    assert values(export_sheet(df, str(tmp_path), "lists")) == values(df)


def test_export_predictions_overwrites_only_same_run_date(spark, tmp_path):
    def export(day, *rows):
        predictions_df = spark.createDataFrame(
            rows, "id string, prediction int"
        ).coalesce(1)
        export_predictions(predictions_df, str(tmp_path), datetime.date(2024, 2, day))

    export(5, ("9#9#9", 0))
    export(6, ("4#5#6", 0))
    export(5, ("1#nan#3", 1), ("1#nan#3", 1))
    with pytest.raises(ValueError, match="no prediction"):
        export(6, ("7#8#9", None))
    assert {
        path.parent.name: path.read_text() for path in tmp_path.glob("*/part-*")
    } == {
        "respuesta_corrida_2024_2_5.txt": "ID var_rpta_alt\n1#nan#3 1\n1#nan#3 1\n",
        "respuesta_corrida_2024_2_6.txt": "ID var_rpta_alt\n4#5#6 0\n",
    }
    assert len(list(tmp_path.glob("*/part-*"))) == 2


def test_upsert_table_matches_reference_dict_across_compactions(spark, tmp_path):
    schema = "k int, v string"
    table = UpsertTable(spark, str(tmp_path), schema, ["k"], compact_after=3)
    changes = [
        ({1: "a", 2: "b", None: "n"}, []),
        ({2: None}, [1]),
        ({None: "m", 3: "c"}, [9]),
        ({1: "back"}, [None]),
        ({}, []),
    ]
    expected, expected_states = {}, []
    assert values(table.read()) == []
    for upserts, deletes in changes:
        table.apply(
            spark.createDataFrame(list(upserts.items()), schema),
            spark.createDataFrame([(key,) for key in deletes], "k int"),
        )
        expected = {k: v for k, v in (expected | upserts).items() if k not in deletes}
        expected_states.append(expected)
    assert (tmp_path / "snapshots/commit_no=2/_SUCCESS").exists()
    for version, state in enumerate(expected_states):
        rows = values(table.read(version))
        assert (len(rows), dict(rows)) == (len(state), state)


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id long, v long", ["id"])
    table.replace(spark.range(4).withColumn("v", col("id")))
    initial_rows = values(table.read())
    with pytest.raises(PySparkException):
        table.apply(spark.range(4).withColumn("v", 6 % (col("id") - 3)))
    uncommitted_writer = spark.sql(
        "SELECT 0L AS id, 99L AS v, false AS is_deleted"
    ).write.mode("append")
    uncommitted_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    uncommitted_writer.parquet(str(tmp_path / "changes/commit_no=1"))
    assert values(table.read()) == initial_rows

    table.apply(spark.sql("SELECT 3L AS id, 7L AS v"))
    assert values(table.read()) == [*initial_rows[:3], (3, 7)]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "example")
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        root.removeprefix("file:") in path for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[2]"])
def test_scratch_path_falls_back_to_temp_dir_only_in_local_mode(master):
    checkpoint_dirs = [None]
    stub_context = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    unconfigured_session = SimpleNamespace(conf={}, sparkContext=stub_context)
    if master == "local[2]":
        scratch_path = new_scratch_path(unconfigured_session, "x")
        assert scratch_path.startswith(f"file:{tempfile.gettempdir()}")
        assert checkpoint_dirs == [None]
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_path(unconfigured_session, "x")
