"""Tests for reading and loading CSV extracts. All malformed lines are synthetic."""

import gzip
import re

import pytest

from duecast.jobs.extract_load import ExtractWarehouse
from duecast.sources import extracts
from duecast.sources.column_profiles import profile_folder
from duecast.sources.extracts import feed_columns, read_lines_from_folder
from duecast.sources.files import LISTING_TASKS_SETTING
from duecast.sources.schemas import FEED_TABLES
from duecast.sources.spanish_headers import SPANISH_HEADERS
from duecast.sources.stored import AppendTable
from tests.support import executed_plan, values

parametrize_datasets = pytest.mark.parametrize("data", ["sf0.01", "messy", "empty"])


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


def test_line_numbers_are_preserved_across_file_splits(spark, inbox, settings):
    file_lines = ["header", *(f"line {n}" if n % 7 else "" for n in range(3000))]
    (inbox / "scores.csv").write_bytes("\r\n".join(file_lines).encode())
    (inbox / "scores_2.csv.gz").write_bytes(
        gzip.compress(b"second header\nlast line\n")
    )
    settings({"spark.sql.files.maxPartitionBytes": 4096})
    lines = read_lines_from_folder(spark, str(inbox), all_feeds=False)
    expected = [*enumerate(file_lines, start=1), (1, "second header"), (2, "last line")]
    assert values(lines, "line_id", "line_no", "line_text") == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


def test_missing_extract_error_includes_file_pattern(spark, inbox):
    (inbox / "scores.csv").write_text("header\n")
    with pytest.raises(FileNotFoundError, match=r"inbox/payments\*"):
        read_lines_from_folder(spark, str(inbox))


def test_long_quoted_field_is_not_truncated(spark, inbox, tmp_path):
    note = 'said "later", ' * 20_000
    line = '1,2,20230131,5,5,100,"' + note.replace('"', '""') + '"'
    (inbox / "payments.csv").write_text(
        ",".join(feed_columns("payments")) + f"\n{line}\n"
    )
    warehouse = ExtractWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.load_folder(str(inbox))
    assert values(warehouse.portfolio().payments, "bank_adjustment", "product") == [
        (note, None)
    ]


def test_incremental_load_is_idempotent_after_failure(
    spark, inbox, tmp_path, monkeypatch, caplog
):
    header = "customer_id,original_id,obligation_id,period\n"
    (inbox / "scoring_b.csv").write_text(header + "1,1,1,202401\n")
    warehouse = ExtractWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.load_folder(str(inbox))
    (inbox / "scoring_a.csv").write_text(header + "2,2,2,202401\n3,x,3,y\n")
    (inbox / "scoring_c.csv").write_text(
        "customer_id,obligation_id,period\n4,4,202401\n"
    )

    original_write = AppendTable.write

    def fail_on_registry_write(self, rows, commit_no):
        if "n_accepted" in rows.columns:
            raise InterruptedError
        original_write(self, rows, commit_no)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", fail_on_registry_write)
        warehouse.load_folder(str(inbox))
    assert values(warehouse.portfolio().scoring, "customer_id") == [(1,)]

    for _ in range(2):
        warehouse.load_folder(str(inbox))
        assert [row[1] for row in values(warehouse.portfolio().scoring)] == [1, 2]
    assert values(warehouse.quarantine(), "line_no", "reason", "at_fault") == [
        (2, "missing_column", "original_id"),
        (3, "bad_number", "original_id, period"),
    ]
    assert "scoring: column original_id is missing from 1 file(s)" in caplog.text


def test_file_with_same_name_is_reloaded_only_when_content_changes(
    spark, inbox, tmp_path
):
    warehouse = ExtractWarehouse(spark, str(tmp_path / "warehouse"))
    for period in (202401, 202402, 202402):
        (inbox / "scoring.csv").write_text(
            ",".join(feed_columns("scoring")) + f"\n1,1,1,{period}"
        )
        warehouse.load_folder(str(inbox))
    assert values(warehouse.portfolio().scoring, "seq", "period") == [
        (1, 202401),
        (2, 202402),
    ]


def test_undecodable_lines_are_rejected_and_rejections_do_not_shift_ids(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(extracts, "LINES_PER_PAGE", 4)
    lines = [",".join(feed_columns("payments")).encode()]
    for customer_id in range(1, 9):
        line = f"{customer_id},2,20230131,5,5,100,,Crédito,café"
        lines += [line.encode("latin-1"), b"", b"x"][: customer_id % 4] + [
            line.encode()
        ]
    (inbox / "payments.csv").write_bytes(b"\r\n".join(lines))
    numbered_lines = read_lines_from_folder(spark, str(inbox), all_feeds=False)
    [feed] = extracts.parse_feeds(numbered_lines, ("payments",))
    assert values(feed.renumbered(), "line_id", "customer_id", "product") == [
        (n, n, "Crédito") for n in range(1, 9)
    ]
    undecodable = values(feed.rejected().filter("reason = 'malformed'"), "line_text")
    assert len(undecodable) == 6 and all(
        "Cr\ufffddito" in text for (text,) in undecodable
    )


def test_manifest_join_does_not_shuffle_on_file_path(spark, inbox):
    (inbox / "scores.csv").write_text("header\nfirst\n")
    (inbox / "scoring.csv").write_text("header\nsecond\n")
    lines = read_lines_from_folder(spark, str(inbox), all_feeds=False)
    manifest = lines.selectExpr("file", "line_no", "10 - line_no AS line_id")
    scores = extracts.with_manifest_ids(lines, manifest).filter("feed = 'scores'")
    assert values(scores, "line_id", "line_text") == [(8, "first"), (9, "header")]
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", executed_plan(scores)
    )
    assert shuffle_keys and not any("file#" in key for key in shuffle_keys)


def test_manifest_assigns_ids_and_must_cover_every_line(spark, inbox, tmp_path):
    (inbox / "scoring.csv").write_text(
        ",".join(feed_columns("scoring")) + "\n1,1,1,1\nx\n2,2,2,2"
    )
    lines = read_lines_from_folder(spark, str(inbox), all_feeds=False)
    manifest = lines.selectExpr("file", "line_no", "10 - line_no AS line_id")
    warehouse = ExtractWarehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        with pytest.raises(
            Exception, match=r"The manifest lacks \S*scoring.csv, line 3"
        ):
            warehouse.load_folder(str(inbox), manifest=manifest.filter("line_no != 3"))
        warehouse.load_folder(str(inbox), manifest=manifest)
        assert values(warehouse.portfolio().scoring, "seq", "customer_id") == [
            (6, 2),
            (8, 1),
        ]
        assert values(warehouse.quarantine(), "line_id", "line_no") == [(7, 3)]


def test_file_listing_task_count_is_capped(spark, inbox):
    sc = spark.sparkContext
    n_folders = 40 + 4 * sc.defaultParallelism
    for day in range(n_folders):
        (inbox / f"scores/{day}").mkdir(parents=True)
        (inbox / f"scores/{day}/all.csv").write_text("header\n")
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    lines = read_lines_from_folder(spark, str(inbox), all_feeds=False)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert lines.count() == n_folders

    tracker = sc.statusTracker()
    [listing_stage_id] = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup("listing"))
    ).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks == 4 * sc.defaultParallelism
    assert spark.conf.get(LISTING_TASKS_SETTING, None) is None


def test_profiles_folder_without_schema(spark, inbox, caplog):
    (inbox / "bills").mkdir()
    (inbox / "bills/1.csv").write_text(
        'id,due,id\n1,2.5,x\n2,inf\n\n"open\n3,NA,x,surplus\n'
    )
    (inbox / "bills/2.csv").write_text("due\n-7\nNA\nsoon\n")
    (inbox / "bills/3.csv").write_text("note,due\n")
    (inbox / "bills/4.csv").write_text('"due\n99\n')
    (inbox / "rates [1].csv").write_text("rate\n1\n")
    assert values(profile_folder(spark, str(inbox))) == [
        ("bills", "due", 3, 0, 5, 1, 3, 1, "string", ["double", "string"], -7.0, 2.5),
        ("bills", "id", 1, 2, 2, 0, 2, 0, "bigint", ["bigint"], 1.0, 2.0),
        ("bills", "note", 1, 2, 0, 0, 0, 0, "string", [], None, None),
        ("rates [1].csv", "rate", 1, 0, 1, 0, 1, 0, "bigint", ["bigint"], 1.0, 1.0),
    ]
    assert "bills/4.csv has no readable header" in caplog.text


def test_spanish_headers_map_to_schema_columns(spark, inbox, tmp_path):
    (inbox / "scores.csv").write_text(
        "fecha_corte,lote,nit_enmascarado,num_oblig_enmascarado,"
        "prob_auto_cura,prob_alrt_temprana,prob_propension\n202312,1,7,8,0.3,0.2,0.1\n"
    )
    warehouse = ExtractWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.load_folder(str(inbox), header_names=SPANISH_HEADERS)
    assert values(warehouse.portfolio().scores) == [(1, 7, 8, 202312, 1, 0.1, 0.2, 0.3)]
    schema_columns = {name for feed in FEED_TABLES for name in feed_columns(feed)}
    assert schema_columns ^ set(SPANISH_HEADERS) == {"ingestion_day"}


def _get_accepted_rows(lines: list[dict], feed: str) -> list[tuple]:
    return sorted(
        (line["line_id"], *line["values"].values())
        for line in lines
        if line["feed"] == feed and line["status"] == "accepted"
    )


def _get_rejected_rows(lines: list[dict]) -> list[tuple]:
    return sorted(
        (line["line_id"], line["line_text"], line["status"])
        for line in lines
        if line["status"] != "accepted"
    )
