"""Pure-Python, character-by-character CSV extract parser, used as a reference for Spark results."""

from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

from duecast.functions.csv_fields import NULL_MARKERS
from duecast.sources.extracts import feed_columns
from duecast.sources.schemas import FEED_TABLES


def split(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "bare"
    return None if state == "quoted" else fields


def read(text: str, dtype: str):
    """Parse a field as ``dtype``, raising ``ValueError`` if it is invalid."""
    if text in NULL_MARKERS:
        return None
    if dtype == "string":
        return text
    if set(text) - set("0123456789+-.eE") and (dtype, text.removeprefix("-")) != (
        "double",
        "inf",
    ):
        raise ValueError(text)
    if dtype == "double":
        return float(text)
    try:
        number = Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error
    limit = 2**63 if dtype == "bigint" else 2**31
    if not -limit <= number < limit or number != number.to_integral_value():
        raise ValueError(text)
    return int(number)


def files(data_dir: str) -> dict[tuple[str, int], tuple[list[str], list[dict]]]:
    """Return each file's column names and non-header lines, keyed by ``(feed, file_id)``."""
    lines_by_file = defaultdict(list)
    for line in pq.read_table(f"{data_dir}/extract_lines.parquet").to_pylist():
        lines_by_file[line["feed"], line["file_id"]].append(line)
    result = {}
    for file_key, lines in lines_by_file.items():
        header = next((line["line_text"] for line in lines if line["line_no"] == 1), "")
        columns = split(header.removeprefix("\ufeff")) if header else None
        result[file_key] = columns or [], [
            line for line in lines if line["line_no"] != 1
        ]
    return result


def parse_extract_lines(data_dir: str) -> list[dict]:
    """Parse the five feeds' non-header lines, adding ``status`` and, if accepted, ``values``."""
    return [
        line | _parse_line(line["line_text"], columns, feed_columns(feed))
        for (feed, _), (columns, lines) in files(data_dir).items()
        if feed in FEED_TABLES
        for line in lines
    ]


def infer_type(texts: list[str]) -> str:
    def can_parse_all_as(dtype: str) -> bool:
        try:
            return bool([read(text, dtype) for text in texts])
        except ValueError:
            return False

    if can_parse_all_as("bigint") and all(
        text.lstrip("+-").isdigit() for text in texts
    ):
        return "bigint"
    return "double" if can_parse_all_as("double") else "string"


def _parse_line(text: str, columns: list[str], schema: dict[str, str]) -> dict:
    fields = split(text)
    if not text:
        return {"status": "blank"}
    if not set(schema) <= set(columns):
        return {"status": "missing_column"}
    if fields is None or len(fields) > len(columns):
        return {"status": "malformed"}
    fields += [""] * len(columns)
    try:
        values = {
            name: read(fields[columns.index(name)], dtype)
            for name, dtype in schema.items()
        }
    except ValueError:
        return {"status": "bad_number"}
    return {"status": "accepted", "values": values}
