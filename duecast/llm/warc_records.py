"""Parse and serialize WARC records (ISO 28500); read and write WARC files, one record per row."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, xxhash64

from duecast.sources.files import change_suffixes

BLANK_LINE = b"\r\n\r\n"
VERSION_PREFIX = b"WARC/1."
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_LINE_BREAKS = re.compile(r"[\r\n]+")

Fields = list[tuple[str, str]]


class Record(NamedTuple):
    """A parsed WARC record. ``headers`` maps each lowercased field name to its first value."""

    fields: Fields
    headers: dict[str, str]
    block: bytes
    missing_bytes: int


def parse_fields(raw_header: bytes) -> tuple[str, Fields]:
    """Parse a WARC or HTTP header into its start line and ordered fields."""
    start_line, *lines = _FOLDED_LINE.sub(
        " ", raw_header.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return start_line.strip(), [
        (name.strip(), value.strip()) for name, colon, value in fields if colon
    ]


def fields_to_headers(fields: Fields) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def parse_record(data: bytes | None) -> Record | None:
    """Parse a record; return None if it lacks a version line, header terminator or valid length."""
    raw_header, separator, content = (data or b"").partition(BLANK_LINE)
    if not (separator and raw_header.startswith(VERSION_PREFIX)):
        return None
    fields = parse_fields(raw_header)[1]
    headers = fields_to_headers(fields)
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        return None
    length = int(headers["content-length"])
    return Record(fields, headers, content[:length], max(length - len(content), 0))


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC/1.1 record, omitting empty headers and adding ``Content-Length``."""
    lines = [
        f"{name}: {_LINE_BREAKS.sub(' ', value)}"
        for name, value in headers.items()
        if value
    ]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Check a hex or Base32 ``algorithm:value`` digest; return None if missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null ``record`` values to a new directory, one WARC file per partition.

    With ``gzip``, each record is a separate gzip member, as the standard recommends, allowing
    indexed access into the ``.warc.gz`` file. With ``none``, files end in ``.warc``. Spark's text
    writer passes the bytes through unchanged and only commits complete task files.
    """
    if compression not in ("gzip", "none"):
        raise ValueError("WARC files take the compression gzip or none")
    df = records.select(col("record").cast("binary")).dropna()
    suffix, line_sep = ".warc", "\r\n"
    if compression == "gzip":
        df = df.mapInArrow(_gzip_records, "record binary")
        suffix = ".warc.gz"
        line_sep = "\0"
    # Strip the trailing bytes shared by all records; the writer re-appends them as the separator.
    trimmed = substring("record", 1, F.length("record") - len(line_sep)).cast("string")
    df.select(trimmed).write.text(path, compression="none", lineSep=line_sep)
    change_suffixes(records.sparkSession, path, ".txt", suffix)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a binary ``record`` column without loading whole files.

    Files are split at candidate record boundaries, and a record shorter than its declared length is
    reassembled from the following fragments. This fails only when a nested archive straddles an
    input split of an uncompressed file; the enclosing record is then treated as truncated.
    """
    fragments = spark.read.text(
        path, lineSep=(BLANK_LINE + VERSION_PREFIX).decode()
    ).select(
        col("value").cast("binary").alias("piece"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
    )
    return fragments.mapInArrow(_reassemble_records, "record binary")


def _gzip_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each record as a gzip member, ensuring the output ends in a zero byte.

    The last byte is the high byte of the uncompressed size. If it is nonzero (records of 16 MiB or
    more), an empty member is appended.
    """

    def compress_record(record: pa.Scalar) -> bytes:
        member = gzip.compress(record.as_py(), compresslevel=6, mtime=0)
        return (
            member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)
        )

    for batch in batches:
        yield pa.record_batch(
            {"record": pa.array(map(compress_record, batch["record"]), pa.binary())}
        )


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def join_fragments(fragments: list[bytes]) -> bytes:
        data = BLANK_LINE.join(fragments)
        record = parse_record(data)
        if record is None or record.missing_bytes:
            return data
        return (
            data[: data.index(BLANK_LINE) + len(BLANK_LINE)] + record.block + BLANK_LINE
        )

    fragments, missing_bytes, last_split = [], 0, None
    for batch in batches:
        records = []
        for fragment, split in zip(
            batch["piece"].to_pylist(), batch["split"].to_pylist()
        ):
            fragment = VERSION_PREFIX + fragment.removeprefix(
                VERSION_PREFIX * (split != last_split)
            )
            if missing_bytes > 0 and split == last_split:
                fragments.append(fragment)
                missing_bytes -= len(BLANK_LINE) + len(fragment)
                continue
            records += [join_fragments(fragments)] if fragments else []
            record = parse_record(fragment)
            fragments, missing_bytes, last_split = (
                [fragment],
                record.missing_bytes if record else 0,
                split,
            )
        yield pa.record_batch({"record": pa.array(records, pa.binary())})
    if fragments:
        yield pa.record_batch({"record": [join_fragments(fragments)]})
