"""WARC derivatives, verified with standard library parsers. All records and pages are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from email.parser import BytesHeaderParser
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from duecast.llm import web_pages
from duecast.llm.warc import build_derivatives
from duecast.llm.warc_records import read_warc, write_warc
from duecast.llm.web_pages import parse_page
from tests.llm.support import with_extra_columns
from tests.support import values

SAMPLE_HTML = (
    "<html><head><title>Caf&eacute;\n menu</title><script>if (a<b) x='</p>'</script></head>"
    '<!-- <p>unseen --><p title="a>b">One <b>bo</b>ld\nline<br>1 < 2 &amp; é'
    "<a class=x href='/next?a=1&amp;b=2'> more</a></html>"
).encode()


def sha1(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def make_warc_record(
    record_no: int, body: bytes, media_type: str = "text/html", kind: str = "response"
) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}\r\nVia: a\r\nVia: b,\r\n c\r\n\r\n"
    block = http_headers.encode() + body
    warc_headers = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{record_no}>\r\n"
        f"WARC-Date: 2020-01-02T03:04:05Z\r\nWARC-Target-URI: http://example.com/{record_no}\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(body)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_headers.encode() + block + b"\r\n\r\n"


def make_records_df(spark, records):
    return spark.createDataFrame(
        [(record,) for record in records], "record binary"
    ).coalesce(2)


def parse_warc_record(record: bytes):
    raw_headers, _, remaining = record.partition(b"\r\n\r\n")
    headers = BytesHeaderParser().parsebytes(raw_headers.removeprefix(b"WARC/1.1\r\n"))
    block = remaining[: int(headers["Content-Length"])]
    assert remaining == block + b"\r\n\r\n" and headers["WARC-Block-Digest"] == sha1(
        block
    )
    return headers, block


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    rows = build_derivatives(
        make_records_df(spark, [make_warc_record(1, SAMPLE_HTML)])
    ).collect()
    (metadata_headers, block), (conversion_headers, text) = (
        parse_warc_record(row.record) for row in rows
    )
    metadata = json.loads(block)
    assert text.decode() == "Café menu\nOne bold line\n1 < 2 & é more"
    for row, headers, warc_type in zip(
        rows, (metadata_headers, conversion_headers), ("metadata", "conversion")
    ):
        assert (
            row.warc_type == headers["WARC-Type"] == warc_type and row.problem is None
        )
        assert row.refers_to == headers["WARC-Refers-To"] == "<urn:test:1>"
        assert row.target_uri == headers["WARC-Target-URI"] == "http://example.com/1"
        assert row.record_id == headers["WARC-Record-ID"]
        assert headers["WARC-Date"] == "2020-01-02T03:04:05Z"
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == metadata["conversion_id"]
        == rows[1].record_id
    )
    assert (
        metadata["payload_digest"] == sha1(SAMPLE_HTML)
        and metadata["digests_verified"] is True
    )
    assert (
        metadata["block_digest"] == dict(metadata["warc_headers"])["WARC-Block-Digest"]
    )
    assert metadata["http_headers"] == [
        ["Content-Type", "text/html"],
        ["Via", "a"],
        ["Via", "b, c"],
    ]
    assert (metadata["title"], metadata["links"]) == ("Café menu", ["/next?a=1&b=2"])


def test_derivatives_handle_malformed_and_edge_case_records(spark):
    record_without_id = (
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\n<p>x"
    )
    records = [
        *(
            None,
            b"",
            b"WARC/1.0\r\nContent-Length: x\r\n\r\n",
            make_warc_record(0, SAMPLE_HTML, kind="request"),
        ),
        *[make_warc_record(1, b"")] * 2,
        make_warc_record(2, SAMPLE_HTML)[:-20],
        make_warc_record(3, SAMPLE_HTML).replace(b"One", b"Two"),
        make_warc_record(4, b"\x89PNG", "image/png"),
        record_without_id,
    ]
    records_df = with_extra_columns(
        make_records_df(spark, records), "problem", "refers_to"
    )
    derivatives_df = build_derivatives(records_df)
    problems = {"test:1": None, "test:2": "truncated", "test:3": "digest_mismatch"}
    assert values(derivatives_df.groupBy("refers_to", "problem").count()) == [
        (f"<urn:{sha1(record_without_id)}>", None, 2),
        *(
            (f"<urn:{name}>", problem, 2 if problem else 4)
            for name, problem in problems.items()
        ),
        ("<urn:test:4>", "no_text", 1),
        (None, "malformed", 3),
    ]
    assert derivatives_df.filter("refers_to = '<urn:test:1>'").distinct().count() == 2
    assert build_derivatives(make_records_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        (b"2\r\na\xc3\r\n2;x\r\n\xb1o\r\n0\r\n\r\n", {"transfer-encoding": "chunked"}),
        ("año".encode(), {"transfer-encoding": "chunked"}),
        (gzip.compress("año".encode(), mtime=0), {"content-encoding": "gzip"}),
        (zlib.compress("año".encode(), wbits=-15), {"content-encoding": "deflate"}),
        (b"a\xf1o", {"content-type": "text/plain; charset=ISO-8859-1"}),
        (
            b"<meta charset=cp1252>a\xf1o",
            {"content-type": "text/html; charset=unknown"},
        ),
        ("año".encode("utf-16"), {}),
    ],
)
def test_decodes_transfer_encodings_content_encodings_and_charsets(body, headers):
    assert parse_page(body, {"content-type": "text/html"} | headers).text == "año"


def test_handles_adversarial_and_very_long_pages(monkeypatch):
    html_headers = {"content-type": "text/html"}
    for unclosed_tag in (b"<!--", b"<script>", b'<a x="', b"<a ", b"<title "):
        assert parse_page(b"seen" + unclosed_tag * 100_000, html_headers).text == "seen"
    assert parse_page(b"&#" + b"9" * 5000 + b";", html_headers).text == "�"
    assert parse_page(b"<p>line" * 200_000, html_headers).text == "\n".join(
        ["line"] * 200_000
    )
    monkeypatch.setattr(web_pages, "MAX_INFLATED_BYTES", 100)
    for body in (gzip.compress(b"x" * 101), b"not compressed"):
        assert parse_page(body, html_headers | {"content-encoding": "gzip"}) is None


def test_sample_page_text_matches_stdlib_html_parser(folders):
    class VisibleTextParser(HTMLParser):
        seen = ""

        def handle_data(self, data):
            self.seen += "" if self.cdata_elem in ("script", "style") else data

    for page in pq.read_table(f"{folders['sf0.01']}/pages.parquet")["html"].to_pylist():
        parser = VisibleTextParser()
        parser.feed(page)
        parser.close()
        text = parse_page(page.encode(), {"content-type": "text/html"}).text
        assert "".join(text.split()) == "".join(parser.seen.split())


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_byte_for_byte(spark, tmp_path, compression):
    nested = make_warc_record(
        0,
        make_warc_record(8, SAMPLE_HTML) + make_warc_record(9, SAMPLE_HTML),
        "application/warc",
    )
    records = [
        nested,
        make_warc_record(1, bytes(range(256))),
        make_warc_record(2, b""),
        make_warc_record(3, SAMPLE_HTML),
        nested,
    ]
    write_warc(
        make_records_df(spark, records).coalesce(1), f"{tmp_path}/archive", compression
    )
    [file_bytes] = (path.read_bytes() for path in tmp_path.glob("archive/part-*"))
    assert (
        gzip.decompress(file_bytes) if compression == "gzip" else file_bytes
    ) == b"".join(records)
    assert [
        row.record for row in read_warc(spark, f"{tmp_path}/archive").collect()
    ] == records


def test_each_record_is_written_as_a_separate_gzip_member(spark, tmp_path):
    records = [
        make_warc_record(1, SAMPLE_HTML),
        make_warc_record(2, b"long " * (1 << 22)),
        make_warc_record(3, b""),
    ]
    write_warc(
        make_records_df(spark, [*records, None]).coalesce(1), f"{tmp_path}/archive"
    )
    [remaining] = (
        path.read_bytes() for path in tmp_path.glob("archive/part-*.warc.gz")
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == records
    loaded_rows = read_warc(spark, f"{tmp_path}/archive/*.warc.gz").collect()
    assert [row.record for row in loaded_rows] == records


def test_empty_dataframe_writes_empty_archive(spark, tmp_path):
    write_warc(make_records_df(spark, []), f"{tmp_path}/archive")
    assert read_warc(spark, f"{tmp_path}/archive").count() == 0


def test_reads_split_files_and_multi_member_gzip_files(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 4096})
    records = [make_warc_record(n, SAMPLE_HTML) for n in range(100, 160)]
    (tmp_path / "a.warc").write_bytes(b"".join(records[:40]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[40:])))
    assert [record for (record,) in values(read_warc(spark, str(tmp_path)))] == records
