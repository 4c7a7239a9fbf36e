"""Content encodings and character sets of HTTP bodies. All bodies are synthetic test data."""

import gzip

import pytest
import zstandard

from duecast.llm import web_pages
from duecast.llm.web_pages import parse_page

HTML_HEADERS = {"content-type": "text/html"}


@pytest.mark.parametrize(
    ("encoding", "body"),
    [
        ("zstd", zstandard.compress(b"<p>one two")),
        ("zstd", zstandard.compress(b"<p>one") + zstandard.compress(b" two")),
        ("gzip, ZSTD", zstandard.compress(gzip.compress(b"<p>one two"))),
    ],
    ids=["one frame", "two frames", "two encodings"],
)
def test_compressed_bodies_are_fully_decompressed(encoding, body):
    assert (
        parse_page(body, HTML_HEADERS | {"content-encoding": encoding}).text
        == "one two"
    )


def test_rejects_corrupt_and_oversized_zstd_bodies(monkeypatch):
    monkeypatch.setattr(web_pages, "MAX_INFLATED_BYTES", 1000)
    headers = HTML_HEADERS | {"content-encoding": "zstd"}
    assert parse_page(zstandard.compress(b"a" * 1000), headers).text == "a" * 1000
    assert parse_page(zstandard.compress(b"a" * 1001), headers) is None
    assert parse_page(b"<p>not compressed", headers) is None


@pytest.mark.parametrize(
    ("label", "codec", "text"),
    [
        ("ISO-8859-1", "cp1252", "“5 €” – café"),
        ("us-ascii", "cp1252", "café"),
        ("gb2312", "gbk", "國"),
        ("Shift_JIS", "cp932", "①"),
    ],
)
def test_legacy_charset_labels_use_browser_compatible_supersets(label, codec, text):
    page = parse_page(
        text.encode(codec), {"content-type": f"text/html; charset={label}"}
    )
    assert (page.text, page.charset) == (text, label.lower())


def test_utf_16_is_accepted_in_http_header_but_ignored_in_meta_tag():
    assert (
        parse_page('<meta charset="utf-16"><p>año'.encode(), HTML_HEADERS).text == "año"
    )
    utf16_headers = {"content-type": "text/html; charset=utf-16le"}
    assert parse_page("<p>año".encode("utf-16le"), utf16_headers).text == "año"
