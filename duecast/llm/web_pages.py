"""Extract plain text from HTTP response bodies."""

import codecs
import html
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

import zstandard

# Bodies that decompress past this limit are treated as decompression bombs and reported unreadable.
MAX_INFLATED_BYTES = 1 << 27
HTML_TYPES = ("text/html", "application/xhtml+xml")
BLOCK_TAGS = (
    "address article aside blockquote br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6"
    " header hr li main nav ol option p pre section table td th title tr ul"
).split()

# Map Python codecs to the supersets that browsers use, per the WHATWG Encoding Standard.
CHARSET_SUPERSETS = {
    "ascii": "windows-1252",
    "big5": "big5hkscs",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "windows-1252",
    "iso8859-9": "windows-1254",
    "shift_jis": "cp932",
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?"""
_NON_VISIBLE_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|noscript|template)(?=[\s>]).*?(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{'|'.join(BLOCK_TAGS)})(?=[\s/>]){_ATTRIBUTES}", re.IGNORECASE
)
_ANY_TAG = re.compile(rf"<[A-Za-z/!?]{_ATTRIBUTES}")
_TITLE = re.compile(r"<title(?:\s[^<>]*)?>([^<]*)", re.IGNORECASE)
_LINK = re.compile(r"""<a\s(?:[^<>]*?\s)?href\s*=\s*["']?([^\s"'<>]+)""", re.IGNORECASE)
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{20,};?")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,8})(?:[; ][^\r\n]*)?\r?\n")


class Page(NamedTuple):
    text: str
    charset: str
    title: str | None
    links: list[str]


def parse_page(body: bytes, headers: dict[str, str]) -> Page | None:
    """Parse an HTML or plain-text body; return None for other media types or bad compression."""
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain", ""):
        return None
    content = decode_chunked_body(body, headers)
    for encoding in reversed(headers.get("content-encoding", "").lower().split(",")):
        content = _decompress_body(content, encoding.strip())
        if content is None:
            return None
    text, charset = _decode_content(content, content_type)
    if media_type == "text/plain":
        return Page(text, charset, None, [])
    return (
        _parse_html(text, charset)
        if media_type or text.lstrip().startswith("<")
        else None
    )


def decode_chunked_body(body: bytes, headers: dict[str, str]) -> bytes:
    """Decode chunked transfer encoding, unless the crawler already did so but kept the header."""
    if "chunked" not in headers.get("transfer-encoding", "").lower():
        return body
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else body


def _decompress_body(body: bytes, encoding: str) -> bytes | None:
    if encoding in ("", "identity"):
        return body
    if encoding == "zstd":
        with suppress(zstandard.ZstdError):
            return _decompress_zstd(body)
    # Auto-detect a gzip or zlib header. For `deflate`, also try the raw stream some servers send.
    for wbits in {"gzip": [47], "x-gzip": [47], "deflate": [47, -15]}.get(encoding, []):
        with suppress(zlib.error):
            content = zlib.decompressobj(wbits).decompress(body, MAX_INFLATED_BYTES + 1)
            return content if len(content) <= MAX_INFLATED_BYTES else None
    return None


def _decompress_zstd(body: bytes) -> bytes | None:
    reader = zstandard.ZstdDecompressor().stream_reader(body, read_across_frames=True)
    content = bytearray()
    while chunk := reader.read(zstandard.DECOMPRESSION_RECOMMENDED_OUTPUT_SIZE):
        content += chunk
        if len(content) > MAX_INFLATED_BYTES:
            return None
    return bytes(content)


def _decode_content(content: bytes, content_type: str) -> tuple[str, str]:
    """Decode content, trying the BOM, header charset, in-page charset and UTF-8 in that order."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace"), "utf-16"
    if not content.startswith(codecs.BOM_UTF8):
        for charset in _declared_charsets(content, content_type):
            with suppress(LookupError, ValueError):
                codec = CHARSET_SUPERSETS.get(codecs.lookup(charset).name, charset)
                return (
                    content.decode(codec, "replace").encode(errors="replace").decode(),
                    charset,
                )
    return content.decode("utf-8-sig", "replace"), "utf-8"


def _declared_charsets(content: bytes, content_type: str) -> list[str]:
    header_charsets, page_charsets = (
        [label.decode().lower() for label in _CHARSET.findall(source)]
        for source in (content_type.encode(), content[:1024])
    )
    # Ignore in-page UTF-16/32 declarations: a page in either encoding would not have matched as ASCII.
    return header_charsets + [
        label for label in page_charsets if not re.match("utf-?(?:16|32)", label)
    ]


def _parse_html(markup: str, charset: str) -> Page:
    visible_html = _OVERLONG_ENTITY.sub(
        "\ufffd", _NON_VISIBLE_MARKUP.sub("", markup)
    ).replace("\n", " ")
    lines = html.unescape(_ANY_TAG.sub("", _BLOCK_TAG.sub("\n", visible_html))).split(
        "\n"
    )
    title_match = _TITLE.search(visible_html)
    return Page(
        text="\n".join(filter(None, (" ".join(line.split()) for line in lines))),
        charset=charset,
        title=title_match and " ".join(html.unescape(title_match[1]).split()),
        links=[link.replace("&amp;", "&") for link in _LINK.findall(visible_html)],
    )
