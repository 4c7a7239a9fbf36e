"""Derive linked metadata and plain-text conversion records from WARC response records."""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duecast.llm.batches import batch_slices
from duecast.llm.warc_records import (
    Record,
    fields_to_headers,
    digest,
    digest_matches,
    format_record,
    parse_fields,
    parse_record,
)
from duecast.llm.web_pages import parse_page, decode_chunked_body

DERIVATIVES_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)
RECORD_BYTES_PER_STEP = 1 << 22
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_END_OF_HEADER = re.compile(rb"\r?\n\r?\n|\Z")


def build_derivatives(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Build a ``metadata`` record for each response, plus a ``conversion`` record if it has text.

    Both reference the response by id, target URI and date. The metadata is JSON containing the
    ordered WARC and HTTP headers, the digests and their verification result, the page title and
    links, and the conversion id. The conversion contains the full page text in UTF-8. The output
    follows ``DERIVATIVES_SCHEMA``, with ``record`` serialized for ``write_warc``.

    ``problem`` is null, ``truncated``, ``digest_mismatch`` or ``no_text``. A null or unparsable
    record produces one row with only ``problem`` set, to ``malformed``. Other record types are
    skipped, and an empty page converts to empty text. A missing id defaults to the record's digest
    and a missing date to ``UNKNOWN_DATE``. Ids are derived deterministically from the response, so
    task retries and duplicate rows produce identical records. Other columns are ignored, empty
    input returns no rows, and no shuffle is required.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[0]).fill_null(0).to_numpy()
            for row_slice in batch_slices(sizes, RECORD_BYTES_PER_STEP):
                rows = [
                    row
                    for data in batch[0][row_slice].to_pylist()
                    for row in _derive_records(data)
                ]
                yield pa.RecordBatch.from_pylist(rows, DERIVATIVES_SCHEMA)

    schema = ", ".join(f"{field.name} {field.type}" for field in DERIVATIVES_SCHEMA)
    return records.select(col(record_col).cast("binary")).mapInArrow(
        derive_batches, schema
    )


def _derive_records(data: bytes | None) -> list[dict]:
    response = parse_record(data)
    if response is None:
        return [{"problem": "malformed"}]
    warc_headers = response.headers
    if warc_headers.get("warc-type", "").lower() != "response":
        return []
    status, http_fields, body = _split_http(response)
    http_headers = fields_to_headers(http_fields) if status else warc_headers
    page = parse_page(body, http_headers)
    digests_verified = _verify_digests(response, body, http_headers)
    refers_to = warc_headers.get("warc-record-id") or f"<urn:{digest(data)}>"
    common_fields = {
        "refers_to": refers_to,
        "target_uri": warc_headers.get("warc-target-uri"),
        "source_payload_digest": warc_headers.get("warc-payload-digest")
        or digest(body),
        "problem": _detect_problem(response, digests_verified, page is not None),
    }
    id_seed = f"{refers_to} {hashlib.sha1(response.block).hexdigest()}"

    def build_record(
        warc_type: str, content_type: str, block: bytes, concurrent_to: str | None
    ) -> dict:
        record_id = (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{id_seed} {warc_type}')}>"
        )
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": warc_headers.get("warc-date") or UNKNOWN_DATE,
            "WARC-Target-URI": common_fields["target_uri"],
            "WARC-Refers-To": refers_to,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
        }
        return common_fields | {
            "warc_type": warc_type,
            "record_id": record_id,
            "block_digest": headers["WARC-Block-Digest"],
            "record": format_record(headers, block),
        }

    metadata = {
        "warc_headers": response.fields,
        "http_status": status,
        "http_headers": http_fields,
        "block_digest": warc_headers.get("warc-block-digest") or digest(response.block),
        "payload_digest": common_fields["source_payload_digest"],
        "payload_length": len(body),
        "digests_verified": digests_verified,
    }
    conversions = []
    if page:
        conversion = build_record(
            "conversion", "text/plain; charset=utf-8", page.text.encode(), None
        )
        metadata |= {"charset": page.charset, "title": page.title, "links": page.links}
        metadata |= {
            "conversion_id": conversion["record_id"],
            "conversion_digest": conversion["block_digest"],
        }
        conversions.append(conversion)
    block = json.dumps(metadata).encode()
    metadata_record = build_record(
        "metadata", "application/json", block, metadata.get("conversion_id")
    )
    return [metadata_record, *conversions]


def _split_http(response: Record) -> tuple[str | None, list[tuple[str, str]], bytes]:
    """Return the status line, header fields and body. A non-HTTP block is returned as the body."""
    if not response.block.startswith(b"HTTP/"):
        return None, [], response.block
    separator = _END_OF_HEADER.search(response.block)
    return (
        *parse_fields(response.block[: separator.start()]),
        response.block[separator.end() :],
    )


def _verify_digests(
    response: Record, body: bytes, http_headers: dict[str, str]
) -> bool | None:
    """Verify the declared digests. Crawlers may hash either the chunked or the decoded payload."""
    payload_digest = response.headers.get("warc-payload-digest")
    checks = {
        digest_matches(response.headers.get("warc-block-digest"), response.block),
        digest_matches(payload_digest, body)
        or digest_matches(payload_digest, decode_chunked_body(body, http_headers)),
    }
    return None if checks == {None} else False not in checks


def _detect_problem(
    response: Record, digests_verified: bool | None, has_text: bool
) -> str | None:
    if response.missing_bytes or "warc-truncated" in response.headers:
        return "truncated"
    if digests_verified is False:
        return "digest_mismatch"
    return None if has_text else "no_text"
