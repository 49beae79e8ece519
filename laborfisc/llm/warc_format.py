"""Serialize and parse WARC 1.1 records (ISO 28500), streaming payloads one chunk at a time."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**24

_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_LINE_BREAK = re.compile(r"[\r\n]")


def build_record_headers(record: Mapping) -> bytes:
    """Serialize the WARC header and, for response and revisit records, the HTTP header.

    A revisit record's body is just the HTTP header, which gives the length of the omitted payload.
    """
    record_type = record["record_type"]
    media_type = _LINE_BREAK.sub(
        " ", record["media_type"] or "application/octet-stream"
    )
    http_header = b""
    if record_type in ("response", "revisit"):
        http_fields = {
            "Content-Type": media_type,
            "Content-Length": record["payload_bytes"],
        }
        http_header = _format_header(
            f"HTTP/1.1 {record['http_status'] or 200} ", http_fields
        )
        media_type = "application/http;msgtype=response"
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{_escape_uri(record['record_id'])}>",
        "WARC-Date": record["warc_date"],
        "WARC-Target-URI": _escape_uri(record["target_uri"] or record["record_id"]),
        "WARC-Payload-Digest": record["payload_digest"],
        "WARC-Profile": IDENTICAL_PAYLOAD if record_type == "revisit" else None,
        "WARC-Refers-To": record["refers_to"]
        and f"<{_escape_uri(record['refers_to'])}>",
        "Content-Type": media_type,
        "Content-Length": len(http_header)
        + (0 if record_type == "revisit" else record["payload_bytes"]),
    }
    return _format_header("WARC/1.1", fields) + http_header


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunk rows of every record in an uncompressed stream. Raises if one is truncated."""
    while version := stream.readline(MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A record begins with {version[:20]!r}")
        record, remaining_bytes = _read_record_headers(stream)
        digest, chunk_no = hashlib.sha256(), 0
        while remaining_bytes or not chunk_no:
            data = stream.read(min(remaining_bytes, chunk_bytes))
            if remaining_bytes and not data:
                raise ValueError(
                    f"The record {record['record_id']} lacks its last {remaining_bytes} bytes"
                )
            remaining_bytes -= len(data)
            digest.update(data)
            running_digest = f"sha256:{digest.hexdigest()}"
            yield dict(
                record,
                chunk_no=chunk_no,
                is_last=not remaining_bytes,
                data=data,
                running_digest=running_digest,
            )
            chunk_no += 1


def _read_record_headers(stream: BinaryIO) -> tuple[dict, int]:
    """Parse a record's headers and return its metadata and the number of payload bytes to read."""
    fields, _ = _read_fields(stream, MAX_HEADER_BYTES)
    if not fields.get("content-length", "").isdecimal():
        raise ValueError(f"The record {fields.get('warc-record-id')} states no length")
    record_type = fields.get("warc-type")
    remaining_bytes = int(fields["content-length"])
    media_type = fields.get("content-type")
    status = None
    http_content_length = ""
    if record_type in ("response", "revisit") and (media_type or "").startswith(
        "application/http"
    ):
        status_line = stream.readline(min(remaining_bytes, MAX_HEADER_BYTES))
        http_fields, n_bytes = _read_fields(
            stream, min(remaining_bytes - len(status_line), MAX_HEADER_BYTES)
        )
        remaining_bytes -= len(status_line) + n_bytes
        media_type = http_fields.get("content-type")
        http_content_length = http_fields.get("content-length", "")
        status_code = status_line.partition(b" ")[2][:3]
        status = int(status_code) if status_code.isdigit() else None
    omitted_bytes = (
        int(http_content_length) if http_content_length.isdecimal() else None
    )
    record = {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": record_type,
        "target_uri": fields.get("warc-target-uri"),
        "warc_date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "media_type": media_type,
        "http_status": status,
        "payload_bytes": omitted_bytes if record_type == "revisit" else remaining_bytes,
        "payload_digest": fields.get("warc-payload-digest"),
    }
    return record, remaining_bytes


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Return header fields up to a blank line, keyed by lowercase name, and the bytes consumed."""
    fields, name, n_bytes = {}, "", 0
    while line := stream.readline(max_bytes - n_bytes):
        n_bytes += len(line)
        text = line.strip().decode(errors="replace")
        if not text:
            break
        if name and line[0] in b" \t":
            fields[name] += f" {text}"
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.lstrip(" \t")
    return fields, n_bytes


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _escape_uri(uri: str) -> str:
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), uri)
