"""Serialise and parse WARC 1.1 records and the dictionary frame at the start of a ``.warc.zst`` file."""

import base64
import hashlib
import string
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import zstandard

RECORD_SCHEMA = """
    page_id long, url string, record_type string, record_id string, captured_at string,
    payload_bytes long, payload_digest string, refers_to long, refers_to_record string, payload binary
"""

# Constants defined by the WARC standard and its Zstandard extension.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_HEADER = "<II"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in a URL to prevent header injection."""
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(*key_parts: object) -> str:
    """Build a deterministic record ID, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_record(
    kind: str, record_id: str, date: str, fields: dict[str, object], block: bytes
) -> bytes:
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def build_info_record(file_name: str, date: str) -> bytes:
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: churnworks\r\nformat: WARC File Format 1.1\r\n"
    return _build_record("warcinfo", _record_id(date, file_name), date, fields, block)


def build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    """Build a response record, or a revisit record referencing ``original`` (``page_id`` and ``url``) if given."""
    digest = payload_digest(payload)
    fields = {
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    record_id = _record_id(date, page_id, url, digest)
    if original is None:
        return _build_record("response", record_id, date, fields, http_header + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_record("revisit", record_id, date, fields, http_header)


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_page_row(fields: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_revisit = fields["warc-type"] == "revisit"
    if not is_revisit and payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of record {fields['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "captured_at": fields["warc-date"],
        "payload_bytes": (
            int(_fields(http_header.splitlines())["content-length"])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest,
        "refers_to": refers_to,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": None if is_revisit else payload,
    }


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from an uncompressed stream as ``RECORD_SCHEMA`` rows. Raise on corrupt records."""
    while version := stream.readline():
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        fields = _fields(lines)
        block = stream.read(int(fields.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"Record {fields.get('warc-record-id')} is cut off or is not a WARC record"
            )
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_page_row(fields, block)


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Compress the dictionary and wrap it in a skippable frame, which standard Zstandard readers ignore."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(SKIPPABLE_FRAME_HEADER, DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
    )


def read_dictionary_frame(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Read the optional dictionary frame and return a decompressor, leaving ``file`` positioned at the first record."""
    magic, size = struct.unpack(
        SKIPPABLE_FRAME_HEADER, file.read(struct.calcsize(SKIPPABLE_FRAME_HEADER))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
