"""Encode and decode WARC 1.1 records, each as a separate gzip member to allow random access."""

import base64
import gzip
import hashlib
import string
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

COMPRESSION_LEVEL = 4
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class CorruptRecord(ValueError):
    """Raised when the bytes at an indexed location are not the expected record."""


class Record(NamedTuple):
    """A record's WARC header fields and its payload (the HTTP body)."""

    fields: dict[str, str]
    payload: bytes


def build_warcinfo_record(record_id: str, warc_date: str, file_name: str) -> bytes:
    """Build the `warcinfo` record that starts each archive file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: waymark\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, warc_date: str) -> bytes:
    """Build a response record with the page's payload, or a revisit record if `original` is set."""
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["digest"])),
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    )
    return _encode_record(
        fields, http_header.encode() + (b"" if original else page["payload"])
    )


def decode(gzip_member: bytes) -> Record:
    """Decompress a gzip member and parse the WARC record it contains."""
    try:
        header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
    except Exception as error:
        raise CorruptRecord(f"unreadable record: {error!r}") from error
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise CorruptRecord(
            f"{fields.get('WARC-Record-ID')} does not have its declared length"
        )
    return Record(fields, body[:length].partition(_BLANK_LINE)[2])


def verify_payload_digest(record: Record, payload: bytes) -> None:
    """Raise `CorruptRecord` if the payload does not match the record's declared digest."""
    if record.fields.get("WARC-Payload-Digest") != _format_digest(
        hashlib.sha256(payload).digest()
    ):
        raise CorruptRecord(
            f"{record.fields['WARC-Record-ID']} declares another payload"
        )


def _encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, COMPRESSION_LEVEL, mtime=0
    )


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode the URL as printable ASCII to prevent header injection."""
    return quote(url or "about:blank", safe=string.punctuation)


def _format_digest(digest: bytes) -> str:
    return f"sha256:{base64.b32encode(digest).decode()}"
