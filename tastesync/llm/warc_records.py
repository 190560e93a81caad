"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, BinaryIO

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "Page-ID"
_GZIP_MAGIC = b"\x1f\x8b"
_PLACEHOLDER_URL = "about:blank"


def record_bytes(capture: Mapping[str, Any]) -> bytes:
    """Serialize a capture as a response, or a revisit without payload if ``original`` is set."""
    original = capture["original"]
    block = capture["http_head"] + (b"" if original else capture["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{capture['record_id']}>",
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_url(capture["url"]),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(capture["payload_digest"])),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        _PAGE_ID_FIELD: capture["page_id"],
        "Content-Type": (
            "application/http; msgtype=response" if capture["http_head"] else None
        ),
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(chunks: Iterable[bytes]) -> Iterator[dict[str, Any]]:
    """Stream records from the byte chunks of an uncompressed or gzipped archive."""
    stream = io.BufferedReader(_Chunks(chunks))
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:40]!r}")
        fields = _read_fields(stream)
        block = stream.read(size := int(fields["content-length"]))
        if len(block) < size:
            raise ValueError("the last record is cut off")
        yield _build_record(fields, block)


class _Chunks(io.RawIOBase):
    """A readable binary stream backed by an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    lines: list[bytes] = []
    while (line := stream.readline()).strip():
        is_continuation = line[:1] in b" \t" and lines
        lines.append(
            lines.pop() + b" " + line.strip() if is_continuation else line.strip()
        )
    split_lines = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in split_lines}


def _build_record(fields: Mapping[str, str], block: bytes) -> dict[str, Any]:
    header_size = 0
    if fields.get("content-type", "").startswith("application/http"):
        blank_line = re.search(rb"\r?\n\r?\n", block)
        header_size = blank_line.end() if blank_line else len(block)
    page_id = fields.get(_PAGE_ID_FIELD.lower())
    record = {
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri", _PLACEHOLDER_URL).strip("<>"),
        "date": fields.get("warc-date"),
        "record_type": fields.get("warc-type", "untyped"),
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "http_head": block[:header_size],
    }
    if record["record_type"] != "response":
        return record | {
            "payload_digest": _digest_to_hex(fields.get("warc-payload-digest", ""))
        }
    payload = block[header_size:]
    digest = hashlib.sha1(payload).hexdigest()
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _escape_url(url: str | None) -> str:
    """Percent-encode spaces, control characters and angle brackets to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f<>]",
        lambda match: f"%{ord(match[0]):02X}",
        url or _PLACEHOLDER_URL,
    )


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _digest_to_hex(labelled_digest: str) -> str | None:
    """Convert a base32 or base16 SHA-1 digest to hex. Return None for other algorithms."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in ("sha1", "sha-1"):
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
