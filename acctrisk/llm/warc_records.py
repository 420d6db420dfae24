"""Encode and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that RFC 3986 allows in a URI.
_URI_CHARACTERS = "-._~:/?#[]@!$&'()*+,;=%"
_BLANK_LINE = b"\r\n\r\n"
_GZIP, _LEVEL = 31, 3
_READ_BYTES = 1 << 14


class Capture(NamedTuple):
    """Metadata for a single page fetch. ``date`` is an ISO 8601 UTC timestamp such as 2024-01-31T12:00:00Z."""

    page_id: int | None
    url: bytes | None
    date: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for use in a header, or about:blank if it is missing."""
        return quote(self.url or b"about:blank", _URI_CHARACTERS)

    def record_id(self, digest: str) -> str:
        """Return a deterministic record ID, so a revisit can refer to a record that has not been written yet."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.uri} {self.date} {self.page_id} {digest}').urn}>"


class Record(NamedTuple):
    """A parsed response or revisit record. A revisit has the payload size and digest, but no ``payload``."""

    page_id: int | None
    url: str
    date: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


RECORD_SCHEMA = (
    "page_id long, url string, date string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, payload binary"
)


def encode_warcinfo_record(filename: str, date: str) -> bytes:
    """Encode the warcinfo record that starts an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, filename).urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _encode_gzip_member(
        headers, b"software: acctrisk\r\nformat: WARC File Format 1.1\r\n"
    )


def encode_page_record(
    capture: Capture, payload: bytes, original: Capture | None
) -> bytes:
    """Encode a response record containing ``payload``, or a revisit record if ``original`` already stores it."""
    digest = _payload_digest(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _encode_gzip_member(headers, http_header.encode() + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": original.date,
        "WARC-Refers-To-Page-ID": original.page_id,
        "WARC-Truncated": "length",
    }
    return _encode_gzip_member(headers | revisit_headers, http_header.encode())


def members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a stream."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        length = 0
        chunks = []
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends within the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def parse(content: bytes) -> Record | None:
    """Parse a record and validate its length and digest. Return None if it is neither a response nor a revisit."""
    headers, body = _split_header(content)
    block = body.removesuffix(_BLANK_LINE)
    if not content.startswith(b"WARC/") or str(len(block)) != headers.get(
        "content-length"
    ):
        raise ValueError("a member is not one whole WARC record")
    if (record_type := headers["warc-type"]) not in (RESPONSE, REVISIT):
        return None
    (http_headers, payload), digest = _split_header(block), headers[
        "warc-payload-digest"
    ].removeprefix("sha1:")
    if record_type == REVISIT:
        payload_bytes = int(http_headers["content-length"])
        payload = None
    elif _payload_digest(payload) == digest:
        payload_bytes = len(payload)
    else:
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    raw_ids = (headers.get(name) for name in ("warc-page-id", "warc-refers-to-page-id"))
    page_id, refers_to = (raw_id and int(raw_id) for raw_id in raw_ids)
    uri = headers["warc-target-uri"]
    date = headers["warc-date"]
    return Record(
        page_id, uri, date, record_type, payload_bytes, digest, refers_to, payload
    )


def _payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_gzip_member(fields: dict, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(header.encode() + block + _BLANK_LINE, _LEVEL, _GZIP)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields, keyed by lowercase name, and its body. The start line is skipped."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body
