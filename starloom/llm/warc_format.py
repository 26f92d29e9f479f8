"""Parse and serialise WARC records (ISO 28500) and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import codecs
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"
# Default limit on the decompressed size of a body, to guard against decompression bombs.
MAX_UNPACKED_BYTES = 1 << 28
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_RECORD_HEAD = re.compile(rb"\s*+(.*?\r?\n\r?\n)", re.DOTALL)
_LINE_BREAK = re.compile(r"\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_HEAD_MARKUP = re.compile(
    rb"<(?:!--.*?(?:-->|\Z)|(?P<meta>meta\s[^<>]*)|(?P<end>/head|body)[\s>])",
    re.DOTALL | re.IGNORECASE,
)


class Message(NamedTuple):
    """A WARC record or HTTP message: start line, ordered header fields and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        name = name.lower()
        return next(
            (value for key, value in self.fields if key.lower() == name), default
        )


def parse_message(data: bytes) -> Message:
    """Split a message into headers and body at the first blank line, unfolding header lines."""
    header, body = [*_BLANK_LINE.split(data, maxsplit=1), b""][:2]
    try:
        text = header.decode()
    except UnicodeDecodeError:
        text = header.decode("latin-1")
    first_line, *lines = _LINE_BREAK.split(_FOLDED_LINE.sub(" ", text))
    fields = [
        (key.strip(), value.strip())
        for key, _, value in (x.partition(":") for x in lines)
    ]
    return Message(first_line, fields, body)


def parse_record(data: bytes) -> Message:
    """Parse a record with its block as the body. Raises ``ValueError`` if invalid or truncated."""
    record = parse_message(data)
    length = _block_length(record)
    if length > len(record.body):
        raise ValueError("the record is cut off")
    return record._replace(body=record.body[:length])


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC 1.1 record, omitting fields whose value is ``None``."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + RECORD_END


def split_archive(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield records from a stream of archive chunks. Raises ``ValueError`` on corrupt input."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while header := _RECORD_HEAD.match(buffer):
            start = header.start(1)
            end = header.end() + _block_length(parse_message(header[1]))
            if end > len(buffer):
                break
            yield bytes(buffer[start:end]) + RECORD_END
            del buffer[:end]
    if buffer.strip():
        raise ValueError("the record is cut off")


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled: str | None, data: bytes) -> bool | None:
    """Verify a hex or base32 ``algorithm:value`` digest; ``None`` if missing or unsupported."""
    label, _, expected = (labelled or "").lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().rstrip("=").lower()


def decode_response_text(
    response: Message, max_bytes: int | None = MAX_UNPACKED_BYTES
) -> str:
    """Dechunk and decompress a response body, then decode it using its declared charset.

    Raises ``ValueError`` if a content or transfer encoding is unsupported or malformed, or if the
    body decompresses to more than ``max_bytes``. Invalid bytes become the replacement character.
    """
    body = response.body
    encodings = f"{response.get('Content-Encoding', '')},{response.get('Transfer-Encoding', '')}"
    for encoding in reversed(encodings.lower().replace(",", " ").split()):
        body = _decode_body(encoding, body, max_bytes)
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    if not body.startswith(codecs.BOM_UTF8):
        for charset in _declared_charsets(response, body):
            with suppress(LookupError, UnicodeError):
                return body.decode(charset, "replace").encode(errors="replace").decode()
    return body.decode("utf-8-sig", "replace")


def _declared_charsets(response: Message, body: bytes) -> Iterator[str]:
    """Yield charsets from the Content-Type header, then from all meta tags in the HTML head."""
    yield from _CHARSET.findall(response.get("Content-Type", ""))
    for tag in _HEAD_MARKUP.finditer(body):
        if tag["end"]:
            return
        yield from _CHARSET.findall((tag["meta"] or b"").decode("latin-1"))


def _block_length(record: Message) -> int:
    if not record.first_line.startswith("WARC/"):
        raise ValueError("not a WARC record")
    length = record.get("Content-Length", "")
    if not length.isdecimal():
        raise ValueError("the record has no valid Content-Length")
    return int(length)


def _decode_body(encoding: str, body: bytes, max_bytes: int | None) -> bytes:
    if encoding == "identity":
        return body
    if encoding == "chunked":
        stream, chunks = io.BytesIO(body), []
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(min(abs(size), len(body))))
            stream.readline()
        return b"".join(chunks)
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Servers may send deflate data with a gzip header, a zlib header or no header.
        for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            decompressor = zlib.decompressobj(window_bits)
            with suppress(zlib.error):
                decompressed = decompressor.decompress(
                    body, max_bytes + 1 if max_bytes else 0
                )
                if max_bytes and len(decompressed) > max_bytes:
                    raise ValueError(f"the body unpacks to more than {max_bytes} bytes")
                if decompressor.eof:
                    return decompressed
    raise ValueError(f"cannot undo the coding {encoding}")
