"""Serialize and parse WARC records (ISO 28500), either uncompressed or as gzip members."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELD = re.compile(rb"([!-9;-~]+):([^\r\n]*)\r\n")
_LENGTH = re.compile("[0-9]{1,18}")
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 8_192


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


def digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, following WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: str,
    revisits: int | None,
    date: str,
    compress: bool,
) -> bytes:
    """Build a response, or a revisit of page ``revisits``. ``content`` is the payload's hash."""
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, content),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if revisits is None:
        block += payload
    else:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(revisits, content)
    fields["Content-Length"] = len(block)
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join([_VERSIONS[-1], header.encode(), b"\r\n", block, _BLANK_LINE])
    return zlib.compress(record, 1, _GZIP_WINDOW) if compress else record


def _record_id(page_id: int | None, content_hash: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}.{content_hash}').urn}>"


class ArchiveReader:
    """Random-access reader for the records of an open WARC file."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._gzipped = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self._size = stream.seek(0, io.SEEK_END)

    def magic_places(self, start: int, end: int) -> list[int]:
        """Return the offsets in ``[start, end)`` where a record's magic bytes begin."""
        magic = _GZIP_MAGIC if self._gzipped else _PLAIN_MAGIC
        self._stream.seek(start)
        data = self._stream.read(end - start + len(magic) - 1)
        return [start + match.start() for match in re.finditer(re.escape(magic), data)]

    def successor(self, offset: int) -> int:
        """Return the offset following the record at ``offset``, without retaining its block."""
        self._stream.seek(offset)
        if self._gzipped:
            for _ in self._inflate():
                pass
            return self._stream.tell()
        length = int(_read_header(self._stream)["content-length"])
        return self._stream.tell() + length + len(_BLANK_LINE)

    def record(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        """Return a record's headers (lowercase keys), its payload and the next record's offset."""
        self._stream.seek(offset)
        source, size = self._stream, self._size
        if self._gzipped:
            member = b"".join(self._inflate())
            source, size = io.BytesIO(member), len(member)
        fields = _read_header(source)
        block = source.read(min(int(fields["content-length"]), size))
        if source.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise InvalidRecordError("the block does not end where its length says")
        if self._gzipped and source.read(1):
            raise InvalidRecordError("a gzip member holds more than one record")
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(_BLANK_LINE)[2]
        return fields, block, self._stream.tell()

    def _inflate(self) -> Iterator[bytes]:
        """Yield the decompressed chunks of one gzip member, leaving the stream just after it."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        while not decompressor.eof:
            if not (data := self._stream.read(_READ_BYTES)):
                raise InvalidRecordError("the file ends inside a gzip member")
            try:
                yield decompressor.decompress(data)
            except zlib.error as exc:
                raise InvalidRecordError(str(exc)) from None
        self._stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _read_header(stream: BinaryIO) -> dict[str, str]:
    if stream.read(len(_VERSIONS[0])) not in _VERSIONS:
        raise InvalidRecordError("no version line")
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if match := _FIELD.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            raise InvalidRecordError("a header line is not a field")
    if not _LENGTH.fullmatch(fields.get("content-length", "")):
        raise InvalidRecordError("no content length")
    return fields
