"""Read and write individual WARC records (ISO 28500), uncompressed or one per gzip member."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

WARC_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_VERSION_PATTERN = re.compile(rb"WARC/1\.\d\r\n")
_HEADER_FIELD_PATTERN = re.compile(rb"(?:([!-9;-~]+):|[ \t])([^\r\n]*)\r\n")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\n(?i:content-type:[ \t]*application/http)[; \t\r]"
)
_HTTP_HEADERS_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_GZIP_WBITS = 31
_READ_BYTES = 8_192


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def open_archive(uri: str, buffer_bytes: int) -> BinaryIO:
    """Open the file as a buffered, seekable stream. Seeks within the buffer do not hit storage."""
    filesystem, path = resolve_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path), buffer_bytes)


def is_compressed(uri: str) -> bool:
    return uri.endswith(".gz")


def compress_gzip_member(record: bytes, level: int) -> bytes:
    return zlib.compress(record, level, _GZIP_WBITS)


def skip_record(stream: BinaryIO, compressed: bool, file_bytes: int) -> bool:
    """Skip the candidate record at the current position without loading it into memory.

    Returns False if no record starts there.
    """
    if not compressed:
        length = _skip_header(stream)
        if length is None or stream.tell() + length > file_bytes:
            return False
        stream.seek(length, io.SEEK_CUR)
        return stream.read(len(BLANK_LINE)) == BLANK_LINE
    prefix = b""
    try:
        for chunk in _inflate(stream):
            prefix = (prefix + chunk[: len(WARC_MAGIC)])[: len(WARC_MAGIC)]
            if not WARC_MAGIC.startswith(prefix):
                return False
    except (zlib.error, EOFError):
        return False
    return prefix == WARC_MAGIC


def read_record(stream: BinaryIO, compressed: bool) -> tuple[bytes, bytes]:
    """Read a record's header and content block. The stream must be at a record boundary."""
    if compressed:
        stream = io.BytesIO(b"".join(_inflate(stream)))
    start = stream.tell()
    length = _skip_header(stream)
    header_bytes = stream.tell() - start
    stream.seek(start)
    header = stream.read(header_bytes)
    block = stream.read(length)
    if stream.read(-1 if compressed else len(BLANK_LINE)) != BLANK_LINE:
        raise ValueError(
            "a gzip member of a WARC file must hold exactly one whole record"
        )
    return header, block


def split_block(header: bytes, block: bytes) -> tuple[str | None, bytes]:
    """Split a content block into HTTP headers (None for non-HTTP content types) and payload.

    Archives store messages verbatim, and some servers use bare LF line endings.
    """
    if not _HTTP_CONTENT_TYPE_PATTERN.search(header):
        return None, block
    http_headers, *body = _HTTP_HEADERS_END_PATTERN.split(block, maxsplit=1)
    return http_headers.decode("latin-1"), b"".join(body)


def _skip_header(stream: BinaryIO) -> int | None:
    """Skip a WARC header and return its Content-Length, or None if the header is malformed."""
    if not _VERSION_PATTERN.fullmatch(stream.readline(len(WARC_MAGIC) + 3)):
        return None
    length = None
    while field := _HEADER_FIELD_PATTERN.fullmatch(line := stream.readline()):
        if (field[1] or b"").lower() == b"content-length":
            digits = field[2].strip()
            length = int(digits) if digits.isdigit() and len(digits) < 20 else None
    return length if line == b"\r\n" else None


def _inflate(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, leaving the stream at the end of the member."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (data := stream.read(_READ_BYTES)):
            raise EOFError("the file ends inside a gzip member")
        yield decompressor.decompress(data)
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
