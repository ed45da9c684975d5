"""Records of ARC (versions 1 and 2) and WARC 1.1 files, read and written one at a time."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from uuid import uuid4

from pyarrow import fs

# The header line of a record in each ARC version. Old crawlers left spaces in URLs and types.
_ARC_COMMON_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
)
_ARC_HEADERS = {
    b"1": re.compile(_ARC_COMMON_FIELDS + rb" (?P<length>\d+)\r?\n"),
    b"2": re.compile(
        _ARC_COMMON_FIELDS + rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+)"
        rb" (?P<offset>\d+) (?P<file_name>\S+) (?P<length>\d+)\r?\n"
    ),
}
_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n|\Z")
_READ_BYTES = 1 << 20


class DamagedArchiveError(ValueError):
    """The rest of a file is not in the format of its archive."""


class ArcRecord(NamedTuple):
    """The named fields of a header line, and the bytes that follow it."""

    header: dict[str, str]
    block: bytes

    @property
    def truncated(self) -> bool:
        return len(self.block) < int(self.header["length"])


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """The records of an ARC file, starting with its version block.

    Only declared lengths separate records, so a block may hold anything. The last block may be cut
    short. A line that should be a header but is none raises a ValueError.
    """
    pattern = None
    for line in stream:
        if line.isspace():
            continue
        opening = b""
        if line.startswith(b"filedesc:"):
            opening = stream.readline()
            pattern = _ARC_HEADERS.get(opening.partition(b" ")[0])
        if not pattern or not (found := pattern.fullmatch(line)):
            raise ValueError(
                f"not an ARC header line of version 1 or 2: {line[:200]!r}"
            )
        header = {
            name: value.decode("latin-1") for name, value in found.groupdict().items()
        }
        yield ArcRecord(
            header, opening + _read_up_to(stream, int(header["length"]) - len(opening))
        )


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, with names in lower case, and the block of each record of a WARC file."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:200]!r}")
        head = [line]
        while head[-1].strip():
            head.append(stream.readline())
        fields = named_fields(b"".join(head))
        block = _read_up_to(stream, length := int(fields.get("content-length", "")))
        if len(block) < length:
            raise ValueError(
                f"the file ends inside record {fields.get('warc-record-id')}"
            )
        yield fields, block


def warc_member(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own. Fields without a value are left out."""
    described = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}\r\n" for name, value in described.items() if value is not None
    ]
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % ("".join(lines).encode(), block)
    return gzip.compress(record, compresslevel=4, mtime=0)


def sha1_label(content: bytes) -> str:
    """A digest as WARC files write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response with its blank line, and the payload."""
    end = _END_OF_HTTP_HEAD.search(block).end() if block.startswith(b"HTTP/") else 0
    return block[:end], block[end:]


def named_fields(head: bytes) -> dict[str, str]:
    """The `Name: value` lines after the first line of a head, with names in lower case."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in lines if colon
    }


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Stream a plain or gzipped file from inside a task. Errors in its content name the file."""
    file_system, location = _resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_stream(location, None), _READ_BYTES
    ) as stream:
        try:
            yield (
                gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise DamagedArchiveError(f"{path}: {error}") from error


@contextmanager
def create_archive(path: str) -> Iterator[BinaryIO]:
    """Write a file that appears only once it is whole, so a task can be lost or run twice."""
    file_system, location = _resolve_filesystem(path)
    draft = f"{location.rpartition('/')[0]}/.{uuid4().hex}.open"
    with file_system.open_output_stream(draft, None, _READ_BYTES) as stream:
        yield stream
    file_system.move(draft, location)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read in steps, so that a wrong length cannot allocate more than the file holds."""
    parts = []
    while length > 0 and (part := stream.read(min(length, _READ_BYTES))):
        parts.append(part)
        length -= len(part)
    return b"".join(parts)
