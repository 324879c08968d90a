"""Task-level WARC file I/O: rewriting an archive record by record and reading single records.

Files are opened through Arrow, which supports local and mounted disks, HDFS, S3 and GCS.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from oddbeat.errors import OddbeatError

BLANK_LINE = b"\r\n\r\n"
INDEX_SUFFIX = ".idx"

_BUFFER_BYTES = 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INDEXED_FIELDS = {"record_type": b"warc-type", "url": b"warc-target-uri"}


class DamagedArchiveError(OddbeatError, ValueError):
    """Raised when an archive contains a malformed or truncated WARC record."""


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _locate(uri)
    return file_system.open_input_file(path)


def records(stream: BinaryIO) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Yield the header fields (keyed by lowercase name) and raw bytes of each record."""
    while line := stream.readline(_BUFFER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise DamagedArchiveError("a record does not begin with a WARC version")
        lines, fields = [line], {}
        while (line := stream.readline()).strip():
            lines.append(line)
            name, _, value = line.partition(b":")
            fields[name.lower()] = value.strip()
        if not (
            line and re.fullmatch(rb"\d{1,18}", fields.get(b"content-length", b""))
        ):
            raise DamagedArchiveError(
                "a record header is cut off or has no Content-Length"
            )
        block = _read_exactly(stream, int(fields[b"content-length"]))
        yield fields, b"".join([*lines, line, *block, BLANK_LINE])


def normalise_archive(source: str, output_dir: str, level: int) -> dict:
    """Decompress ``source`` once, writing a gzip member and an index line for each record.

    The output name is derived from the source and files appear only when complete, so task
    retries are idempotent. Returns a summary, with ``error`` set if the source is corrupt.
    """
    stem = re.sub(r"(\.warc|\.txt)?(\.gz)?$", "", source.rpartition("/")[2])
    archive = f"{output_dir}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:12]}.warc.gz"
    summary = {
        "source": source,
        "archive": archive,
        "records": 0,
        "bytes": 0,
        "error": None,
    }
    with _open_atomic_output(archive + INDEX_SUFFIX) as index_file, _open_atomic_output(
        archive
    ) as warc_file:
        try:
            for fields, record in _iter_archive_records(source):
                member = zlib.compress(record, level, _GZIP_WBITS)
                entry = {"offset": summary["bytes"], "length": len(member)} | {
                    column: fields[name].decode(errors="replace")
                    for column, name in _INDEXED_FIELDS.items()
                    if name in fields
                }
                warc_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                summary["records"] += 1
                summary["bytes"] += len(member)
        except (DamagedArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            summary["error"] = str(exc)
    return summary


def read_member(archive: pa.NativeFile, offset: int, length: int) -> dict:
    """Read one record and return its WARC header, HTTP header (if any) and payload."""
    record = zlib.decompress(archive.read_at(length, offset), _GZIP_WBITS)
    warc_header, payload = _split_header(record.removesuffix(BLANK_LINE))
    http_header = None
    if re.search(r"(?im)^content-type:\s*application/http", warc_header):
        http_header, payload = _split_header(payload)
    return {"warc_header": warc_header, "http_header": http_header, "payload": payload}


def _iter_archive_records(uri: str) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    with io.BufferedReader(open_file(uri), _BUFFER_BYTES) as raw:
        is_compressed = raw.peek().startswith(_GZIP_MAGIC)
        yield from records(
            gzip.GzipFile(fileobj=raw, mode="rb") if is_compressed else raw
        )


def _read_exactly(stream: BinaryIO, size: int) -> Iterator[bytes]:
    """Yield ``size`` bytes in chunks, so that a corrupt length cannot trigger a huge allocation."""
    while size:
        if not (chunk := stream.read(min(size, _BUFFER_BYTES))):
            raise DamagedArchiveError("the last record is cut off")
        size -= len(chunk)
        yield chunk


def _split_header(message: bytes) -> tuple[str, bytes]:
    header, *body = re.split(rb"\r?\n\r?\n", message, maxsplit=1)
    return header.decode(errors="replace"), b"".join(body)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    file_system, path = _locate(uri)
    temp_path = f"{path.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@"))
