"""Write WARC files (ISO 28500) and scan possibly corrupt ones for records."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from boreline.sources.files import Location
from boreline.sources.scratch import write_snapshot

# Magic bytes of a plain record and of a per-record gzip member, and the terminator of a header or content block.
_PLAIN_START = b"WARC/1."
_GZIP_START = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD = re.compile(r"\r\n([\w-]+):[ \t]*([^\r\n]*)")
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 13


@dataclass(frozen=True)
class Extent:
    """A contiguous byte range of a file: either one record with its header ``fields``, or unreadable bytes with none.

    A record is ``sound`` unless its content block does not match the digest declared in its header.
    """

    offset: int
    length: int
    sha256: bytes
    sound: bool
    fields: dict[str, str]


def write_archives(
    pages: DataFrame, output_dir: str, fetched_at: datetime, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write each row's ``html`` as a gzipped resource record, into files of about ``file_bytes``.

    Returns ``file``, ``path``, ``size`` and ``records`` per file. ``fetched_at`` is in UTC. Null ``html`` is
    written as an empty record and a null ``url`` as ``about:blank``. Record ids are derived from ``page_id``
    and ``url``. Each file is written to a temporary path and renamed once complete, so task retries are
    idempotent.
    """
    if Location(pages.sparkSession, output_dir).names():
        raise FileExistsError(
            f"{output_dir} is not empty, and archives are never overwritten"
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        members = (
            gzip.compress(
                serialize_record(*(value.as_py() for value in row), fetched_at),
                3,
                mtime=0,
            )
            for row in rows
        )
        fs, base_path = FileSystem.from_uri(output_dir)
        fs.create_dir(base_path)
        task_context = TaskContext.get()
        for file_index, first_member in enumerate(members):
            file_name = (
                f"part-{task_context.partitionId():05d}-{file_index:04d}.warc.gz"
            )
            record_count = 1
            temp_path = f"{base_path}/_{file_name}.{task_context.taskAttemptId()}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as sink:
                size = sink.write(first_member)
                while size < file_bytes and (member := next(members, None)):
                    size, record_count = size + sink.write(member), record_count + 1
            fs.move(temp_path, f"{base_path}/{file_name}")
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "path": [f"{output_dir}/{file_name}"],
                    "size": [size],
                    "records": [record_count],
                }
            )

    rows = pages.select(
        col("page_id").cast("string"),
        make_valid_utf8("url"),
        col("html").cast("binary"),
    )
    return write_snapshot(
        rows.mapInArrow(
            write_partition, "file string, path string, size long, records long"
        )
    ).frame


def serialize_record(
    page_id: str | None, url: str | None, content: bytes | None, fetched_at: datetime
) -> bytes:
    """Serialize a page as an uncompressed WARC resource record."""
    content = content or b""
    target_uri = quote(url or "about:blank", _URI_PUNCTUATION)
    header_lines = [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri}').urn}>",
        f"WARC-Date: {fetched_at:%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {target_uri}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(content).hexdigest()}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(content)}",
    ]
    return b"".join(
        ["\r\n".join(header_lines).encode(), _BLANK_LINE, content, _BLANK_LINE]
    )


def open_archive(path: str) -> BinaryIO:
    """Open an archive for reading from a local path, an HDFS URI or an object store URI."""
    fs, fs_path = FileSystem.from_uri(path)
    return io.BufferedReader(fs.open_input_file(fs_path), 1 << 20)


def iter_extents(
    source: BinaryIO, is_gzip: bool, start: int = 0, end: int | None = None
) -> Iterator[Extent]:
    """Yield the records that start in ``[start, end)``, plus unreadable ranges after them or at the start of the file.

    The extents of adjacent splits therefore cover the whole file. Content is streamed, so nothing larger
    than a header is held in memory.
    """
    file_size = source.seek(0, io.SEEK_END)
    end = file_size if end is None else end
    prev_end = None if start else 0
    search_from = start
    while True:
        offset = _find_marker(
            source,
            _GZIP_START if is_gzip else _PLAIN_START,
            search_from,
            end if prev_end is None else file_size,
        )
        record = None if offset is None else _read_record(source, is_gzip, offset)
        if offset is not None and record is None:
            search_from = offset + 1
            continue
        gap_end = file_size if offset is None else offset
        if prev_end is not None and prev_end < gap_end:
            yield Extent(
                prev_end,
                gap_end - prev_end,
                _sha256(source, prev_end, gap_end),
                False,
                {},
            )
        if offset is None or offset >= end:
            return
        prev_end, is_valid, fields = record
        yield Extent(
            offset,
            prev_end - offset,
            _sha256(source, offset, prev_end),
            is_valid,
            fields,
        )
        search_from = prev_end


def _find_marker(source: BinaryIO, marker: bytes, start: int, end: int) -> int | None:
    """Return the first offset in ``[start, end)`` at which ``marker`` starts, or None if there is none."""
    for offset in range(start, end, _READ_BYTES):
        source.seek(offset)
        match_index = source.read(
            min(_READ_BYTES, end - offset) + len(marker) - 1
        ).find(marker)
        if match_index >= 0:
            return offset + match_index
    return None


def _read_record(
    source: BinaryIO, is_gzip: bool, offset: int
) -> tuple[int, bool, dict[str, str]] | None:
    """Parse the record at ``offset`` and return ``(end_offset, is_valid, fields)``, or None if it is unreadable."""
    source.seek(offset)
    chunks = (
        _inflate(source) if is_gzip else iter(lambda: source.read(_READ_BYTES), b"")
    )
    try:
        data = b""
        while _BLANK_LINE not in data and len(data) < _MAX_HEADER_BYTES:
            data += next(chunks)
        header, data = data.split(_BLANK_LINE, 1)
        fields = {
            name.lower(): value.strip()
            for name, value in _HEADER_FIELD.findall(header.decode(errors="replace"))
        }
        algorithm, _, expected_digest = fields.get("warc-block-digest", "").partition(
            ":"
        )
        hasher = (
            hashlib.new(algorithm)
            if algorithm in ("md5", "sha1", "sha256", "sha512")
            else None
        )

        content_length = remaining = int(fields["content-length"])
        while remaining > 0:
            data = data or next(chunks)
            block, data = data[:remaining], data[remaining:]
            remaining -= len(block)
            if hasher:
                hasher.update(block)
        while (
            len(data) <= len(_BLANK_LINE) and (chunk := next(chunks, None)) is not None
        ):
            data += chunk
    except (EOFError, KeyError, StopIteration, ValueError, zlib.error):
        return None
    if (
        not header.startswith(_PLAIN_START)
        or content_length < 0
        or (data if is_gzip else data[:4]) != _BLANK_LINE
    ):
        return None
    is_valid = (
        not hasher
        or expected_digest.lower() == hasher.hexdigest()
        or _is_base32_of(expected_digest, hasher.digest())
    )
    return (
        (
            source.tell()
            if is_gzip
            else offset + len(header) + content_length + 2 * len(_BLANK_LINE)
        ),
        is_valid,
        fields,
    )


def _inflate(source: BinaryIO) -> Iterator[bytes]:
    """Yield the decompressed chunks of one gzip member, leaving ``source`` positioned at the end of the member."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while not decompressor.eof:
        if not (compressed := source.read(_READ_BYTES)):
            raise EOFError
        yield decompressor.decompress(compressed)
    source.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _is_base32_of(encoded: str, digest: bytes) -> bool:
    return encoded.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


def _sha256(source: BinaryIO, start: int, end: int) -> bytes:
    hasher = hashlib.sha256()
    source.seek(start)
    for offset in range(start, end, 1 << 20):
        hasher.update(source.read(min(1 << 20, end - offset)))
    return hasher.digest()
