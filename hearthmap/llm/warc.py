"""Write pages to WARC files (ISO 28500) and index WARC files as hashed segments.

A segment is either a record (uncompressed or a single gzip member) or an unparseable byte range.
Segments cover every byte of a file exactly once, so any corruption is reflected in their digests.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from itertools import batched, groupby
from os import PathLike
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthmap.functions import sql
from hearthmap.llm.arrays import rebatch_by_bytes
from hearthmap.llm.corpus import sanitize_text
from hearthmap.sources.files import Location

_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_HEADER_FIELD = re.compile(
    rb"\n(content-length|warc-record-id|warc-target-uri|warc-block-digest):[ \t]*([^\r\n]*)",
    re.IGNORECASE,
)
_START_BYTES = 10
_TYPICAL_HEADER_BYTES = 512
_MAX_HEADER_BYTES = 64 << 10
_CHUNK_BYTES = 16 << 10
_READ_AHEAD_BYTES = 8 << 20
_SEGMENT_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "is_sound": pa.bool_(),
        "record_id": pa.string(),
        "uri": pa.string(),
    }
)

# read(offset, length) returns up to `length` bytes of a file, starting at `offset`.
Reader = Callable[[int, int], bytes]


class Segment(NamedTuple):
    """A byte range and its SHA-256. `is_sound` is true for a record unless its checksum fails."""

    offset: int
    length: int
    digest: bytes
    is_sound: bool = False
    record_id: str | None = None
    uri: str | None = None


def pack_pages(
    pages_df: DataFrame,
    date: str,
    target_file_bytes: int = 16 << 20,
    compress: bool = False,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Pack pages into WARC files of about `target_file_bytes`, returned as (file, content) rows.

    Each page becomes a resource record. `date` is the capture time, e.g. `2025-01-31T00:00:00Z`.
    Null URLs and pages are stored as empty values, and rows are deduplicated. The output is
    byte-for-byte deterministic.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_bytes(batches, "html")
            for row in batch.to_pylist()
        )
        for file_index, file_rows in groupby(rows, lambda row: row["file"]):
            records = (
                _build_record(row["url"], row["html"], date) for row in file_rows
            )
            if compress:
                records = (zlib.compress(record, wbits=31) for record in records)
            file_name = f"pages-{file_index:05}.warc" + ".gz" * compress
            yield pa.record_batch({"file": [file_name], "content": [b"".join(records)]})

    sanitized_df = pages_df.select(
        sanitize_text(url_column).alias("url"),
        sanitize_text(html_column).cast("binary").alias("html"),
    )
    ((total_bytes,),) = sanitized_df.selectExpr(
        f"sum(length(html) + {_TYPICAL_HEADER_BYTES})"
    ).collect()
    return (
        sanitized_df.withColumn(
            "file", F.pmod(F.xxhash64("*"), (total_bytes or 0) // target_file_bytes + 1)
        )
        .repartition("file")
        .distinct()
        .sortWithinPartitions("file", "url", "html")
        .mapInArrow(pack_partition, "file string, content binary")
    )


def index_contents(files_df: DataFrame) -> DataFrame:
    """Return the segments of WARC files given as (replica, file, content) rows.

    Null names and content are treated as empty. An empty file produces one zero-length segment.
    """

    def open_file(row: dict) -> tuple[Reader, int]:
        content = row["content"] or b""
        return lambda offset, length: content[offset : offset + length], len(content)

    key_columns = [sanitize_text(name).alias(name) for name in ("replica", "file")]
    return _index_files(files_df.select(*key_columns, "content"), open_file)


def index_folders(
    spark: SparkSession, folders: Mapping[str, str | PathLike]
) -> DataFrame:
    """Return the segments of all WARC files under each replica's folder, keyed by relative path.

    Tasks stream the files through a small buffer. Any file system supported by PyArrow works.
    """

    def list_files(replica: str, folder: str | PathLike) -> DataFrame:
        root = Location(spark, folder).qualified()
        return (
            spark.read.format("binaryFile")
            .options(pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True)
            .load(root)
            .selectExpr(
                f"{sql.text(replica)} AS replica",
                f"substr(path, {len(root) + 2}) AS file",
                "_metadata.file_path AS uri",
                "length",
            )
        )

    def open_file(row: dict) -> tuple[Reader, int]:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(row["uri"])
        return _BufferedReader(filesystem.open_input_file(path)), row["length"]

    listing_dfs = map(list_files, folders, folders.values())
    return _index_files(reduce(DataFrame.union, listing_dfs), open_file)


def segments(read: Reader, size: int) -> Iterator[Segment]:
    """Split a file into segments, resuming at the next parseable record after corrupt data."""
    last_end = offset = 0
    while offset < size:
        if record := _read_uncompressed_record(read, offset, size) or _read_gzip_member(
            read, offset, size
        ):
            if last_end < offset:
                yield Segment(
                    last_end,
                    offset - last_end,
                    _hash_byte_range(read, last_end, offset),
                )
            yield record
            last_end = offset = offset + record.length
        else:
            start_match = _RECORD_START.search(
                read(offset + 1, _CHUNK_BYTES + _START_BYTES)
            )
            offset += 1 + (start_match.start() if start_match else _CHUNK_BYTES)
    if last_end < size or not size:
        yield Segment(last_end, size - last_end, _hash_byte_range(read, last_end, size))


class _BufferedReader:
    """A `Reader` with a read-ahead buffer, since remote storage performs best with large reads."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.start, self.held = file, 0, b""

    def __call__(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self.file.size())
        if offset < self.start or end > self.start + len(self.held):
            self.start, self.held = offset, self.file.read_at(_READ_AHEAD_BYTES, offset)
        return self.held[offset - self.start : end - self.start]


def _index_files(
    files_df: DataFrame, open_file: Callable[[dict], tuple[Reader, int]]
) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        segment_rows = (
            (row["replica"], row["file"], *segment)
            for row in rows
            for segment in segments(*open_file(row))
        )
        for chunk in batched(segment_rows, 10_000):
            yield pa.record_batch(list(zip(*chunk)), schema=_SEGMENT_SCHEMA)

    return files_df.mapInArrow(index_partition, from_arrow_schema(_SEGMENT_SCHEMA))


def _build_record(url: str, html: bytes, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    uri = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {date} {digest}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Block-Digest: sha1:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(html)}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + html + _BLANK_LINE


def _read_uncompressed_record(read: Reader, offset: int, size: int) -> Segment | None:
    prefix = read(offset, 2 * _TYPICAL_HEADER_BYTES)
    fields, header_length = _parse_header(
        prefix if _BLANK_LINE in prefix else read(offset, _MAX_HEADER_BYTES)
    )
    length = fields.get("content-length", "")
    if not (length.isdecimal() and len(length) < 20):
        return None
    block_start = offset + header_length
    block_end = offset + header_length + int(length)
    if block_end > size or read(block_end, len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    algorithm, _, expected = fields.get("warc-block-digest", "").lower().partition(":")
    is_valid = True
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = _hash_byte_range(read, block_start, block_end, algorithm)
        encoded_digests = actual.hex(), base64.b32encode(
            actual
        ).decode().lower().rstrip("=")
        is_valid = expected.rstrip("=") in encoded_digests
    return _build_segment(read, offset, block_end + len(_BLANK_LINE), is_valid, fields)


def _read_gzip_member(read: Reader, offset: int, size: int) -> Segment | None:
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    end = offset
    try:
        while not decompressor.eof and end < size:
            chunk = read(end, _CHUNK_BYTES)
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
            end += len(chunk) - len(decompressor.unused_data)
    except zlib.error:
        return None
    fields, _ = _parse_header(prefix)
    return (
        _build_segment(read, offset, end, True, fields)
        if decompressor.eof and fields
        else None
    )


def _build_segment(
    read: Reader, start: int, end: int, is_valid: bool, fields: dict[str, str]
) -> Segment:
    identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
    return Segment(
        start, end - start, _hash_byte_range(read, start, end), is_valid, *identifiers
    )


def _parse_header(data: bytes) -> tuple[dict[str, str], int]:
    """Return the fields used by the audit and the header length, or `({}, 0)` if not a header."""
    end = data.find(_BLANK_LINE)
    if end < 0 or not data.startswith(b"WARC/1."):
        return {}, 0
    fields = {
        name.decode().lower(): value.decode(errors="replace").strip()
        for name, value in _HEADER_FIELD.findall(data, 0, end)
    }
    return fields, end + len(_BLANK_LINE)


def _hash_byte_range(
    read: Reader, start: int, end: int, algorithm: str = "sha256"
) -> bytes:
    hasher = hashlib.new(algorithm)
    for offset in range(start, end, _CHUNK_BYTES):
        hasher.update(read(offset, min(_CHUNK_BYTES, end - offset)))
    return hasher.digest()
