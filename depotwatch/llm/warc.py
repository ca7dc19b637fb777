"""Read WARC files, uncompressed or with one gzip member per record, into record offsets and digests.

The reader is designed for audits, so it tolerates corrupt data: every byte of a file belongs to exactly one entry,
and bytes that cannot be parsed as a record form a separate entry that ends where the next record starts.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, substr
from pyspark.sql.pandas.types import from_arrow_schema

from depotwatch.llm.workers import ship_library
from depotwatch.operators.rows import union_all
from depotwatch.storage.folders import Folder
from depotwatch.storage.tables import materialize

RANGE_BYTES = 1 << 27
READ_BYTES = 1 << 22
SEARCH_BYTES = 1 << 16
HEADER_BYTES = 1 << 16
INFLATE_BYTES = 1 << 13
ROWS_PER_BATCH = 1 << 13

# Magic bytes of a WARC record and a gzip member, and the delimiter that ends a record's header and content block.
WARC_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_MAGIC_PATTERN = re.compile(re.escape(WARC_MAGIC) + b"|" + re.escape(GZIP_MAGIC))
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?:\r\n|\Z)", re.IGNORECASE
)
_TARGET_URI = re.compile(rb"\r\nwarc-target-uri:[ \t]*([^\r\n]*)", re.IGNORECASE)
_ENTRY_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "readable": pa.bool_(),
        "target_uri": pa.string(),
    }
)


class Entry(NamedTuple):
    """A byte range of a file with the SHA-256 of its raw bytes. A ``readable`` entry is one complete record."""

    offset: int
    length: int
    digest: bytes
    readable: bool
    target_uri: str | None


class _Archive(NamedTuple):
    replica: str
    name: str
    path: str
    size: int

    def open(self) -> pa.NativeFile:
        filesystem, path = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", self.path), safe=":/@")
        )
        return filesystem.open_input_file(path)

    def can_open(self) -> bool:
        try:
            with self.open() as file:
                return file.size() == self.size
        except (OSError, pa.ArrowException):
            return False


class _BufferedFileView:
    """A view of an open file that supports slicing like bytes. Only the most recent read is buffered in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._start = 0
        self._held = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._start or stop > self._start + len(self._held):
            self._file.seek(start)
            self._start, self._held = start, self._file.read(
                max(stop - start, READ_BYTES)
            )
        return self._held[start - self._start : stop - self._start]


Content = bytes | _BufferedFileView


def read_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    pattern: str = "*.warc*",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return one row per :class:`Entry` in every file matching ``pattern`` under each replica's folder.

    ``replicas`` maps replica names to folders. Each row also has the ``replica`` name and the file's relative path as
    ``archive``. Files larger than ``range_bytes`` are streamed in byte ranges of that size, one per task, and produce
    the same rows as a whole-file read.

    Spark has no byte-range reader, so executors open large files through Arrow. If Arrow cannot access the storage,
    tasks load whole files into memory, and files over 2 GiB fail.
    """
    if range_bytes < 1:
        raise ValueError("range_bytes must be at least 1")

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, archive, content in zip(*batch.columns, strict=True):
                rows = [
                    (replica.as_py(), archive.as_py(), *entry)
                    for entry in iter_entries(content.as_py())
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_ENTRY_SCHEMA))
                )

    def load_files(replica: str, path: str) -> DataFrame:
        files_df = spark.read.load(
            path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
        )
        root = (Folder(spark, path) / "any").parent.path.rstrip("/")
        relative_path = substr("path", lit(len(root) + 2))
        files_df = files_df.withColumns(
            {"replica": lit(replica), "archive": relative_path}
        )
        large_files = (
            files_df.where(col("length") > range_bytes)
            .select("archive", "path", "length")
            .collect()
        )
        archives = [
            _Archive(replica, name, Folder(spark, file).resolved().path, size)
            for name, file, size in large_files
        ]
        if archives and all(
            spark.sparkContext.parallelize(archives).map(_Archive.can_open).collect()
        ):
            archives_to_split.extend(archives)
            files_df = files_df.where(col("length") <= range_bytes)
        return files_df.select("replica", "archive", "content")

    ship_library(spark)
    archives_to_split: list[_Archive] = []
    entries_df = union_all(
        [load_files(*replica) for replica in replicas.items()]
    ).mapInArrow(parse_files, from_arrow_schema(_ENTRY_SCHEMA))
    return (
        entries_df.unionByName(_read_in_ranges(spark, archives_to_split, range_bytes))
        if archives_to_split
        else entries_df
    )


def iter_entries(
    content: Content, start: int = 0, stop: int | None = None
) -> Iterator[Entry]:
    """Yield, in file order, the records that start in ``[start, stop)`` and any corrupt byte ranges that follow them.

    Corrupt bytes before the file's first record are only included when ``start`` is 0.
    """
    stop = len(content) if stop is None else min(stop, len(content))
    if start and (start := _find_next_record(content, start, stop)) == stop:
        return
    while start < len(content):
        record = _parse_record_at(content, start)
        if record and start >= stop:
            return
        end, header = record or (
            _find_next_record(content, start + 1, len(content)),
            None,
        )
        uri = _TARGET_URI.search(header or b"")
        digest = hashlib.sha256()
        for offset in range(start, end, READ_BYTES):
            digest.update(content[offset : min(offset + READ_BYTES, end)])
        yield Entry(
            start,
            end - start,
            digest.digest(),
            header is not None,
            uri and uri[1].decode(errors="replace"),
        )
        start = end


def _read_in_ranges(
    spark: SparkSession, archives: list[_Archive], range_bytes: int
) -> DataFrame:
    """Read archives in parallel byte ranges and return the same entries as a sequential read.

    The first record found in a range may be embedded in another record's content block. A scan is therefore valid
    only if it starts where the previous one ended; otherwise its range is rescanned from that offset. Only the start
    and end offsets of each scan are collected to the driver.
    """
    pending = [
        (archive, start)
        for archive in archives
        for start in range(0, archive.size, range_bytes)
    ]
    scan_ids, scans, range_ends, scan_dfs = {}, {}, {}, []
    while pending:
        if any(task in scan_ids for task in pending):
            raise OSError("an archive changed while it was being read")
        tasks = dict(enumerate(pending, len(scan_ids)))
        scan_ids |= {task: scan_id for scan_id, task in tasks.items()}
        scan_dfs.append(materialize(_scan_ranges(spark, tasks, range_bytes)))
        bounds_df = (
            scan_dfs[-1]
            .groupBy("scan")
            .agg(F.min("offset"), F.max(col("offset") + col("length")))
        )
        for scan_id, start_offset, end_offset in bounds_df.collect():
            scans[tasks[scan_id][0], start_offset] = scan_id, end_offset
            range_ends[tasks[scan_id][0], start_offset // range_bytes] = end_offset
        pending, valid_scans = [], []
        for archive in archives:
            offset = 0
            while offset < archive.size:
                if (archive, offset) in scans:
                    scan_id, offset = scans[archive, offset]
                    valid_scans.append((scan_id,))
                else:
                    # A misaligned scan usually ends at the right offset, so later ranges can be retried in the same pass.
                    pending.append((archive, offset))
                    offset = range_ends.get(
                        (archive, offset // range_bytes), archive.size
                    )
    return (
        union_all(scan_dfs)
        .join(broadcast(spark.createDataFrame(valid_scans, "scan bigint")), "scan")
        .drop("scan")
    )


def _scan_ranges(
    spark: SparkSession, tasks: dict[int, tuple[_Archive, int]], range_bytes: int
) -> DataFrame:
    """Return the entries from each task's offset to the end of its range, with its scan ID in the ``scan`` column."""
    schema = _ENTRY_SCHEMA.append(pa.field("scan", pa.int64()))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for scan_id in (
            scan_id for batch in batches for scan_id in batch["id"].to_pylist()
        ):
            archive, start = tasks[scan_id]
            with archive.open() as file:
                entries = iter_entries(
                    _BufferedFileView(file),
                    start,
                    (start // range_bytes + 1) * range_bytes,
                )
                while rows := [
                    (archive.replica, archive.name, *entry, scan_id)
                    for entry in islice(entries, ROWS_PER_BATCH)
                ]:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(schema))
                    )

    return spark.range(min(tasks), max(tasks) + 1, numPartitions=len(tasks)).mapInArrow(
        scan_partition, from_arrow_schema(schema)
    )


def _find_next_record(content: Content, start: int, stop: int) -> int:
    """Return the offset of the first record that starts in ``[start, stop)``, or ``stop`` if there is none."""
    for offset in range(start, stop, SEARCH_BYTES):
        end = min(offset + SEARCH_BYTES, stop)
        for match in _MAGIC_PATTERN.finditer(content[offset : end + len(WARC_MAGIC)]):
            if offset + match.start() < end and _parse_record_at(
                content, offset + match.start()
            ):
                return offset + match.start()
    return stop


def _parse_record_at(content: Content, start: int) -> tuple[int, bytes] | None:
    """Return the end offset and header of the record at ``start``, or None if no valid record starts there."""
    if _matches_at(content, start, GZIP_MAGIC):
        return _parse_gzip_member_at(content, start)
    header = _read_header_at(content, start)
    length_match = header and _CONTENT_LENGTH.search(header)
    if not length_match:
        return None
    block_end = start + len(header) + len(BLANK_LINE) + int(length_match[1])
    return (
        (block_end + len(BLANK_LINE), header)
        if _matches_at(content, block_end, BLANK_LINE)
        else None
    )


def _matches_at(content: Content, start: int, expected: bytes) -> bool:
    return content[start : start + len(expected)] == expected


def _read_header_at(content: Content, start: int) -> bytes | None:
    prefix = content[start : start + HEADER_BYTES]
    end = prefix.find(BLANK_LINE)
    return prefix[:end] if end >= 0 and prefix.startswith(WARC_MAGIC) else None


def _parse_gzip_member_at(content: Content, start: int) -> tuple[int, bytes] | None:
    """Return the end offset and WARC header of the gzip member at ``start``, or None if it is invalid.

    The member is decompressed in chunks to find its end, and only the first ``HEADER_BYTES`` of output are kept.
    """
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    prefix = b""
    end = start
    try:
        while not decompressor.eof and (chunk := content[end : end + INFLATE_BYTES]):
            prefix += decompressor.decompress(chunk)[: HEADER_BYTES - len(prefix)]
            end += len(chunk)
    except zlib.error:
        return None
    header = _read_header_at(prefix, 0)
    return (
        (end - len(decompressor.unused_data), header)
        if decompressor.eof and header
        else None
    )
