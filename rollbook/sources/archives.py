"""Read ZIP archives inside Spark tasks.

Spark has no ZIP reader, so Python is used only to list an archive's members or to decompress one
as a stream. Cell parsing and all later steps use Spark expressions.

Each function takes a ``source`` column that holds either a file's path or its bytes. It opens the
archive once and extracts nothing to disk, and its memory use does not depend on a member's size.
"""

import codecs
import hashlib
import lzma
import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.expressions import ColumnOrName
from rollbook.functions.naming import DATA, classify_csv_member, metadata_marker
from rollbook.schema import DATASET
from rollbook.sources.csv_records import MalformedCsvError, iter_validated_records
from rollbook.sources.task_files import open_seekable

# Error codes for archives that cannot be loaded, in order of precedence.
BAD_ZIP = "bad_zip"
NO_CSV = "no_csv"
BAD_CSV = "bad_csv"

DEFAULT_ENCODING = "latin-1"
BLOCK_BYTES = 4 * 1024 * 1024

# Exceptions raised by zipfile and its codecs for corrupt, encrypted or unsupported content.
_ZIP_READ_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

_ASCII_BYTES = bytes(range(0x80))
_MEMBERS_SCHEMA = """array<struct<
    member: string, n_bytes: bigint, content: string, is_data: boolean, is_metadata: boolean, first_line: string
>>"""
_DIGEST_SCHEMA = """struct<
    sha256: string, n_bytes: bigint, high_bytes: bigint, is_utf8: boolean, has_bom: boolean
>"""


class ArchiveError(Exception):
    """Raised when an archive cannot be read, with two arguments: an error code and a message."""


@contextmanager
def _open_archive(source: str | bytes) -> Iterator[ZipFile]:
    with open_seekable(source) as file:
        try:
            archive = ZipFile(file)
        except _ZIP_READ_ERRORS as error:
            raise ArchiveError(BAD_ZIP, "The file has no ZIP directory") from error
        with archive:
            yield archive


def _find_csv_member(archive: ZipFile, content: str) -> ZipInfo | None:
    """Return the CSV member of type ``content`` whose name sorts first, breaking ties by archive order."""
    candidates = (
        info
        for info in archive.infolist()
        if classify_csv_member(info.filename) == content
    )
    return min(candidates, key=lambda info: info.filename, default=None)


def _unpack(archive: ZipFile, content: str, block_bytes: int) -> Iterator[bytes]:
    if not (info := _find_csv_member(archive, content)):
        raise ArchiveError(NO_CSV, f"The archive has no {content} CSV")
    try:
        with archive.open(info) as member:
            yield from iter(lambda: member.read(block_bytes), b"")
    except _ZIP_READ_ERRORS as error:
        raise ArchiveError(BAD_ZIP, str(error) or "The member is cut short") from error


def _read_first_line(archive: ZipFile, info: ZipInfo) -> str | None:
    try:
        with archive.open(info) as member:
            line = member.readline()
            while member.read(BLOCK_BYTES):
                pass  # Read to the end of the member so that its checksum is verified.
        return line.decode("latin-1")
    except _ZIP_READ_ERRORS:
        return None


def members(source: ColumnOrName, dataset: str = DATASET) -> Column:
    """List an archive's members in archive order, or return null if its ZIP directory is unreadable.

    Each entry has ``member``, ``n_bytes``, ``content`` (the type of a CSV file), ``is_data`` (true for the
    member to load), ``is_metadata`` and, for readable metadata members, the untrimmed ``first_line``.
    """
    marker = metadata_marker(dataset)

    def describe_member(
        archive: ZipFile, info: ZipInfo, data_info: ZipInfo | None
    ) -> tuple:
        is_metadata = marker in info.filename.lower()
        first_line = _read_first_line(archive, info) if is_metadata else None
        return (
            info.filename,
            info.file_size,
            classify_csv_member(info.filename),
            info is data_info,
            is_metadata,
            first_line,
        )

    def list_members(content: str | bytes) -> list[tuple] | None:
        try:
            with _open_archive(content) as archive:
                data_info = _find_csv_member(archive, DATA)
                return [
                    describe_member(archive, info, data_info)
                    for info in archive.infolist()
                ]
        except ArchiveError:
            return None

    # Marked non-deterministic so that the optimizer never duplicates the call into a filter.
    return F.udf(list_members, _MEMBERS_SCHEMA, useArrow=True).asNondeterministic()(
        source
    )


def _compute_digest(blocks: Iterator[bytes]) -> tuple:
    sha256 = hashlib.sha256()
    n_bytes = 0
    high_bytes = 0
    utf8_bytes = 0
    has_bom = False
    utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="ignore")
    for block in blocks:
        has_bom |= n_bytes == 0 and block.startswith(codecs.BOM_UTF8)
        sha256.update(block)
        n_bytes += len(block)
        high_bytes += len(block.translate(None, _ASCII_BYTES))
        utf8_bytes += len(utf8_decoder.decode(block).encode())
    return sha256.hexdigest(), n_bytes, high_bytes, utf8_bytes == n_bytes, has_bom


def data_digest(source: ColumnOrName) -> Column:
    """Compute the checksum, size and encoding statistics of the entire decompressed data member.

    The result has ``sha256``, ``n_bytes``, ``high_bytes`` (0x80 and above), ``is_utf8`` and ``has_bom``.
    It is null if the member is missing or cannot be decompressed.
    """

    def compute_data_digest(content: str | bytes) -> tuple | None:
        try:
            with _open_archive(content) as archive:
                return _compute_digest(_unpack(archive, DATA, BLOCK_BYTES))
        except ArchiveError:
            return None

    return F.udf(
        compute_data_digest, _DIGEST_SCHEMA, useArrow=True
    ).asNondeterministic()(source)


def _iter_member_records(
    archive: ZipFile, content: str, encoding: str, block_bytes: int
) -> Iterator[list[str]]:
    def reopen_stream() -> Iterator[str]:
        return codecs.iterdecode(_unpack(archive, content, block_bytes), encoding)

    blocks = _unpack(archive, content, block_bytes)
    try:
        yield from iter_validated_records(
            codecs.iterdecode(blocks, encoding), reopen_stream
        )
    except (MalformedCsvError, UnicodeError) as error:
        for _ in blocks:
            pass  # Drain the stream: a checksum failure would be the root cause, so it takes precedence.
        raise ArchiveError(BAD_CSV, str(error)) from error


def read_records(
    files: DataFrame,
    source: str,
    dataset: str = DATASET,
    encoding: str = DEFAULT_ENCODING,
    block_bytes: int = BLOCK_BYTES,
    content: Column | str = DATA,
    keep_records: Column | bool = True,
) -> DataFrame:
    """Stream each archive's CSV member of type ``content`` as unparsed records.

    Returns ``(file_id, row_no, record, file)``. Records are numbered from 1 and have a null ``file``.
    They are followed by one summary row, numbered 0, whose ``file`` holds the other input columns
    along with ``header``, ``n_records``, the metadata's ``first_line``, ``fault`` and ``message``.
    Records are emitted before their file is fully validated, so consumers must drop those of files with
    a ``fault``. Where ``keep_records`` is false, the whole member is validated but only the summary row
    is emitted.
    """
    codecs.lookup(encoding)
    if block_bytes < 1:
        raise ValueError("A block needs at least one byte")
    marker = metadata_marker(dataset)
    summary_defaults = dict.fromkeys(
        ["header", "first_line", "fault", "message"], F.lit(None).cast("string")
    )
    summary_defaults["n_records"] = F.lit(0).cast("bigint")
    file_columns = [name for name in files.columns if name != source] + list(
        summary_defaults
    )
    tasks = files.withColumns(summary_defaults).select(
        F.monotonically_increasing_id().alias("file_id"),
        F.col(source).alias("source"),
        F.lit(content).alias("content"),
        F.lit(keep_records).alias("keep_records"),
        F.struct(*file_columns).alias("file"),
    )

    def read_archive(
        archive: ZipFile, task: dict, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        summary = task["file"]
        metadata = next(
            (info for info in archive.infolist() if marker in info.filename.lower()),
            None,
        )
        summary["first_line"] = metadata and _read_first_line(archive, metadata)
        for records in _iter_member_records(
            archive, task["content"], encoding, block_bytes
        ):
            if summary["header"] is None:
                summary["header"] = records.pop(0)
            first_row_no = summary["n_records"] + 1
            count = len(records)
            summary["n_records"] += count
            if task["keep_records"]:
                key_arrays = [
                    pa.repeat(task["file_id"], count),
                    pa.arange(first_row_no, first_row_no + count),
                ]
                null_file_array = pa.nulls(count, schema.field("file").type)
                yield pa.record_batch(
                    [*key_arrays, records, null_file_array], schema=schema
                )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema(
                {"file_id": pa.int64(), "row_no": pa.int64(), "record": pa.string()}
            )
            schema = schema.append(batch.schema.field("file").with_nullable(True))
            summary_rows = []
            for task in batch.to_pylist():
                try:
                    with _open_archive(task["source"]) as archive:
                        yield from read_archive(archive, task, schema)
                except ArchiveError as error:
                    task["file"]["fault"], task["file"]["message"] = error.args
                summary_rows.append(
                    {"file_id": task["file_id"], "row_no": 0, "file": task["file"]}
                )
            yield pa.RecordBatch.from_pylist(summary_rows, schema)

    file_type = tasks.schema["file"].dataType.toNullable()
    output_schema = StructType.fromDDL(
        "file_id bigint, row_no bigint, record string"
    ).add("file", file_type)
    return tasks.withColumn("file", F.col("file").cast(file_type)).mapInArrow(
        read_batches, output_schema
    )
