"""File I/O for Python tasks running on executors, on any file system that Arrow supports."""

import io
import posixpath
from collections.abc import Iterable
from datetime import datetime
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs

_READ_BUFFER_BYTES = 256 * 1024


class StorageError(Exception):
    """A storage failure that does not imply a corrupt file. It fails the task so that Spark retries it."""


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow file system and a path within it."""
    scheme, separator, rest = location.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:/{quote(rest, safe='/:@')}")


def write_atomic(location: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temp file, then rename it to ``location`` on success."""
    filesystem, path = resolve_filesystem(location)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid4().hex}.part"
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def is_modified_since(location: str, timestamp: datetime) -> bool:
    filesystem, path = resolve_filesystem(location)
    info = filesystem.get_file_info(path)
    return info.is_file and info.mtime >= timestamp


def list_folder(location: str, recursive: bool) -> list[tuple[str, int | None]]:
    """Return each entry's location and size (None for directories), skipping paths Spark treats as hidden."""
    filesystem, path = resolve_filesystem(location)
    entries = []
    for info in filesystem.get_file_info(fs.FileSelector(path, recursive=recursive)):
        relative_path = info.path.removeprefix(path)
        if "/." not in relative_path and "/_" not in relative_path:
            entries.append((location + relative_path, info.size))
    return entries


class _StoredFile(io.RawIOBase):
    """A seekable reader that raises StorageError on read failures, since ``zipfile`` treats OSError as corruption."""

    def __init__(self, location: str):
        filesystem, path = resolve_filesystem(location)
        self._file = filesystem.open_input_file(path)
        self._size = self._file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if not 0 <= position <= self._size:
            raise OSError("Position lies outside the file")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        try:
            chunk = self._file.read_at(len(buffer), self._position)
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(chunk)] = chunk
        self._position += len(chunk)
        return len(chunk)


def open_seekable(source: str | bytes) -> io.BufferedIOBase:
    """Open a file location or in-memory bytes for random access."""
    if not isinstance(source, str):
        return io.BytesIO(source)
    try:
        return io.BufferedReader(_StoredFile(source), _READ_BUFFER_BYTES)
    except OSError as error:
        raise StorageError(str(error)) from error
