"""Opening files inside tasks, through Arrow's file systems: a local or mounted disk, HDFS, S3, GCS or Azure."""

import io
import sys
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle

# Task code travels with its tasks, so that executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Arrow's file system and path for a qualified path as Hadoop spells it."""
    if folder.startswith("file:"):
        return FileSystem.from_uri(folder.removeprefix("file:"))
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


def list_files(folder: str, *, recursive: bool) -> Iterator[tuple[str, FileInfo]]:
    """Every file in the folder, whatever its name and size, by its path below the folder."""
    file_system, root = resolve_filesystem(folder)
    for entry in file_system.get_file_info(FileSelector(root, recursive=recursive)):
        if entry.is_file:
            yield entry.path.removeprefix(root).lstrip("/"), entry


class StorageError(Exception):
    """The storage failed, not the file. This is no `OSError`, so that it fails the task instead of rejecting a file."""


class _StoredFile(io.RawIOBase):
    def __init__(self, address: str):
        file_system, path = resolve_filesystem(address)
        self._file = self._guarded(file_system.open_input_file, path)
        self._size, self._position = self._file.size(), 0

    @staticmethod
    def _guarded(access: Callable, *arguments):
        try:
            return access(*arguments)
        except PermissionError:
            raise
        except OSError as fault:
            raise StorageError(str(fault)) from fault

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max(offset + (0, self._position, self._size)[whence], 0)
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = self._guarded(
            self._file.read_at, len(buffer), min(self._position, self._size)
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def readall(self) -> bytes:
        return self.read(max(self._size - self._position, 0))


def open_file(address: str) -> BinaryIO:
    """Open a file for reading. Lacking the right to raises `PermissionError`, and any other failure `StorageFault`."""
    return io.BufferedReader(_StoredFile(address), 256 << 10)
