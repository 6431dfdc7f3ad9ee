"""Multi-member gzip files that tasks can write and range-read on any file system supported by Arrow."""

import gzip
import uuid
from collections import OrderedDict
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyarrow import fs

COMPRESSION_LEVEL = 4
MAX_OPEN_FILES = 64


class Location(NamedTuple):
    """The file and byte range of a gzip member. The path is relative to the root folder, so the folder can be moved."""

    file: str
    offset: int
    length: int

    def __str__(self) -> str:
        return f"{self.file} {self.offset} {self.length}"

    @classmethod
    def ending(cls, line: str) -> "Location":
        file, offset, length = line.rsplit(" ", 3)[-3:]
        return cls(file, int(offset), int(length))


class MemberWriter(AbstractContextManager):
    """Appends gzip members to files that roll over at about `file_bytes`, named by formatting `pattern` with a UUID.

    Unique names keep task attempts from writing to the same file. Only the successful attempt's locations are used.
    """

    def __init__(self, root: str, pattern: str, file_bytes: int = 1 << 30) -> None:
        self._system, self._root = fs.FileSystem.from_uri(root)
        self._pattern = pattern
        self._file_bytes = file_bytes
        self._file, self._stream = "", None

    def append(self, content: bytes) -> Location:
        if self._stream is None or self._stream.tell() >= self._file_bytes:
            self.__exit__()
            self._file = self._pattern.format(uuid.uuid4().hex)
            path = f"{self._root}/{self._file}"
            self._system.create_dir(path.rpartition("/")[0])
            self._stream = self._system.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            )
        offset = self._stream.tell()
        return Location(
            self._file,
            offset,
            self._stream.write(gzip.compress(content, COMPRESSION_LEVEL, mtime=0)),
        )

    def __exit__(self, *exc_info: object) -> None:
        if self._stream is not None:
            self._stream.close()


class MemberReader(AbstractContextManager):
    """Reads individual gzip members, keeping an LRU cache of open files."""

    def __init__(self, root: str) -> None:
        self._system, self._root = fs.FileSystem.from_uri(root)
        self._open = OrderedDict()

    def read(self, location: Location) -> bytes:
        if location.file not in self._open:
            if len(self._open) >= MAX_OPEN_FILES:
                self._open.popitem(last=False)[1].close()
            self._open[location.file] = self._system.open_input_file(
                f"{self._root}/{location.file}"
            )
        self._open.move_to_end(location.file)
        return gzip.decompress(
            self._open[location.file].read_at(location.length, location.offset)
        )

    def __exit__(self, *exc_info: object) -> None:
        for file in self._open.values():
            file.close()
