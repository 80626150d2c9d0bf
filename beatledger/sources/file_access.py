"""List directories and read files inside Spark tasks, using PyArrow file systems.

Files are identified by the URIs that Spark's readers return, such as ``s3a://bucket/north/a b.csv``.
"""

import codecs
import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

# Maps each supported Hadoop URI scheme to its Arrow equivalent.
SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}

ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "millis": pa.int64(),
    }
)

_URI_PATTERN = re.compile(r"(?s)([^:/]+):(//[^/]*)?(.*)")
# Hidden file names that Spark's readers ignore, such as checksums and temporary output.
_HIDDEN_NAME_PATTERN = re.compile(r"\.|_[^=]*\Z")


class _FileSystemCache:
    """Caches one file system connection per local disk, NameNode or bucket."""

    def __init__(self):
        self._connected: dict[str, tuple[fs.FileSystem, str]] = {}

    def _locate(self, address: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _URI_PATTERN.fullmatch(address).groups("//")
        base_uri = f"{SCHEMES[scheme]}:{authority}/"
        if base_uri not in self._connected:
            self._connected[base_uri] = fs.FileSystem.from_uri(base_uri)
        filesystem, root = self._connected[base_uri]
        return filesystem, root.rstrip("/") + path

    def entries(self, folder: str) -> Iterator[dict]:
        filesystem, path = self._locate(folder)
        for entry in filesystem.get_file_info(fs.FileSelector(path)):
            name = entry.base_name
            is_folder = entry.type == fs.FileType.Directory
            is_export = entry.is_file and name.endswith((".xlsx", ".csv"))
            if (is_folder or is_export) and not _HIDDEN_NAME_PATTERN.match(name):
                yield {
                    "file_path": f"{folder.rstrip('/')}/{name}",
                    "is_folder": is_folder,
                    "size": entry.size,
                    "millis": (entry.mtime_ns or 0) // 10**6,
                }

    def _open(self, address: str, expected_size: int) -> pa.NativeFile:
        filesystem, path = self._locate(address)
        file = filesystem.open_input_file(path)
        if file.size() != expected_size:
            file.close()
            raise OSError(
                f"{address} changed in size after it was listed; run the job again"
            )
        return file

    def whole(self, address: str, size: int) -> bytes:
        with self._open(address, size) as file:
            return file.read()

    def lines(
        self, address: str, size: int, start: int, end: int, step: int
    ) -> Iterator[bytes]:
        with io.BufferedReader(self._open(address, size), 64 * step) as file:
            if start:
                file.seek(start - 1)
                file.readline()
            while (offset := file.tell()) < end:
                chunk = file.read(min(step, end - offset) - 1) + file.readline()
                if not chunk:
                    raise OSError(
                        f"{address} was cut short while it was read; run the job again"
                    )
                yield chunk if offset else chunk.removeprefix(codecs.BOM_UTF8)


def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the workbooks, CSV files and subdirectories directly under each ``file_path``."""
    fs_cache = _FileSystemCache()
    for batch in batches:
        for folder in batch["file_path"].to_pylist():
            yield pa.RecordBatch.from_pylist(
                list(fs_cache.entries(folder)), ENTRY_SCHEMA
            )


def read_files(addresses: pa.Array, sizes: pa.Array) -> pa.Array:
    """Read the contents of each file, returning null where its size is null."""
    fs_cache = _FileSystemCache()
    files = zip(addresses.to_pylist(), sizes.to_pylist())
    contents = [
        None if size is None else fs_cache.whole(address, size)
        for address, size in files
    ]
    return pa.array(contents, pa.binary())


def read_lines(
    addresses: pa.Array,
    sizes: pa.Array,
    starts: pa.Array,
    ends: pa.Array,
    steps: pa.Array,
) -> pa.Array:
    """Read the lines that start within each byte range, in chunks of about ``step`` bytes.

    Concatenating a file's chunks reproduces the file without its byte order mark.
    """
    fs_cache = _FileSystemCache()
    splits = zip(
        *(column.to_pylist() for column in (addresses, sizes, starts, ends, steps))
    )
    return pa.array(
        [list(fs_cache.lines(*split)) for split in splits], pa.list_(pa.binary())
    )
