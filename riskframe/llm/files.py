"""Binary files inside tasks, on mounted folders and on the stores that PyArrow reaches (HDFS, S3, GCS)."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


@contextmanager
def creating(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only when it is complete; until then it is hidden."""
    file_system, path = _resolve_uri(uri)
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/.{name}.draft"
    with file_system.open_output_stream(draft, compression=None) as stream:
        yield stream
    file_system.move(draft, path)


def open_random_access(uri: str) -> pa.NativeFile:
    """A file for random access: memory-mapped where it is mounted, read in ranges from a remote store."""
    file_system, path = _resolve_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, LocalFileSystem)
        else file_system.open_input_file(path)
    )


def read_numeric_array(
    file: pa.NativeFile, dtype: str, start: int = 0, count: int | None = None
) -> np.ndarray:
    """Some or all of the numbers that a flat file consists of; from a mapped file nothing is copied."""
    width = np.dtype(dtype).itemsize
    file.seek(start * width)
    count = file.size() // width - start if count is None else count
    return np.frombuffer(file.read_buffer(count * width), dtype, count)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Read a URI as Hadoop prints it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
