"""Binary I/O on the shared file system, for tasks that write formats Spark does not support."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for uncompressed writes, creating parent directories as needed."""
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


@contextmanager
def committing(uri: str) -> Iterator[str]:
    """Yield a hidden staging URI for a file or directory, and rename it to ``uri`` on success.

    A failed attempt leaves no output visible to readers. If a task runs twice, both attempts
    write the same rows and only one output is kept.
    """
    staging_uri = posixpath.join(posixpath.dirname(uri), f".attempt-{uuid.uuid4().hex}")
    yield staging_uri
    fs, target_path = FileSystem.from_uri(uri)
    try:
        fs.move(FileSystem.from_uri(staging_uri)[1], target_path)
    except OSError:
        if fs.get_file_info(target_path).type == FileType.NotFound:
            raise
