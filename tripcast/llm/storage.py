"""Binary files that tasks write and read themselves, on a file system that all of them share.

Paths come from ``files.qualified``. Arrow reaches mounted folders, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

BUFFER_BYTES = 2**20


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears only when whole.

    A repeated or speculative task writes its own draft and then replaces the file with an equal
    one. The draft of a task that died stays hidden.
    """
    system, target = _resolve_filesystem(path)
    folder = target.rpartition("/")[0]
    system.create_dir(folder)
    draft = f"{folder}/.draft-{uuid.uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    system.move(draft, target)


def open_file(path: str) -> io.BufferedReader:
    """Open a file for reading at any offset."""
    system, target = _resolve_filesystem(path)
    return io.BufferedReader(system.open_input_file(target), BUFFER_BYTES)


def map_array(path: str, dtype: str, start: int, stop: int) -> np.ndarray:
    """Items ``start`` to ``stop`` of a flat file: memory-mapped if it is mounted, else fetched."""
    if start == stop:
        return np.empty(0, dtype)
    system, target = _resolve_filesystem(path)
    width = np.dtype(dtype).itemsize
    if isinstance(system, fs.LocalFileSystem):
        return np.asarray(np.memmap(target, dtype, "r", start * width, (stop - start,)))
    with system.open_input_file(target) as stream:
        return np.frombuffer(
            stream.read_at((stop - start) * width, start * width), dtype
        )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
