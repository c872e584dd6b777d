"""Flat files that tasks write to and read from the cluster's shared storage.

Locations are URIs (or plain absolute paths).  Local and network mounts are memory-mapped;
object stores and HDFS are read through their own client.
"""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def make_folder(uri: str) -> None:
    filesystem, path = _filesystem(uri)
    filesystem.create_dir(path, recursive=True)


def open_for_writing(uri: str) -> pa.NativeFile:
    filesystem, path = _filesystem(uri)
    return filesystem.open_output_stream(path)


def mapped(uri: str) -> pa.Buffer:
    """The file's bytes, memory-mapped where the storage allows it."""
    filesystem, path = _filesystem(uri)
    if not filesystem.get_file_info(path).size:
        return pa.py_buffer(b"")
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with filesystem.open_input_file(path) as f:
        return f.read_buffer()
