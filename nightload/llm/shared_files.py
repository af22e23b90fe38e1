"""Helpers for sharing files between tasks through any filesystem that Arrow supports."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or duplicate task attempts never expose partial output."""
    filesystem, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def memory_map_file(uri: str) -> pa.Buffer:
    """Memory-map an immutable file. Workers on the same host share its pages.

    A remote file is first downloaded to the ``SparkFiles`` root directory, once per executor.
    """
    filesystem, path = _resolve_filesystem(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        path = _fetch_to_cache(filesystem, path, Path(SparkFiles.getRootDirectory()))
    with pa.memory_map(path) as mapped_file:
        return mapped_file.read_buffer()


def _fetch_to_cache(filesystem: fs.FileSystem, path: str, cache_dir: Path) -> str:
    cached_path = cache_dir / xxhash.xxh3_128_hexdigest(path.encode())
    if not cached_path.exists():
        with filesystem.open_input_file(path) as remote, tempfile.NamedTemporaryFile(
            dir=cache_dir, delete=False
        ) as tmp:
            remote.download(tmp)
        Path(tmp.name).replace(cached_path)
    return str(cached_path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
