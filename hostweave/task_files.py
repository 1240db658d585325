"""File access for Python tasks, using qualified paths and Arrow's local, HDFS and object store clients."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a directory URI from ``files.qualify_path`` to an Arrow filesystem and a path within it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    scheme, _, rest = folder.partition("://")
    authority, _, path = rest.partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def open_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


@contextmanager
def created(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or repeated tasks never expose partial output."""
    filesystem, path = resolve_filesystem(folder)
    parent = f"{path}/{name}".rpartition("/")[0]
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")
