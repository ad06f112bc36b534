"""File access for Python tasks, which cannot use the JVM's file systems.

Addresses are fully qualified paths from ``HadoopPath``. Arrow supports ``file``, ``hdfs``, ``s3``,
``gs`` and ``abfs``, using credentials from the executor's environment.
"""

from __future__ import annotations

import posixpath
from tempfile import SpooledTemporaryFile
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

MAX_BYTES_IN_MEMORY = 8 << 20


class SpooledBuffer(SpooledTemporaryFile):
    """A sliceable byte buffer that spills to local disk above ``MAX_BYTES_IN_MEMORY``."""

    def __init__(self) -> None:
        super().__init__(MAX_BYTES_IN_MEMORY)

    def __getitem__(self, byte_range: slice) -> bytes:
        start = self.seek(byte_range.start or 0)
        return self.read(byte_range.stop - start)


def resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve an address to an Arrow file system and a path within it."""
    scheme, _, rest = address.partition(":")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    system, path = fs.FileSystem.from_uri(uri)
    return system, path.rstrip("/")


def write_whole(
    system: fs.FileSystem, staging: str, path: str, content: bytes | SpooledBuffer
) -> None:
    """Write to ``staging``, then move, so a failed task leaves no partial file at ``path``."""
    temp_path = f"{staging}/{uuid4().hex}"
    with system.open_output_stream(temp_path, compression=None) as stream:
        offset = 0
        while len(chunk := content[offset : offset + MAX_BYTES_IN_MEMORY]):
            offset += stream.write(chunk)
    system.create_dir(posixpath.dirname(path))
    system.move(temp_path, path)
