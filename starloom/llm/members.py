"""Executor-side I/O for multi-member gzip files. Each member can be fetched with a single range read."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from functools import lru_cache

from pyarrow import fs

# Members are only a few kilobytes, so higher levels barely improve the compression ratio.
_COMPRESSION_LEVEL = 3


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for an absolute path or URI, mapping Hadoop's S3 schemes to Arrow's ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", directory))


class MemberWriter:
    """Write gzip members to a temporary file, which is renamed to its content hash once complete.

    A failed task leaves only a hidden temporary file. Retries are idempotent: the same rows produce the same file.
    """

    def __init__(self, directory: str, suffix: str):
        self._files, self._folder = _resolve_filesystem(directory)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.draft"
        self._suffix = suffix
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha1()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` as a gzip member and return its offset and compressed length."""
        member = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self) -> str:
        """Close the file, move it to its final path and return its name."""
        self._stream.close()
        filename = self._digest.hexdigest() + self._suffix
        self._files.move(self._draft, f"{self._folder}/{filename}")
        return filename


class MemberReader:
    """Read gzip members by byte range from the files in a directory, keeping the most recently used file open."""

    def __init__(self, directory: str):
        filesystem, path = _resolve_filesystem(directory)
        self._open = lru_cache(1)(
            lambda filename: filesystem.open_input_file(f"{path}/{filename}")
        )

    def read(self, filename: str, offset: int, length: int) -> bytes:
        return gzip.decompress(self._open(filename).read_at(length, offset))
