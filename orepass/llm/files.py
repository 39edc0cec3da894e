"""Opening files of any store that Arrow reaches, by the paths that Spark takes."""

from __future__ import annotations

import re

from pyarrow import fs

# Schemes of Spark's connectors -> the names that Arrow has for the same stores.
_SCHEMES = {"s3a": "s3", "s3n": "s3", "gcs": "gs"}
_KNOWN = {"file", "s3", "gs", "hdfs", "viewfs", "abfs", "abfss"}


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it.

    Raises ValueError for stores that Arrow cannot reach. Jobs call this on the
    driver first, so that they fail before they write anything.
    """
    scheme, colon, rest = path.partition(":/")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), re.sub(r"^/*", "/", rest) if colon else path
    scheme = _SCHEMES.get(scheme, scheme)
    if scheme not in _KNOWN:
        raise ValueError(f"cannot write files of this job to {path}: set spark.checkpoint.dir to a folder in one of {sorted(_KNOWN)}")
    return fs.FileSystem.from_uri(f"{scheme}:/{rest}")


def create(path: str) -> fs.NativeFile:
    """A new file opened for writing; its folder is made if the store has folders."""
    system, name = locate(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name)


def open_file(path: str) -> fs.NativeFile:
    """A file opened for reading at any place."""
    system, name = locate(path)
    return system.open_input_file(name)
