"""Files that Python code opens itself, by path or URI.

Plain paths and ``file:`` URIs are mounted folders; ``hdfs://``, ``s3://`` and
``s3a://`` go through PyArrow's file systems, which need the Hadoop client
library or S3 credentials in the environment of the driver and the executors.
"""

from __future__ import annotations

import os
import re
import uuid
from fnmatch import fnmatchcase

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))
    return fs.LocalFileSystem(), os.path.abspath(path)


def make_folder(path: str) -> None:
    system, at = locate(path)
    system.create_dir(at, recursive=True)


def names(folder: str) -> list[str]:
    """Sorted names of all that lies in ``folder``; none if there is no such folder."""
    system, at = locate(folder)
    return sorted(i.base_name for i in system.get_file_info(fs.FileSelector(at, allow_not_found=True)))


def find(path: str, suffix: str) -> list[str]:
    """Files to read for ``path``: a file, a folder (its files with ``suffix``), or a folder and a name pattern."""
    system, at = locate(path)
    kind = system.get_file_info(at).type
    if kind == fs.FileType.File:
        return [path]
    folder, pattern = (path.rstrip("/"), "*" + suffix) if kind == fs.FileType.Directory else os.path.split(path)
    inside = system.get_file_info(fs.FileSelector(locate(folder)[1], allow_not_found=True))
    found = sorted(i.base_name for i in inside if i.is_file and not i.base_name.startswith("."))
    return [f"{folder}/{name}" for name in found if fnmatchcase(name, pattern)]


def move(source: str, target: str) -> None:
    """Rename within one file system; a file takes the place of an earlier one."""
    system, at = locate(source)
    system.move(at, locate(target)[1])


def write_text(path: str, text: str) -> None:
    """Write a small file that readers see either whole or not at all."""
    system, at = locate(path)
    system.create_dir(os.path.dirname(at), recursive=True)
    temp = f"{at}.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(temp, compression=None) as file:
        file.write(text.encode("utf-8"))
    system.move(temp, at)


def read_text(path: str) -> str:
    system, at = locate(path)
    with system.open_input_stream(at, compression=None) as file:
        return file.read().decode("utf-8")
