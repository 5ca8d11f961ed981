"""Files that tasks write and read themselves, in the shared working folder.

A task gives each file a name of its own and reports it in its output rows.
Spark keeps the rows of one successful attempt per task, so a file is part of
the result only when a row names it, and a lost executor leaves at most files
that nothing reads.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def write_file(folder: str, suffix: str, parts: list[bytes]) -> str:
    """Write ``parts`` one after the other to a new file; returns its path."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, place = _located(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    with system.open_output_stream(place, compression=None) as out:
        for part in parts:
            out.write(part)
    return path


def open_file(path: str):
    """A seekable file opened for reading."""
    system, place = _located(path)
    return system.open_input_file(place)
