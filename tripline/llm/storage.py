"""Intermediate tables and plain files in the session's shared folder.

Tables written here cut a job's lineage: later steps read them back instead
of recomputing them when an executor is lost, and Spark knows their size, so
it broadcasts only the ones that are small.  Plain files are written by tasks
under a name of their own attempt and moved into place when complete, so a
repeated or speculative task never leaves a half-written file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs

from tripline.sources.workspace import keep as keep


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a folder URI, created if missing."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)
    return system, path


@contextmanager
def new_file(folder: str, name: str) -> Iterator:
    """Binary stream to ``folder/name``, visible there only once complete."""
    system, path = open_folder(folder)
    attempt = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(attempt) as out:
        yield out
    system.move(attempt, f"{path}/{name}")


def open_file(uri: str):
    """Random-access binary reader of one file."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
