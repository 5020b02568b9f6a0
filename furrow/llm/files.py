"""Binary files that tasks write and read in a shared store, by URI."""

from __future__ import annotations

import contextlib
import posixpath
import uuid
from collections.abc import Iterator

from pyarrow import NativeFile, fs


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace("file:/", "file:///", 1))


@contextlib.contextmanager
def new_file(uri: str) -> Iterator[NativeFile]:
    """Write a file that appears under its name only when it is complete.

    A task that is run again, or twice at once, replaces the file by an equal one.
    """
    store, path = _store(uri)
    store.create_dir(posixpath.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        yield out
    store.move(part, path)


def open_file(uri: str) -> NativeFile:
    store, path = _store(uri)
    return store.open_input_file(path)
