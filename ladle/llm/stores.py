"""Binary files in the shared folder, written by tasks and committed by a manifest.

A task writes under a name of its own attempt and returns that name, so retried
and speculative tasks never touch each other's files; only files in the
manifest count.  Paths may be on any store that pyarrow can reach.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a URI or plain absolute path."""
    return fs.FileSystem.from_uri(path if "://" in path else path.replace("file:", "", 1))


def new_file(folder: str, suffix: str) -> str:
    """A name that no other task attempt uses."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"
