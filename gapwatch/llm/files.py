"""Binary files in the shared work folder, written and read inside tasks."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file, local or in a store that pyarrow knows."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def new_file(folder: str, name: str) -> tuple[str, fs.FileSystem, str]:
    """Name, file system and path of a new file in ``folder``.

    Each attempt of a task gets a name of its own.  Readers take names from an index that
    only successful attempts reach, so files of lost attempts are never read.
    """
    store, path = locate(folder)
    store.create_dir(path, recursive=True)
    own = f"{name}-{uuid.uuid4().hex[:12]}"
    return own, store, f"{path}/{own}"
