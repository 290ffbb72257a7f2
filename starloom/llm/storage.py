"""Files that tasks write to and read from the shared folder themselves."""

from __future__ import annotations

from pyarrow import fs


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder given as a path or an address."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
