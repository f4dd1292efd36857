"""Executor-side file access that includes hidden files and allows footer-only reads."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Spark treats files and directories with these prefixes as internal and skips them when listing.
HIDDEN_PREFIXES = ("_", ".")
# Represents a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Storage:
    """Provides access to the files under a root directory, given as a Hadoop-style URI.

    Raises:
        OSError, pyarrow.ArrowException: If Arrow cannot access the directory.
    """

    def __init__(self, root: str):
        uri = quote(re.sub(r"\As3[an]:", "s3:", root), safe="/:@")
        self._system, self._root = fs.FileSystem.from_uri(uri)
        if self._system.get_file_info(self._root).type != fs.FileType.Directory:
            raise FileNotFoundError(root)

    def open(self, file_path: str) -> pa.NativeFile:
        return self._system.open_input_file(f"{self._root}/{file_path}")

    def walk(self, folders: Iterable[str], at_most: int) -> Iterator[tuple]:
        """Recursively yield the path, size and modification time of each file under ``folders``.

        Lists at most ``len(folders) + at_most`` directories. Any still pending are yielded last,
        with None for size and time, so that a later call can list them.
        """
        pending = list(folders)
        for _ in range(len(pending) + at_most):
            if not pending:
                return
            selector = fs.FileSelector(f"{self._root}/{pending.pop()}".rstrip("/"))
            for info in self._system.get_file_info(selector):
                path = info.path.removeprefix(self._root).lstrip("/")
                if info.type == fs.FileType.Directory:
                    pending.append(path)
                else:
                    yield path, info.size or 0, (info.mtime_ns or 0) // 1_000_000
        yield from ((folder, None, None) for folder in pending)
