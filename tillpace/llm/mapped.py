"""Sorted arrays in the shared folder that workers map into memory.

Tasks write the parts of a table, each for one range of 64-bit hashes; readers map a
part when a hash falls into it. Mapped pages belong to the operating system's cache,
so all workers of a machine share them and none needs room for the whole table.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds a hash: equal ranges of the upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def write_part(folder: str, rows: np.ndarray) -> str:
    """Write a structured array sorted by ``key``; every attempt of a task writes a name of its own."""
    system, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    system.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    with system.open_output_stream(f"{path}/{name}") as out:
        out.write(rows.tobytes())
    return name


class MappedTable:
    """Read access to parts written by ``write_part``; names holds the file of each part."""

    def __init__(self, folder: str, names: dict[int, str], parts: int, dtype: np.dtype):
        self.folder, self.names, self.parts, self.dtype = folder, names, parts, dtype
        self.open: dict[int, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def part(self, k: int) -> np.ndarray:
        if k not in self.open:
            if k not in self.names:
                self.open[k] = np.zeros(0, self.dtype)
                return self.open[k]
            system, path = fs.FileSystem.from_uri(self.folder if "://" in self.folder or self.folder.startswith("file:") else f"file://{self.folder}")
            path = f"{path}/{self.names[k]}"
            if isinstance(system, fs.LocalFileSystem):
                self.open[k] = np.memmap(path, self.dtype, "r")
            else:
                # A remote part is copied to a nameless local file, which ends with the worker.
                with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
                    while chunk := source.read(1 << 22):
                        copy.write(chunk)
                    copy.flush()
                    self.open[k] = np.memmap(copy, self.dtype, "r")
        return self.open[k]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The rows with these keys; rows of zeros where there is none."""
        keys, back = np.unique(hashes, return_inverse=True)
        out = np.zeros(len(keys), self.dtype)
        edges = np.searchsorted(part_of(keys, self.parts), np.arange(self.parts + 1))
        for k in np.flatnonzero(np.diff(edges)):
            rows, mine = self.part(int(k)), keys[edges[k] : edges[k + 1]]
            if len(rows):
                at = np.minimum(np.searchsorted(rows["key"], mine), len(rows) - 1)
                found = rows["key"][at] == mine
                out[edges[k] : edges[k + 1]][found] = rows[at[found]]
        return out[back]
