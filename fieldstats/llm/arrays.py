"""Arrays in the shared folder, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _open_store(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def save_array(folder: str, name: str, part: int, values: np.ndarray) -> None:
    """Store one part of a named array. A repeated task replaces its part by the same one."""
    store, root = _open_store(folder)
    store.create_dir(root, recursive=True)
    draft = f"{root}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if len(values) else b"")
    store.move(draft, f"{root}/{name}-{part:06d}")


def _mapped(store: fs.FileSystem, path: str, size: int, dtype) -> np.ndarray:
    if not size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    copy = tempfile.TemporaryFile()  # goes with the process
    with store.open_input_stream(path) as source:
        while block := source.read(16 << 20):
            copy.write(block)
    copy.flush()
    return np.memmap(copy, dtype, "r")


class StoredArray:
    """A long array in parts, in the order of their numbers."""

    def __init__(self, folder: str, name: str, dtype):
        store, root = _open_store(folder)
        found = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
        files = sorted((f for f in found if f.base_name.startswith(f"{name}-")), key=lambda f: f.path)
        self.parts = [_mapped(store, f.path, f.size, dtype) for f in files]
        self.parts = [p for p in self.parts if len(p)]
        self.starts = np.cumsum([0, *(len(p) for p in self.parts)])
        self.dtype = dtype

    def __len__(self) -> int:
        return int(self.starts[-1])

    def take(self, ascending: np.ndarray) -> np.ndarray:
        """The values at ascending places."""
        out = np.empty(len(ascending), self.dtype)
        cuts = np.searchsorted(ascending, self.starts)
        for part, start, a, b in zip(self.parts, self.starts, cuts, cuts[1:]):
            if b > a:
                out[a:b] = part[ascending[a:b] - start]
        return out

    def find(self, ascending: np.ndarray) -> np.ndarray:
        """Places of ascending keys in this sorted array; -1 for absent ones."""
        out = np.full(len(ascending), -1, np.int64)
        firsts = [p[0] for p in self.parts]
        cuts = [*np.searchsorted(ascending, firsts), len(ascending)]
        for part, start, a, b in zip(self.parts, self.starts, cuts, cuts[1:]):
            if b > a:
                at = np.minimum(np.searchsorted(part, ascending[a:b]), len(part) - 1)
                out[a:b] = np.where(part[at] == ascending[a:b], at + start, -1)
        return out
