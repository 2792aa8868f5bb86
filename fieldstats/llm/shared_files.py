"""Parquet files in the shared folder that tasks write and read by name."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from fieldstats.llm.arrays import _open_store


def save_table(folder: str, name: str, table: pa.Table) -> None:
    """Store a table under a name. A repeated task replaces its file by the same one."""
    store, root = _open_store(folder)
    store.create_dir(root, recursive=True)
    draft = f"{root}/.{uuid.uuid4().hex}"
    pq.write_table(table, draft, filesystem=store, compression="zstd")
    store.move(draft, f"{root}/{name}.parquet")


def load_table(folder: str, name: str, columns: list[str] | None = None) -> pa.Table:
    store, root = _open_store(folder)
    with store.open_input_file(f"{root}/{name}.parquet") as source:
        return pq.ParquetFile(source).read(columns)


def stored_batches(folder: str, rows: int, columns: list[str] | None = None) -> Iterator[pa.RecordBatch]:
    """All rows of a table that Spark has written, a few at a time."""
    store, root = _open_store(folder)
    found = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
    for path in sorted(f.path for f in found if f.path.endswith(".parquet")):
        with store.open_input_file(path) as source:
            yield from pq.ParquetFile(source).iter_batches(rows, columns=columns)
