"""Executor-side I/O for landing directories: list files, resolve their names, read byte ranges and write files.

Spark's file sources keep their listing in driver memory, skip empty files and names that start with
"_" or ".", and cannot read only the files listed in a table. These functions only do I/O; parsing stays in
the JVM.
"""

import sys
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, SubTreeFileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CSV_SUFFIX = ".csv"

# A file whose name a file system would reject is stored under a generated name with this prefix. Its original
# name is stored in a sidecar file at the same path plus this suffix.
RENAMED_PREFIX = "renamed~"
NAME_SUFFIX = ".name"

_FILES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2 * 2**20
_LOOKAHEAD_BYTES = 64 * 2**10

Batches = Iterator[pa.RecordBatch]


def _open_filesystem(uri: str) -> FileSystem:
    fs, root = FileSystem.from_uri(uri)
    return SubTreeFileSystem(root, fs)


def list_exports(uri: str) -> Batches:
    """List the ``path`` and ``size`` of the CSV files in a directory and its ``key=value`` partition directories."""
    fs, pending_dirs = _open_filesystem(uri), [""]
    while pending_dirs:
        entries = fs.get_file_info(FileSelector(pending_dirs.pop()))
        pending_dirs += [
            entry.path
            for entry in entries
            if entry.type == FileType.Directory and "=" in entry.base_name
        ]
        exports = (
            entry
            for entry in entries
            if entry.is_file and entry.path.endswith(CSV_SUFFIX)
        )
        for batch in batched(exports, _FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [{"path": entry.path, "size": entry.size} for entry in batch]
            )


def add_delivered_names(uri: str, batches: Batches) -> Batches:
    """Add a ``source_file`` column with the original file name for each ``path``."""
    fs = _open_filesystem(uri)

    def resolve_original_name(path: str) -> str:
        if not (
            path.startswith(RENAMED_PREFIX)
            and fs.get_file_info(path + NAME_SUFFIX).is_file
        ):
            return path
        with fs.open_input_file(path + NAME_SUFFIX) as file:
            return file.read().decode()

    for batch in batches:
        yield batch.append_column(
            "source_file",
            pa.array(
                map(resolve_original_name, batch["path"].to_pylist()), pa.string()
            ),
        )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        chunk = file.read_at(_LOOKAHEAD_BYTES, offset - 1)
        if b"\n" in chunk:
            return offset + chunk.index(b"\n")
        offset += len(chunk)
    return min(offset, file.size())


def _read(file: pa.NativeFile, start: int, stop: int) -> bytes:
    content = file.read_at(stop - start, start) if start < stop else b""
    return content if start else content.removeprefix(BOM_UTF8)


def _append_columns(batch: pa.RecordBatch, new_values: Iterable[dict]) -> Batches:
    """Append per-row ``new_values`` to ``batch`` as columns, splitting the output by accumulated ``content`` size."""
    offset, buffer, buffered_bytes = 0, [], 0
    for values in new_values:
        buffer.append(values)
        buffered_bytes += len(values["content"])
        if buffered_bytes >= _BYTES_PER_BATCH or offset + len(buffer) == len(batch):
            existing = batch.slice(offset, len(buffer))
            added = pa.RecordBatch.from_pylist(buffer)
            yield pa.record_batch(
                existing.columns + added.columns,
                existing.column_names + added.column_names,
            )
            offset = offset + len(buffer)
            buffer = []
            buffered_bytes = 0


def read_blocks(uri: str, block_bytes: int, batches: Batches) -> Batches:
    """For each ``path`` and ``block``, add the ``start`` offset and ``content`` of the lines that begin in the block."""
    fs = _open_filesystem(uri)

    def read_block(row: dict) -> dict:
        with fs.open_input_file(row["path"]) as file:
            start, stop = (
                _find_line_start(file, (row["block"] + step) * block_bytes)
                for step in (0, 1)
            )
            content = _read(file, start, stop)
        return {"start": stop - len(content), "content": content}

    for batch in batches:
        yield from _append_columns(batch, map(read_block, batch.to_pylist()))


def read_pieces(uri: str, batches: Batches) -> Batches:
    """Add each split's ``content``: the header up to ``header_stop``, then the byte range [``start``, ``stop``)."""
    fs = _open_filesystem(uri)

    def read_split(row: dict) -> dict:
        with fs.open_input_file(row["path"]) as file:
            if row["start"] == row["header_stop"]:
                return {"content": _read(file, 0, row["stop"])}
            return {
                "content": _read(file, 0, row["header_stop"])
                + _read(file, row["start"], row["stop"])
            }

    for batch in batches:
        yield from _append_columns(
            batch,
            map(
                read_split,
                batch.select(["path", "header_stop", "start", "stop"]).to_pylist(),
            ),
        )


def write_files(uri: str, batches: Batches) -> Batches:
    """Write each ``file_text`` to its ``path``, and its ``file_name`` to a sidecar file if it differs from the path.

    Files are written to a temporary path and renamed when complete, and existing files are skipped, so task
    retries are idempotent.
    """
    fs = _open_filesystem(uri)
    temp_path = f".{uuid4().hex}"

    def write_if_absent(path: str, text: str) -> None:
        if fs.get_file_info(path).type == FileType.NotFound:
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.encode())
            fs.move(temp_path, path)

    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["path"] != row["file_name"]:
            write_if_absent(row["path"] + NAME_SUFFIX, row["file_name"])
        write_if_absent(row["path"], row["file_text"])
    yield from ()
