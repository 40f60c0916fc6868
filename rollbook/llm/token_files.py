"""Read and write a tokenized corpus as Arrow files of fixed-length sequences.

Documents are packed across sequence boundaries, and only the last sequence of a file is padded. Each file is an
Arrow IPC stream of fixed-size record batches followed by a footer that indexes them, so a memory-mapped reader
has zero-copy access to any sequence. Each row is one sequence:

- ``input_ids``: a fixed-size list of uint16, or of uint32 if a token id requires it.
- ``attention_mask``: a fixed-size list of booleans, false for padding.
- ``doc_ids``, ``doc_ends``: the documents that end in this sequence, and their exclusive end offsets.

Each task attempt writes uniquely named files. Only those listed in the Parquet table ``manifest`` belong to the
corpus. Spark commits the manifest last, so failed or speculative tasks cannot corrupt the output.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.documents import select_texts
from rollbook.llm.sharing import broadcast_with_code
from rollbook.llm.tokens import Encoder, Tokens
from rollbook.operators.numbering import with_offsets
from rollbook.sources.filesystem import Location

_FILES_SCHEMA = "task long, part long, file string, n_documents long, n_tokens long, n_sequences long"
_SEQUENCES_PER_BATCH = 256
_MAX_OPEN_FILES = 128


class _SequenceWriter:
    """Packs documents into fixed-length sequences and writes them to a single file."""

    def __init__(
        self, sink: pa.NativeFile, length: int, id_dtype: np.dtype, pad_id: int
    ):
        self._length, self._pad_id = length, pad_id
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._file = pa.ipc.new_file(sink, self._schema)
        self._ids = np.empty(0, id_dtype)
        self._ends = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.totals = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}

    def add(self, doc_ids: pa.Array, tokens: Tokens) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.concatenate([self._ends, len(self._ids) + tokens.offsets[1:]])
        self._ids = np.concatenate([self._ids, tokens.ids.astype(self._ids.dtype)])
        self.totals["n_documents"] += len(doc_ids)
        self.totals["n_tokens"] += len(tokens.ids)
        while len(self._ids) >= _SEQUENCES_PER_BATCH * self._length:
            self._write_batch(_SEQUENCES_PER_BATCH)

    def close(self) -> None:
        if len(self._ids):
            self._write_batch(-(-len(self._ids) // self._length))
        self._file.close()

    def _write_batch(self, n_sequences: int) -> None:
        size = n_sequences * self._length
        ids = self._ids[:size]
        padded = np.pad(ids, (0, size - len(ids)), constant_values=self._pad_id)
        doc_offsets = np.searchsorted(
            self._ends, np.arange(n_sequences + 1) * self._length, "right"
        ).astype(np.int32)
        n_docs = doc_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(padded, self._length),
            pa.FixedSizeListArray.from_arrays(np.arange(size) < len(ids), self._length),
            pa.ListArray.from_arrays(doc_offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(
                doc_offsets,
                ((self._ends[:n_docs] - 1) % self._length + 1).astype(np.int32),
            ),
        ]
        self._file.write_batch(pa.record_batch(columns, self._schema))
        self._ids, self._ends, self._doc_ids = (
            self._ids[size:],
            self._ends[n_docs:] - size,
            self._doc_ids[n_docs:],
        )
        self.totals["n_sequences"] += n_sequences


def write_token_files(
    docs: DataFrame,
    directory: str,
    encoder: Encoder,
    end_id: int,
    sequence_length: int = 2048,
    pad_id: int = 0,
    file_tokens: int = 2**28,
) -> None:
    """Tokenize ``docs``, append ``end_id`` to each, and write them to a new directory in ascending ``doc_id`` order.

    Executors must be able to access ``directory`` through ``pyarrow.fs``. Files roll over after reaching
    ``file_tokens`` tokens, and no document spans two files. A null or empty text produces only ``end_id``. All rows
    are written, including duplicates; null ids sort last, and rows with the same id are ordered by text hash.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    target = Location(docs.sparkSession, directory)
    if (target / "manifest").exists():
        raise FileExistsError(f"{directory} already holds token files")
    target.make_folder()
    uri = target.uri()
    encoder_bc = broadcast_with_code(docs.sparkSession, encoder)

    def write_file(chunks: Iterable[tuple[pa.RecordBatch, Tokens]]) -> dict:
        file_name = f"{uuid4().hex}.arrow"
        id_dtype = np.dtype(
            np.uint16
            if max(encoder_bc.value.largest_id, end_id, pad_id) < 2**16
            else np.uint32
        )
        filesystem, path = fs.FileSystem.from_uri(f"{uri}/{file_name}")
        with filesystem.open_output_stream(path) as sink:
            writer = _SequenceWriter(sink, sequence_length, id_dtype, pad_id)
            for batch, tokens in chunks:
                writer.add(batch["doc_id"], tokens.ended_with(end_id))
                if writer.totals["n_tokens"] >= file_tokens:
                    break
            writer.close()
        return {"file": file_name, **writer.totals}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = encoder_bc.value.encode_batches(batches)
        for part, first in enumerate(chunks):
            entry = {
                "task": TaskContext.get().partitionId(),
                "part": part,
                **write_file(chain([first], chunks)),
            }
            yield pa.RecordBatch.from_pylist([entry])

    # The two extra sort keys let range partitioning split rows with the same id, or even identical rows.
    order = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    keyed = select_texts(docs).withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    files = (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(write_partition, _FILES_SCHEMA)
    )
    manifest = with_offsets(
        files,
        ["task", "part"],
        {"first_token": "n_tokens", "first_sequence": "n_sequences"},
    )
    manifest.drop("task", "part").write.parquet(f"{directory}/manifest")


def _open(uri: str) -> pa.ipc.RecordBatchFileReader:
    filesystem, path = fs.FileSystem.from_uri(uri)
    return pa.ipc.open_file(
        pa.memory_map(path)
        if filesystem.type_name == "local"
        else filesystem.open_input_file(path)
    )


def _read_file_documents(uri: str, start: int) -> Iterator[pa.RecordBatch]:
    reader = _open(uri)
    carryover = np.empty(0, np.uint32)
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        sequence_starts = (
            batch["doc_ends"].value_parent_indices().to_numpy()
            * batch["input_ids"].type.list_size
        )
        offsets = np.concatenate(
            [
                [0],
                len(carryover) + sequence_starts + batch["doc_ends"].values.to_numpy(),
            ]
        )
        ids = np.concatenate(
            [
                carryover,
                batch["input_ids"].values.filter(batch["attention_mask"].values),
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].values,
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": Tokens(ids, offsets).to_binary(),
            }
        )
        start = start + offsets[-1]
        carryover = ids[offsets[-1] :]


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus, excluding padding. ``token_ids`` holds little-endian
    unsigned 32-bit integers and includes the end-of-document token.
    """
    uri = Location(spark, directory).uri()
    manifest = spark.read.parquet(f"{directory}/manifest").select("file", "first_token")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file_documents(
                    f"{uri}/{entry['file']}", entry["first_token"]
                )

    one_file_per_task = manifest.repartitionByRange(
        max(1, manifest.count()), "first_token"
    )
    return one_file_per_task.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


class SequenceReader:
    """Random-access reader for training loops that does not need Spark. ``directory`` is an absolute path or a URI."""

    def __init__(self, directory: str):
        manifest = pq.read_table(f"{directory}/manifest").sort_by("first_sequence")
        self._files = [f"{directory}/{name}" for name in manifest["file"].to_pylist()]
        self._starts = manifest["first_sequence"].to_numpy()
        self._sequences = int(manifest["n_sequences"].to_numpy().sum())
        self._open = lru_cache(_MAX_OPEN_FILES)(_open)

    def __len__(self) -> int:
        return self._sequences

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and attention mask. For local files, both are views of the memory map."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_index = int(np.searchsorted(self._starts, index, "right")) - 1
        batch_index, row_index = divmod(
            int(index - self._starts[file_index]), _SEQUENCES_PER_BATCH
        )
        batch = self._open(self._files[file_index]).get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )
