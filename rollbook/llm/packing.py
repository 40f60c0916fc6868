"""Pack documents into training sequences with the sum-of-squares bin packing algorithm (Csirik et al., 2006).

A packer counts its partially filled windows by fill level. It places each piece so as to minimize the sum of the
squared counts. This keeps gaps of every size available, so later pieces often fit exactly.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import lengths_to_offsets, expand_run_lengths
from rollbook.llm.documents import select_texts
from rollbook.llm.sharing import broadcast_with_code
from rollbook.llm.tokens import Encoder, Tokens
from rollbook.operators.limits import estimate_size_in_bytes

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

# Every packer leaves some windows partially filled, so partitions smaller than this are coalesced.
_LEAST_PACKER_BYTES = 4 * 2**20
_MAX_PACKERS = 2**31 - 1


class LevelPacker:
    """Online bin packer that assigns pieces to windows of ``capacity`` tokens and never moves them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        # Window counts and window ids by fill level. Empty and full windows are not tracked.
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def _best_level(self, length: int) -> int:
        """Return the fill level where adding ``length`` minimizes the sum of squares. Ties go to the highest level."""
        counts = self.counts[: self.capacity - length + 1]
        cost_delta = np.where(counts > 0, 1 - 2 * counts, np.iinfo(np.int32).max)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * self.counts[length:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece of 1 to ``capacity`` tokens and return its window id and offset within that window."""
        if level := self._best_level(length):
            window = self._windows[level].pop()
            self.counts[level] -= 1
        else:
            window = self.opened
            self.opened += 1
        if level + length < self.capacity:
            self._windows[level + length].append(window)
            self.counts[level + length] += 1
        return window, level


def _place_documents(
    doc_ids: pa.Array, tokens: Tokens, packer: LevelPacker, first_sequence: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(tokens.offsets)
    doc_idx, piece_idx = expand_run_lengths(-(-doc_tokens // packer.capacity))
    start = piece_idx * packer.capacity
    length = np.minimum(doc_tokens[doc_idx] - start, packer.capacity)
    window, offset = np.empty((2, len(length)), np.int64)
    # Place the longest pieces in each batch first, which reduces padding to about a third.
    for piece in np.argsort(-length, kind="stable"):
        window[piece], offset[piece] = packer.place(int(length[piece]))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": first_sequence + window,
            "offset": offset,
            "token_ids": Tokens(tokens.ids, lengths_to_offsets(length)).to_binary(),
        }
    )


def pack_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are split, into full sequences and a remainder. Returns one row per piece
    (`PIECES_SCHEMA`): ``start`` is its token offset in the document, ``offset`` is its position in the sequence, where
    pieces are contiguous from 0, and ``token_ids`` holds little-endian unsigned 32-bit integers. Sequence ids are
    unique but not consecutive.

    No shuffle is needed: each partition is sorted and streamed through its own packer, so task retries produce the
    same pieces. A null or empty text yields only the end id. Every row is packed, including duplicates, and null
    ids are preserved.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = LevelPacker(capacity)
        first_sequence = TaskContext.get().partitionId() << 32
        for rows, tokens in broadcast_encoder.value.encode_batches(batches):
            yield _place_documents(
                rows["doc_id"], tokens.ended_with(end_id), packer, first_sequence
            )

    n_packers = min(
        estimate_size_in_bytes(docs) // _LEAST_PACKER_BYTES + 1, _MAX_PACKERS
    )
    return (
        select_texts(docs)
        .coalesce(n_packers)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack, PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with ordered ``doc_ids`` and piece ``lengths``, and padded ``token_ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.rpad(token_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias(
                "token_ids"
            ),
        )
    )
