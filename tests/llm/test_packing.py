from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

from rollbook.llm import packing
from rollbook.llm.packing import LevelPacker, assemble_sequences, pack_documents
from rollbook.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    sort_rows,
    generate_sentence,
)
from tests.support import physical_plan, get_shared_data_dir


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(levels):
        return sum(
            count**2 for level, count in Counter(levels.values()).items() if level < 12
        )

    random = Random(1)
    packer = LevelPacker(12)
    levels = {}
    for length in (random.choice([1, 2, 3, 5, 7, 7, 8, 12]) for _ in range(400)):
        candidates = {
            bin_id: levels.get(bin_id, 0) + length for bin_id in [*levels, len(levels)]
        }
        min_cost = min(
            sum_of_squares(levels | {bin_id: level})
            for bin_id, level in candidates.items()
            if level <= 12
        )
        bin_id, offset = packer.place(length)
        assert offset == levels.get(bin_id, 0)
        levels[bin_id] = offset + length
        assert levels[bin_id] <= 12 and sum_of_squares(levels) == min_cost


def test_packs_every_token_once_into_contiguous_sequences(
    spark, encode, small_batches, monkeypatch
):
    monkeypatch.setattr(packing, "_LEAST_PACKER_BYTES", 1)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 63),
        (2, "a " * 64),
        *((seed, generate_sentence(seed, seed % 40)) for seed in range(3, 200)),
    ]
    chunks_df = pack_documents(documents(spark, rows), Encoder(), end_id=1, capacity=64)
    chunk_rows = chunks_df.collect()

    tokenized = [(doc_id, [*encode(text), 1]) for doc_id, text in rows]
    expected = [
        (doc_id, i, ids[i : i + 64], len(ids))
        for doc_id, ids in tokenized
        for i in range(0, len(ids), 64)
    ]
    actual = (
        (chunk.doc_id, chunk.start, unpack_token_ids(chunk.token_ids), chunk.doc_tokens)
        for chunk in chunk_rows
    )
    assert sort_rows(actual) == sort_rows(expected)

    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(chunk_rows, key=lambda chunk: chunk.offset):
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    assembled = assemble_sequences(chunks_df, pad_id=7, capacity=64).collect()
    assert len(assembled) == len(chunks_by_sequence)
    for sequence in assembled:
        chunks = chunks_by_sequence[sequence.sequence_id]
        *offsets, n_tokens = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and n_tokens <= 64
        assert unpack_token_ids(sequence.token_ids) == unpack_token_ids(
            b"".join(chunk.token_ids for chunk in chunks)
        ) + [7] * (64 - n_tokens)


def test_packs_corpus_with_under_two_percent_padding_and_no_shuffle(spark):
    docs = spark.read.parquet(f"{get_shared_data_dir('sf0.01')}/documents.parquet")
    chunks_df = pack_documents(docs, Encoder(), end_id=1)
    assert (
        chunks_df.selectExpr(
            "sum(length) / (2048 * count(DISTINCT sequence_id))"
        ).first()[0]
        > 0.98
    )
    assert "Exchange" not in physical_plan(chunks_df)
