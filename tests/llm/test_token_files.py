import shutil
from itertools import accumulate

import pyarrow as pa
import pytest

from rollbook.llm.token_files import SequenceReader, read_documents, write_token_files
from rollbook.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    sort_rows,
    generate_sentence,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a " * 15),
    *((seed, generate_sentence(seed, seed % 30)) for seed in range(2, 150)),
]


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(2, pa.uint16()), (70_000, pa.uint32())]
)
def test_documents_round_trip_in_order_and_sequence_reads_are_zero_copy(
    spark, tmp_path, encode, small_batches, end_id, id_type
):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        documents(spark, ROWS),
        output_dir,
        Encoder(),
        end_id,
        sequence_length=16,
        pad_id=9,
        file_tokens=500,
    )
    files = list((tmp_path / "token files").glob("*.arrow"))
    assert len(files) > 7 and pa.ipc.open_file(files[0]).schema.field(
        "input_ids"
    ).type == pa.list_(id_type, 16)
    shutil.copy(files[0], files[0].with_name("left by a lost task.arrow"))

    stored = read_documents(spark, output_dir).orderBy("start").collect()
    expected = sort_rows((doc_id, [*encode(text), end_id]) for doc_id, text in ROWS)
    assert (
        sort_rows((doc.doc_id, unpack_token_ids(doc.token_ids)) for doc in stored)
        == expected
    )
    assert [doc.doc_id for doc in stored] == [
        *(doc_id for doc_id, _ in expected[1:]),
        None,
    ]
    assert [doc.start for doc in stored] == list(
        accumulate((doc.n_tokens for doc in stored[:-1]), initial=0)
    )

    reader = SequenceReader(output_dir)
    allocated_bytes = pa.total_allocated_bytes()
    sequences = [reader[i] for i in reversed(range(len(reader)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_bytes
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(16, 16)}
    token_mask_pairs = [
        pair
        for ids, mask in sequences
        for pair in zip(ids.to_pylist(), mask.to_pylist())
    ]
    assert [
        token for token, is_real in token_mask_pairs if is_real
    ] == unpack_token_ids(b"".join(doc.token_ids for doc in stored))
    assert {token for token, is_real in token_mask_pairs if not is_real} == {9}
    with pytest.raises(IndexError):
        reader[len(reader)]


def test_empty_corpus_has_no_sequences_and_is_not_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), Encoder(), end_id=2)
    assert len(SequenceReader(str(tmp_path))) == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), str(tmp_path), Encoder(), end_id=2)
