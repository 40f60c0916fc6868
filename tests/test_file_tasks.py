"""Tests that Python workers process text in bounded batches, regardless of the number of files per task."""

import pyarrow as pa

from rollbook.sources import file_tasks
from rollbook.sources.landing import restore_files


def test_restore_files_sends_small_batches_to_workers(spark, tmp_path, monkeypatch):
    def record_batch_sizes(uri, batches):
        (tmp_path / "sizes").write_text(" ".join(str(len(batch)) for batch in batches))
        yield from ()

    monkeypatch.setattr(file_tasks, "write_files", record_batch_sizes)
    files_df = spark.range(200, numPartitions=1).selectExpr(
        "id || '.csv' AS file_name", "space(100000) AS file_text"
    )
    restore_files(files_df, str(tmp_path / "landing"))
    sizes = list(map(int, (tmp_path / "sizes").read_text().split()))
    assert sum(sizes) == 200 and max(sizes) <= 30


def test_files_are_read_in_small_batches(tmp_path):
    (tmp_path / "a.csv").write_text("x\n" * 50_000)
    blocks = pa.RecordBatch.from_pylist([{"path": "a.csv", "block": 0}] * 200)
    sizes = [
        len(batch)
        for batch in file_tasks.read_blocks(tmp_path.as_uri(), 2**20, iter([blocks]))
    ]
    assert sum(sizes) == 200 and max(sizes) <= 30
