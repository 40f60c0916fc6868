from pathlib import Path
from unittest.mock import Mock

import pytest

from rollbook.session import run_concurrently
from rollbook.sources.scratch import (
    IterationState,
    materialize,
    scratch_path,
    scratch_scope,
)
from rollbook.sources.tables import read_lookup
from tests.support import table, collect_tuples, write_files


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_transaction_is_atomic(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("numbers", spark.range(2))
    with pytest.raises(RuntimeError), warehouse.change() as txn:
        txn.replace("numbers", spark.range(5))
        txn.append("other", spark.range(1))
        txn.notes("job")["done"] = True
        assert txn.read("numbers").count() == 5
        raise RuntimeError

    snapshot = warehouse.snapshot()
    assert list(snapshot) == ["numbers"] and snapshot.notes("job") == {}
    assert collect_tuples(snapshot.read("numbers"), "id") == [(0,), (1,)]
    assert sorted(snapshot.retired_folders()) == sorted(
        txn.folders("numbers") + txn.folders("other")
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("numbers", spark.range(3))
    snapshot_df = warehouse.read("numbers")
    with warehouse.change() as txn:
        txn.replace("numbers", snapshot_df.filter("id > 1"))
    assert (snapshot_df.count(), warehouse.read("numbers").count()) == (3, 1)


def test_second_concurrent_commit_fails(spark, warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.append("numbers", spark.range(1))
    second_txn.append("numbers", spark.range(2))
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert warehouse.read("numbers").count() == 1


def test_appends_enforce_schema_and_can_be_compacted(spark, warehouse):
    with warehouse.change() as txn:
        txn.create("numbers", "id bigint")
        assert txn.read("numbers").count() == 0
        with pytest.raises(ValueError, match="numbers holds"):
            txn.append("numbers", spark.range(1).selectExpr("string(id) AS id"))
        txn.append("numbers", spark.range(2))
        txn.append("numbers", spark.range(1))
        txn.compact("numbers")
    assert len(warehouse.snapshot().folders("numbers")) == 1
    assert collect_tuples(warehouse.read("numbers"), "id") == [(0,), (0,), (1,)]


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    with warehouse.change() as first_txn:
        first_txn.replace(
            "notes",
            table(spark, [(1, "old"), (2, "old")], "year int, note string"),
            partition_by="year",
        )
    with warehouse.change() as second_txn:
        second_txn.replace_partitions(
            "notes",
            table(spark, [(2, "new"), (3, "new")], "year int, note string"),
            "year",
        )
    assert sorted(collect_tuples(warehouse.read("notes"))) == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]
    assert first_txn.folders("notes")[0] in second_txn.folders("notes")
    assert second_txn.retired_folders() == first_txn.folders("notes")[1:]


def test_snapshot_uses_latest_commit_when_older_commits_are_deleted(spark, warehouse):
    for row_count in (1, 2, 3):
        with warehouse.change() as txn:
            txn.replace("numbers", spark.range(row_count))
    min((local(warehouse.root) / "_commits").glob("*.json")).unlink()
    assert (warehouse.snapshot().version, warehouse.read("numbers").count()) == (3, 3)


def test_draft_is_published_only_on_commit_and_retires_previous_version(
    spark, warehouse, monkeypatch
):
    def count_published_rows():
        return spark.read.parquet(warehouse.snapshot().published("numbers")).count()

    with warehouse.change() as txn:
        spark.range(1).write.parquet(txn.draft("numbers"))
    spark.range(2).write.parquet(warehouse.begin().draft("numbers"))
    assert count_published_rows() == 1

    with monkeypatch.context() as patch, pytest.raises(
        OSError
    ), warehouse.change() as txn:
        patch.setattr(txn, "_publish_drafts", Mock(side_effect=OSError))
        spark.range(3).write.parquet(txn.draft("numbers"))
    warehouse.begin().commit()
    assert (
        count_published_rows() == 3 and len(warehouse.snapshot().retired_folders()) == 2
    )


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="no table numbers"):
        warehouse.read("numbers")


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (inner_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert local(inner_df.inputFiles()[0]).exists()
    assert not local(inner_df.inputFiles()[0]).exists()
    assert outer_df.count() == 3


def test_iteration_state_retains_only_latest_result(spark):
    state = IterationState(spark)
    first_df = state.store(lambda: spark.range(3))
    second_df = state.store(lambda: first_df.filter("id > 0"))
    assert second_df.count() == 2 and not local(first_df.inputFiles()[0]).exists()


def test_scratch_path_is_under_checkpoint_dir(spark, tmp_path):
    session = Mock(
        _jvm=spark._jvm, _jsc=spark._jsc, conf={"spark.checkpoint.dir": str(tmp_path)}
    )
    assert local(scratch_path(session, "test")).is_relative_to(tmp_path)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "test")


def test_read_lookup_deduplicates_rows_and_rejects_conflicting_values(spark, tmp_path):
    write_files(
        tmp_path,
        {"good.csv": "name,key\nx,a\nx,a\nx,b\n", "bad.csv": "key,name\na,x\na,y\n"},
    )
    assert sorted(
        collect_tuples(read_lookup(spark, str(tmp_path / "good.csv"), "key", "name"))
    ) == [("a", "x"), ("b", "x")]
    with pytest.raises(ValueError, match="'a'"):
        read_lookup(spark, str(tmp_path / "bad.csv"), "key", "name")
