"""Tests that rows already sorted by ID are numbered without a shuffle, and that input order does not affect the IDs."""

from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from rollbook import schemas
from rollbook.catalog import all_queries, get_reference_sql
from rollbook.operators import limits, numbering
from rollbook.sources.scratch import scratch_scope
from tests import support
from tests.support import assert_same_rows, track_shuffled_rows, run_sql, collect_tuples

ROWS = 24_000


def write_feed(data_dir: Path, bronze_ids: list[int]) -> str:
    # Synthetic returns with fixable values, invalid rows, unknown grades, and duplicates far from their originals.
    rng = Random(0)
    records = [
        {
            "school_id": school_id,
            "region": rng.choices(["NCR", support.CAPITAL, "?"], [10, 10, 1])[0],
            "school_type": rng.choice(["Public", "private"]),
            "grade_level": rng.choices(
                ["Grade 7", "Grade 10", "Ungraded"], [10, 10, 1]
            )[0],
            "male_enrollment": str(rng.randrange(50, 70)),
        }
        for school_id in range(ROWS - 500)
    ]
    records += rng.choices(records, k=500)
    rng.shuffle(records)
    rows = support.make_landed_rows(
        *(
            row | {"bronze_id": bronze_id}
            for row, bronze_id in zip(records, bronze_ids, strict=True)
        )
    )
    support.write_tables(
        data_dir,
        region_aliases=[("NCR", support.CAPITAL), (support.CAPITAL, support.CAPITAL)],
    )
    raw_table = support.arrow_table(rows, schemas.LANDING_SCHEMA)
    pq.write_table(raw_table, data_dir / "enrollment_raw.parquet", row_group_size=3000)
    return str(data_dir)


@pytest.fixture(scope="module")
def ordered_feed(tmp_path_factory) -> str:
    return write_feed(
        tmp_path_factory.mktemp("ordered"),
        sorted(Random(1).sample(range(ROWS + 2000), ROWS)),
    )


@pytest.fixture(autouse=True)
def short_runs(monkeypatch) -> None:
    """Lower the size limits so a feed of `ROWS` rows counts as large, with many sorted runs crossing task boundaries."""
    monkeypatch.setattr(limits, "ONE_TASK_BYTES", 2**16)
    monkeypatch.setattr(limits, "TASK_FILE_BYTES", 2**16)
    monkeypatch.setattr(limits, "RUN_BITS", 10)
    monkeypatch.setattr(limits, "FILE_ROWS", 350)


def shuffles_per_row(spark, query_name: str, data_dir: str) -> float:
    """Assert that a query matches its reference SQL and return the average number of shuffles per input row."""
    with track_shuffled_rows(spark) as get_shuffled_row_count:
        result = all_queries()[query_name](spark, data_dir).toArrow()
    assert_same_rows(result, run_sql(get_reference_sql(query_name), data_dir))
    return get_shuffled_row_count() / ROWS


def test_fact_ids_are_assigned_without_shuffle(spark, tmp_path):
    overrides = (
        {"male_enrollment": i, "grade_level": "Grade 7" if i % 50 else "Ungraded"}
        for i in range(ROWS)
    )
    data_dir = support.write_tables(
        tmp_path, enrollment_history=support.silver_rows(*overrides)
    )
    assert shuffles_per_row(spark, "build_gold", data_dir) < 0.1


@pytest.mark.parametrize("in_runs", [False, True])
def test_both_strategies_compute_same_offsets_for_unsorted_input(spark, in_runs):
    keys = [-(2**63), *range(-3000, 0, 7), None, *range(0, 3000, 7), 2**63 - 1]
    weights = [i % 3 for i in range(len(keys))]
    df = support.table(spark, zip(keys, weights), "key bigint, weight int").repartition(
        5
    )
    offsets_df = numbering.materialize_with_offsets(
        df, "key", {"before": "weight"}, len(keys), in_runs
    )
    assert Counter(collect_tuples(offsets_df, "key", "before")) == Counter(
        zip(keys, accumulate(weights, initial=0))
    )


def test_materialized_runs_do_not_leak_tables_or_files(spark):
    initial_tables = spark.catalog.listTables()
    with scratch_scope():
        offsets_df = numbering.materialize_with_offsets(
            spark.range(5000), "id", {"before": "1"}, 5000, in_runs=True
        )
        files = [Path(uri.removeprefix("file://")) for uri in offsets_df.inputFiles()]
        assert spark.catalog.listTables() == initial_tables
        assert offsets_df.filter("before = id").count() == 5000 and all(
            map(Path.exists, files)
        )
    assert files and not any(map(Path.exists, files))
