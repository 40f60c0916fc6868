"""Tests that shuffle volume stays low and that task count, rather than task size, grows with the input."""

from random import Random
from string import digits

import pytest
from pyspark.sql import functions as F

from rollbook.analytics.returns import get_latest_register_entries
from rollbook.catalog import all_queries, get_reference_sql
from rollbook.functions.dates import utc
from rollbook.models import dropout, forecast
from rollbook.operators import bloom, limits
from rollbook.quality import plausibility
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import InputTables
from tests import support
from tests.support import assert_same_rows, run_sql, summed_metric, collect_tuples

SCHOOLS = 1500
FRACTION_DIGITS = 4000


@pytest.fixture(scope="module")
def bulky_feed(tmp_path_factory) -> str:
    # Synthetic data: every row has a long, incompressible fractional part that cleaning truncates.
    rng = Random(0)
    rows = [
        {
            "school_id": school_id or None,
            "region": {0: "?", 1: support.CAPITAL}.get(school_id % 300, "NCR"),
            "male_enrollment": "60." + "".join(rng.choices(digits, k=FRACTION_DIGITS)),
        }
        for school_id in range(SCHOOLS)
    ]
    ingested_rows = (
        row
        | {
            "ingested_at": utc(rng.choice([2019, 2021, 2023])),
            "source_file": f"{rng.randrange(5)}.csv",
        }
        for row in rows + rows[::60]
    )
    tables = {
        "enrollment_raw": support.make_landed_rows(*ingested_rows),
        "region_aliases": [("NCR", support.CAPITAL)],
    }
    return support.write_tables(tmp_path_factory.mktemp("bulky"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "upsert_latest_returns",
        "dedupe_keep_first",
        "route_rows",
    ],
)
def test_raw_values_of_unique_rows_are_not_shuffled(
    spark, bulky_feed, monkeypatch, name
):
    monkeypatch.setattr(limits, "ONE_TASK_BYTES", 2**18)
    with summed_metric(spark, "shuffleWriteBytes") as get_shuffle_bytes:
        result = all_queries()[name](spark, bulky_feed).toArrow()
    assert_same_rows(result, run_sql(get_reference_sql(name), bulky_feed))
    assert get_shuffle_bytes() < SCHOOLS * FRACTION_DIGITS / 4


@pytest.mark.parametrize("room", [2**20, 0], ids=["roomy", "overfull"])
def test_duplicate_key_filter_never_marks_duplicates_as_unique(
    spark, monkeypatch, room
):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", room)
    df = materialize(
        spark.range(10_000).selectExpr("id", "nullif(id % 9500, 0) AS key")
    )
    unique, candidates = (
        collect_tuples(part, "id")
        for part in bloom.DuplicateKeyFilter(df, ["key"]).split(df)
    )
    assert sorted(unique + candidates) == collect_tuples(df, "id")
    assert all(500 <= row_id < 9500 for (row_id,) in unique)
    assert (len(unique) > 8500) == bool(room)


@pytest.fixture(scope="module")
def many_files(spark, awkward_tables, tmp_path_factory) -> InputTables:
    data_dir = tmp_path_factory.mktemp("many_files")
    tables = {
        "enrollment_raw": (support.make_landed_df(spark, {}), "bronze_id"),
        "enrollment_history": (support.silver(spark, {"ay_start": 2022}), "silver_id"),
        "school_register": (awkward_tables.register.limit(1), "entry_id"),
    }
    for name, (template_df, key) in tables.items():
        df = template_df.withColumn(
            key, F.expr("explode(sequence(1L, 8000L))")
        ).withColumn("school_id", F.col(key))
        df.write.option("maxRecordsPerFile", 500).parquet(f"{data_dir}/{name}.parquet")
    awkward_tables.islands.write.parquet(f"{data_dir}/region_islands.parquet")
    return InputTables(spark, str(data_dir))


@pytest.fixture
def tiny_tasks(monkeypatch, settings) -> None:
    """Lower the task size limits so that `many_files` needs more than the session's four tasks."""
    monkeypatch.setattr(limits, "TASK_FILE_BYTES", 2**15)
    monkeypatch.setattr(limits, "TASK_SHUFFLE_BYTES", 2**10)
    monkeypatch.setattr(limits, "PARTITION_INPUT_BYTES", 2**13)
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})


def test_forecast_partition_count_scales_with_input(many_files, tiny_tasks):
    features_df = forecast.build_forecast_features(many_files.history, 2022)
    assert features_df.rdd.getNumPartitions() > 8 and features_df.count() == 8000


def test_dropout_cohort_partition_count_scales_with_input(many_files, tiny_tasks):
    assert (
        dropout.build_cohort_features(
            many_files.history, many_files.register, 2022
        ).rdd.getNumPartitions()
        > 8
    )
    schools_df = get_latest_register_entries(many_files.register, "setting")
    assert (
        "Sort" not in support.physical_plan(schools_df) and schools_df.count() == 8000
    )


def test_gap_detection_partition_count_scales_with_input(many_files, tiny_tasks):
    assert plausibility.find_gaps(many_files.history).rdd.getNumPartitions() > 8


@pytest.mark.parametrize("name", ["export_csv_by_year", "star_wide_export"])
def test_export_splits_large_year_across_tasks(spark, many_files, tiny_tasks, name):
    original_conf = spark.conf.getAll
    exported_df = all_queries()[name](spark, many_files.folder)
    assert len(exported_df.inputFiles()) > 8 and exported_df.count() == 8000
    assert spark.conf.getAll == original_conf
