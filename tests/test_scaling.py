"""Tests for the physical plans and size-dependent strategies that keep jobs fast on large tables."""

import re

import pytest

from rollbook.catalog import all_queries
from rollbook.operators import limits
from rollbook.operators.joins import lookup_join
from rollbook.plans import bronze, cleaning
from rollbook.sources.landing import Landing
from rollbook.sources.scratch import materialize
from tests.support import (
    HEADER,
    make_landed_df,
    physical_plan,
    track_shuffled_rows,
    write_files,
)

QUERIES = all_queries()

# HotSpot does not JIT-compile methods larger than this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(spark, awkward_tables):
    return lambda name: physical_plan(QUERIES[name](spark, awkward_tables.folder))


def test_kpi_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("kpi_survival_summary")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "ay_start",
        "region_clean",
        "school_type_clean",
        "grade_level",
        "total_enrollment",
    ]
    assert (
        "EqualTo(ay_start,2023)" in plan
        and "In(grade_level, [Grade 10,Grade 7])" in plan
    )


@pytest.mark.parametrize("name", ["kpi_jhs_parity", "kpi_regional_extremes"])
def test_kpi_for_single_year_label_pushes_down_year_filter(plan_of, name):
    assert "GreaterThanOrEqual(ay_start," in plan_of(name)


@pytest.mark.parametrize(
    "name", ["vw_national_enrollment_trend", "vw_dropout_proxy", "cohort_projection"]
)
def test_silver_is_scanned_once(plan_of, name):
    assert plan_of(name).count("ReadSchema") == 1


def test_per_school_windows_share_one_shuffle(plan_of):
    assert plan_of("cohort_projection").count("hashpartitioning") == 2


def test_audit_sample_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of("audit_sample"))


def test_bronze_load_does_not_shuffle_records_of_split_files(
    spark, warehouse, tmp_path
):
    landing_dir = write_files(
        tmp_path / "landing", {"a.csv": HEADER + '\n"x\ny"' * 50_000, "b.csv": HEADER}
    )
    with track_shuffled_rows(
        spark
    ) as get_shuffled_row_count, warehouse.change() as txn:
        assert (
            bronze.load(
                txn, Landing(spark, landing_dir, block_bytes=30_000)
            ).rows_loaded
            == 50_000
        )
    assert get_shuffled_row_count() < 100


@pytest.mark.parametrize(
    "note",
    [
        "repeat('x', 7000)",
        "array(struct(repeat('x', 7000)))",
        "map(1, repeat('x', 7000))",
    ],
)
def test_small_file_with_long_repeated_strings_is_not_broadcast(spark, note):
    notes_df = materialize(spark.range(10_000).selectExpr("id", f"{note} AS note"))
    assert limits.estimate_size_in_bytes(notes_df) < 2**20
    assert limits.can_broadcast(notes_df.select("id")) and not limits.can_broadcast(
        notes_df
    )
    assert "SortMergeJoin" in physical_plan(
        lookup_join(spark.range(10), notes_df, ["id"])
    )


def test_small_file_with_high_row_count_is_not_broadcast(spark):
    assert not limits.can_broadcast(
        materialize(spark.range(2 * 10**6).selectExpr("1 AS key"))
    )


def test_cleaning_parses_each_number_once_and_stays_under_jit_limit(
    awkward_tables, settings
):
    settings({"spark.sql.adaptive.enabled": False})
    valid_df = cleaning.select_valid_rows(
        cleaning.deduplicate_and_validate(awkward_tables.raw, awkward_tables.aliases)
    )
    assert physical_plan(valid_df).count("RLIKE") == 5
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", physical_plan(valid_df, "codegen")
    )
    assert method_sizes and max(map(int, method_sizes)) < JIT_LIMIT
