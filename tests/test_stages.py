"""Tests for stage job outputs and for their behavior when rerun or interrupted."""

from collections import Counter

import duckdb
import pytest
from rollbook.plans import bronze, exports, gold, rebuild, report, views
from rollbook.plans.facts import SilverFacts
from rollbook.quality.integrity import check_layers
from rollbook.quality.queries import star_constraint_checks
from rollbook.schemas import CONTENT_COLUMNS
from rollbook.sources.landing import Landing
from tests import support
from tests.support import (
    CAPITAL,
    HEADER,
    NOON,
    assert_same_rows,
    counts,
    make_landed_df,
    collect_tuples,
    write_files,
)

EXPORTS = {
    "b.csv": (
        f"{HEADER}\n2023-2024,2023,2024,Davao,Private,Grade 10,5,5,10\n2023-2024,2023,2024,,Public,Grade 7,1,1,2\n"
    ),
    "a.csv": f"{HEADER}\n2023-2024,2023,2024,NCR,Public,Grade 7,60,40,\n",
    "c.csv": HEADER,
}


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "landing", EXPORTS)


def test_second_load_continues_id_sequence_and_preserves_existing_data(
    spark, warehouse, folder
):
    load_results, bronze_dirs = [], []
    for _ in range(2):
        with warehouse.change() as txn:
            load_results.append(
                bronze.load(txn, Landing(spark, folder), ingested_at=NOON)
            )
        bronze_dirs.append(txn.folders(bronze.BRONZE))

    assert load_results == [(3, 3, 2), (3, 6, 4)]
    assert bronze_dirs[1][0] == bronze_dirs[0][0]
    bronze_df = warehouse.read(bronze.BRONZE)
    log_df = warehouse.read(bronze.INGESTION_LOG)
    assert collect_tuples(bronze_df, "bronze_id", "region") == list(
        enumerate(["NCR", "Davao", None] * 2, start=1)
    )
    assert collect_tuples(log_df, "log_id", "rows_ingested") == list(
        enumerate([1, 2, 0] * 2, start=1)
    )
    assert {
        *bronze_df.toArrow()["ingested_at"].to_pylist(),
        *log_df.toArrow()["ingested_at"].to_pylist(),
    } == {NOON}


def test_incremental_load_without_new_files_skips_commit(spark, warehouse, folder):
    loaded_counts = []
    for _ in range(2):
        with warehouse.change() as txn:
            loaded_counts.append(bronze.load_new_files(txn, Landing(spark, folder)))
    assert loaded_counts == [3, 0] and warehouse.snapshot().version == 1


def test_gold_avoids_year_label_fanout_and_excludes_unknown_grades(
    spark, warehouse, islands
):
    silver_df = support.silver(
        spark,
        counts(32, 1, 33),
        {"sy": "SY2023", **counts(0, 4, 4)},
        {"grade_level": "Grade 13", "region_clean": "Atoll"},
    )
    with warehouse.change() as txn:
        assert gold.rebuild(txn, silver_df, islands) == 2
    assert sorted(collect_tuples(txn.read(gold.FACT))) == [
        (1, 2, 1, 8, 2, 32, 1, 33, 0.0312),
        (2, 2, 1, 8, 2, 0, 4, 4, None),
    ]
    assert sorted(collect_tuples(txn.read(gold.DIM_REGION))) == [
        (1, "Atoll", "Unknown"),
        (2, CAPITAL, "Luzon"),
    ]
    assert collect_tuples(txn.read(gold.DIM_SCHOOL_TYPE))[2] == (
        3,
        "SUCs/LUCs",
        "Government",
    )
    assert collect_tuples(txn.read(gold.DIM_GRADE_LEVEL))[6:8] == [
        (7, "Grade 6", "Elementary", 6),
        (8, "Grade 7", "Junior High School", 7),
    ]

    txn.replace(gold.DIM_REGION, txn.read(gold.DIM_REGION).filter("region_id = 1"))
    assert collect_tuples(check_layers(txn).filter("violations > 0")) == [
        (gold.FACT, "region_id", "foreign_key", 2, 2)
    ]


def test_star_schema_satisfies_all_constraints(spark, awkward_tables):
    checks = collect_tuples(
        star_constraint_checks(spark, awkward_tables.folder), "kind", "violations"
    )
    assert Counter(checks) == {
        ("not_null", 0): 23,
        ("primary_key", 0): 5,
        ("foreign_key", 0): 4,
    }


def test_views_match_across_star_schema_cube_silver_and_published_files(
    spark, warehouse, awkward_tables
):
    for history_df in (support.silver(spark, {}), awkward_tables.history):
        with warehouse.change() as txn:
            gold.rebuild(txn, history_df, awkward_tables.islands)
    views.register(gold.load_star_schema(txn))
    for name, (build_view, _) in views.VIEWS.items():
        expected = build_view(
            SilverFacts(awkward_tables.history, awkward_tables.islands)
        ).toArrow()
        assert_same_rows(spark.table(name).toArrow(), expected)
        assert_same_rows(build_view(gold.cube(txn)).toArrow(), expected)
        parquet_glob = (
            f"{warehouse.root.removeprefix('file:')}/published/{name}/*.parquet"
        )
        assert_same_rows(duckdb.read_parquet(parquet_glob).to_arrow_table(), expected)


def test_new_run_overwrites_bronze(warehouse, folder):
    for run_id in ("first", "second"):
        rebuild.run_bronze_stage(warehouse, run_id, folder)
    assert collect_tuples(warehouse.read(bronze.BRONZE), "bronze_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_csv_export_overwrites_previous_export_and_round_trips(spark, warehouse):
    # Synthetic field values covering every case that needs quoting.
    values = [
        " padded ",
        'a "b", c',
        "two\nlines",
        "two\r\nlines",
        "cr\rcr",
        "back\\slash\\",
        '\\"',
        "#x",
        "ñ\x00😀",
        '"',
    ]
    df = make_landed_df(spark, *({"region": value} for value in values))
    for export_df in (make_landed_df(spark, {"ay_start": "x"}), df):
        with warehouse.change() as txn:
            exports.export_csv(txn, export_df)
    assert collect_tuples(
        exports.read_csv_export(txn), *CONTENT_COLUMNS
    ) == collect_tuples(df, *CONTENT_COLUMNS)
    assert collect_tuples(txn.read(exports.CSV_EXPORT_TOTALS)) == [
        ("2023", len(values), 100 * len(values))
    ]
    reloaded_df = Landing(spark, exports.get_csv_export_path(txn)).rows()
    assert collect_tuples(reloaded_df, "region") == sorted(zip(values))
