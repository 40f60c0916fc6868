"""End-to-end tests that run the CLI commands in typical workflow order."""

import pytest

from rollbook import cli
from rollbook.plans.bronze import BRONZE
from rollbook.sources.warehouse import Warehouse
from tests.support import CAPITAL, HEADER, collect_tuples, write_files

FIRST_EXPORT = f"""{HEADER}
2023-2024,2023,2024,NCR,Public,Grade 7,600,400,1000
2023-2024,2023,2024,NCR,Public,Grade 7,600,400,1000
,2023,2024,Metro Manila,public,Grade 10,400,350,
2023-2024,2023,2024,Manila,Public,Grade 8,1,1,2
"""


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a command in the test session, checks its exit status and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, status=0):
        assert cli.main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run_command


def test_full_rebuild_then_incremental_updates(spark, run, tmp_path, awkward_tables):
    landing = tmp_path / "landing"
    root = tmp_path / "warehouse"
    write_files(landing, {"first.csv": FIRST_EXPORT})
    assert "No problems" in run("headers", landing)
    output = run("rebuild", landing, root)
    assert "1,750" in output and CAPITAL in output and "75.0" in output

    write_files(
        landing,
        {
            "second.csv": FIRST_EXPORT
            + "2023-2024,2023,2024,Davao,Public,Grade 1,5,5,10"
        },
    )
    write_files(tmp_path, {"aliases.csv": f"spelling,region_name\nManila,{CAPITAL}"})
    run("bronze", landing, root, "--new-only")
    run("watch", landing, root)
    run("silver", root, "--new-only")
    run("replay", root, "--aliases", tmp_path / "aliases.csv")
    run("gold", root)
    assert "silver_enrollment/write=" in run("compact", root)
    assert "No problems" in run("check", root)
    assert "1,762" in run("report", root)
    assert "ay_start=2023" in run("export", root)

    query = """
        SELECT (SELECT count(*) FROM bronze_enrollment_raw) AS landed, total_male FROM vw_national_enrollment_trend
    """
    run("sql", root, query, "--output", tmp_path / "answer")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [(9, 1006)]

    run("register", f"{awkward_tables.folder}/school_register.parquet", root)
    assert "CYCLE" in run("query", "school_successors", root)
    assert "Mindanao" in run("query", "enrollment_rollup", root)
    assert "DROPPED_COPY" in run("query", "route_rows", root)


def test_export_is_idempotent_and_reloads_all_rows(spark, run, tmp_path):
    years = (2021, 2022, 2023)
    records = "".join(
        f"\n{year}-{year + 1},{year},{year + 1},NCR,Public,Grade 7,6,4,10"
        for year in years
    )
    run(
        "rebuild",
        write_files(tmp_path / "landing", {"all.csv": HEADER + records}),
        tmp_path / "first",
    )
    for _ in range(2):
        run("export", tmp_path / "first")

    export_dir = tmp_path / "first" / "published" / "csv_export"
    assert sorted(file.parent.name for file in export_dir.rglob("*.csv")) == [
        f"year_folder={year}" for year in years
    ]
    run("bronze", export_dir, tmp_path / "loaded", "--new-only")
    run("watch", export_dir, tmp_path / "watched")
    run("bronze", export_dir, tmp_path / "watched", "--new-only")
    for target in ("loaded", "watched"):
        assert collect_tuples(
            Warehouse(spark, str(tmp_path / target)).read(BRONZE), "ay_start"
        ) == list(zip(years))


def test_incomplete_header_fails_validation(run, tmp_path):
    write_files(tmp_path, {"short.csv": HEADER.replace("region,", "")})
    assert "INCOMPLETE" in run("headers", tmp_path, status=1)


def test_named_queries_are_listed_and_run(run, awkward_tables):
    assert "bronze_audit: The files and rows in Bronze" in run("list")
    assert "rows_stored" in run("query", "bronze_audit", awkward_tables.folder)
