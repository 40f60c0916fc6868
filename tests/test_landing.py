"""Tests for reading CSV exports. All malformed files here are synthetic test data."""

import csv
import io
from random import Random

import pytest

from rollbook.plans import bronze
from rollbook.plans.cleaning import with_row_hash
from rollbook.schemas import CONTENT_COLUMNS, DELIVERED_FILES_SCHEMA
from rollbook.sources.csv_records import NULL_TOKENS
from rollbook.sources.landing import Landing, restore_files
from tests.support import (
    HEADER,
    LANDED_ROW,
    NOON,
    make_landed_df,
    table,
    collect_tuples,
    write_files,
)


@pytest.fixture(params=["whole files", "split files"])
def landing(request, spark, tmp_path):
    """Return a Landing factory. The split variant uses tiny blocks that often end inside a quoted field."""

    def make_landing_zone(files, block_bytes=7):
        landing_dir = write_files(tmp_path / "landing", files)
        return (
            Landing(spark, landing_dir)
            if request.param == "whole files"
            else Landing(spark, landing_dir, block_bytes)
        )

    return make_landing_zone


def parse_reference_csv(text):
    """Return (region, sy) for each complete record, as parsed by Python's csv module."""
    # The sentinel line is either its own record or part of an unclosed quoted field, so always drop the last record.
    header, *records, _ = (
        record
        for record in csv.reader(io.StringIO(f"{text}\nend", newline=""))
        if record
    )
    rows = [dict(zip(header, record)) for record in records]
    return [
        tuple(
            None if row.get(name, "") in NULL_TOKENS else row[name]
            for name in ("region", "sy")
        )
        for row in rows
    ]


def test_parser_matches_python_csv_on_random_input(landing):
    rng = Random(1)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", "é b", "NA"]
    files = {
        f"{i}.csv": "sy,x,region\n" + "".join(rng.choices(tokens, k=900)) + "z"
        for i in range(8)
    }
    expected = [
        (name, row_no, *fields)
        for name in files
        for row_no, fields in enumerate(parse_reference_csv(files[name]), start=1)
    ]
    assert (
        collect_tuples(landing(files).rows(), "source_file", "row_no", "region", "sy")
        == expected
    )


def test_quoted_field_can_span_multiple_blocks(landing):
    note = 'said "no",\n\n' * 200
    escaped_note = note.replace('"', '""')
    df = landing({"a.csv": f'region,sy\nfirst,1\n"{escaped_note}",2\nlast,3\n'}).rows()
    assert collect_tuples(df, "row_no", "region", "sy") == [
        (1, "first", "1"),
        (2, note, "2"),
        (3, "last", "3"),
    ]


def test_unclosed_quote_is_logged_and_only_preceding_records_are_loaded(
    landing, warehouse
):
    files = {
        "a.csv": 'region\nfirst\n"second\n' + "later\n" * 1000,
        "b.csv": 'region,"sy\nx,1\n',
        "c.csv": 'region\n"closed\nat the very end"',
    }
    with warehouse.change() as txn:
        bronze.load(txn, landing(files))
    assert collect_tuples(txn.read(bronze.BRONZE), "bronze_id", "region") == [
        (1, "first"),
        (2, "closed\nat the very end"),
    ]
    assert collect_tuples(
        txn.read(bronze.INGESTION_LOG), "source_file", "rows_ingested", "status"
    ) == [
        ("a.csv", 1, "UNCLOSED_QUOTE"),
        ("b.csv", 0, "UNCLOSED_QUOTE"),
        ("c.csv", 1, "SUCCESS"),
    ]


def test_header_can_contain_line_breaks(landing):
    header = '"notes\nof the\nhead teacher",sy,region'
    landing_zone = landing({"a.csv": f"\n\n\n\n\n\n\n\n\n{header}\nfine,1,x\nlate,2,y"})
    assert collect_tuples(landing_zone.headers()) == [("a.csv", header)]
    assert collect_tuples(landing_zone.rows(), "row_no", "sy", "region") == [
        (1, "1", "x"),
        (2, "2", "y"),
    ]


def test_columns_are_mapped_by_header_per_file(landing):
    landing_zone = landing(
        {
            "a.csv": "sy,region\n1,x\n \t\n\n2\n3,z,extra\n,\n",
            "b.csv": '\N{BYTE ORDER MARK}\r\n" REGION\t",Sy,region\r\nx,"1",ignored',
            "c.csv": "sy,region,remarks\n1,x,\n1,x,late\n1,x,NA\n",
            "empty.csv": "",
            "header.csv": "sy\n",
            "skipped.CSV": "sy\n1\n",
        }
    )
    rows = collect_tuples(
        landing_zone.rows(),
        "source_file",
        "row_no",
        "sy",
        "region",
        "total_enrollment",
        "row_hash",
    )
    assert [row[:5] for row in rows] == [
        ("a.csv", 1, "1", "x", None),
        ("a.csv", 2, "2", None, None),
        ("a.csv", 3, "3", "z", None),
        ("a.csv", 4, None, None, None),
        ("b.csv", 1, "1", "x", None),
        *(("c.csv", row_no, "1", "x", None) for row_no in (1, 2, 3)),
    ]
    (
        base_hash,
        _,
        _,
        _,
        reordered_hash,
        empty_remark_hash,
        remark_hash,
        null_remark_hash,
    ) = (row[5] for row in rows)
    assert (
        base_hash == reordered_hash
        and empty_remark_hash == null_remark_hash
        and len({base_hash, empty_remark_hash, remark_hash}) == 3
    )
    assert collect_tuples(landing_zone.headers(), "source_file", "header") == [
        ("a.csv", "sy,region"),
        ("b.csv", '" REGION\t",Sy,region'),
        ("c.csv", "sy,region,remarks"),
        ("empty.csv", None),
        ("header.csv", "sy"),
    ]


def test_long_fields_and_records_are_not_truncated(landing):
    text = (
        "region,sy\n"
        + '"'
        + 'a""' * 300_000
        + "\n" * 50_000
        + '",1'
        + ',"x"' * 50_000
        + "\n" * 100_000
    )
    df = landing({"a.csv": text}, block_bytes=10_000).rows()
    assert collect_tuples(df, "region", "sy") == [('a"' * 300_000 + "\n" * 50_000, "1")]


def test_csv_record_hash_matches_equivalent_landed_row(spark, tmp_path):
    text = f"school_id,{HEADER}\n" + ",".join(
        str(LANDED_ROW[name]) for name in CONTENT_COLUMNS
    )
    csv_df = Landing(spark, write_files(tmp_path, {"a.csv": text})).rows()
    assert collect_tuples(csv_df, "row_hash") == collect_tuples(
        with_row_hash(make_landed_df(spark, {})), "row_hash"
    )


def test_source_file_names_are_preserved(spark, tmp_path):
    names = [
        "a b+c.csv",
        "révision [1].csv",
        "100%25.csv",
        "renamed~1.csv",
        "_x.csv",
        ".x.csv",
        "é" * 125 + ".csv",
    ]
    landing_dir = write_files(tmp_path / "in coming", dict.fromkeys(names, "sy\n1"))
    write_files(tmp_path / "in coming" / "archive", {"old.csv": "sy\n1"})
    landing_zone = Landing(spark, landing_dir)
    assert (
        collect_tuples(landing_zone.files(), "source_file")
        == collect_tuples(landing_zone.rows(), "source_file")
        == sorted(zip(names))
    )


def test_restore_files_preserves_filesystem_unsafe_names(spark, tmp_path):
    names = [
        "plain +.csv",
        "_a.csv",
        ".b.csv",
        "c:d.csv",
        "../e.csv",
        "é +.csv",
        "renamed~f.csv",
        "é" * 300 + ".csv",
    ]
    restore_files(
        table(spark, [(name, NOON, "sy\né") for name in names], DELIVERED_FILES_SCHEMA),
        str(tmp_path / "a b"),
    )
    assert (tmp_path / "a b" / "plain +.csv").read_text("utf-8") == "sy\né"
    assert collect_tuples(
        Landing(spark, str(tmp_path / "a b")).rows(), "source_file"
    ) == sorted(zip(names))


def test_only_selected_files_are_opened(landing, tmp_path):
    landing_zone = landing({f"{i}.csv": f"sy\n{i}" for i in range(5)})
    selected_files_df = landing_zone.files().filter("source_file IN ('1.csv', '3.csv')")
    (tmp_path / "landing" / "2.csv").unlink()
    assert collect_tuples(
        landing_zone.rows(landing_zone.pieces(selected_files_df)), "sy"
    ) == [("1",), ("3",)]


def test_source_file_includes_partition_directory(spark, tmp_path):
    for year in (2020, 2021):
        write_files(tmp_path / f"year={year}", {"a.csv": f"sy\n{year}"})
    df = Landing(spark, str(tmp_path)).rows()
    assert collect_tuples(df, "source_file", "sy") == [
        ("year=2020/a.csv", "2020"),
        ("year=2021/a.csv", "2021"),
    ]
