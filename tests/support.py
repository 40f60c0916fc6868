"""Helpers for building small test tables and comparing results against reference SQL."""

import io
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rollbook import schemas
from rollbook.sources.tables import SCHEMAS

HEADER = ",".join(schemas.CSV_COLUMNS)
NOON = datetime(2023, 9, 1, 12, tzinfo=UTC)
CAPITAL = "NCR - National Capital Region"

LANDED_ROW = {
    "source_file": "export.csv",
    "ingested_at": NOON,
    "school_id": 1,
    "sy": "2023-2024",
    "ay_start": "2023",
    "ay_end": "2024",
    "region": "NCR",
    "school_type": "Public",
    "grade_level": "Grade 7",
    "male_enrollment": "60",
    "female_enrollment": "40",
    "total_enrollment": "100",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_shared_data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, selecting and sorting by ``columns`` if any are given."""
    return [
        tuple(row)
        for row in (df.select(*columns).orderBy(*columns) if columns else df).collect()
    ]


def counts(male: object, female: object, total: object) -> dict:
    return dict(zip(schemas.COUNT_COLUMNS, (male, female, total)))


def make_landed_rows(*overrides: Mapping) -> list[dict]:
    """Build one landed row per mapping, overriding the valid defaults. IDs start at 1."""
    return [
        {**LANDED_ROW, "bronze_id": row_id, **override}
        for row_id, override in enumerate(overrides, start=1)
    ]


def make_landed_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return table(spark, make_landed_rows(*overrides), schemas.LANDING_SCHEMA)


def silver_rows(*overrides: Mapping) -> list[dict]:
    """Build one Silver row per mapping, deriving ``sy`` and ``ay_end`` from ``ay_start`` unless overridden."""
    rows = []
    for row_id, override in enumerate(overrides, start=1):
        year = override.get("ay_start", 2023)
        base = {
            "silver_id": row_id,
            "school_id": 1,
            "sy": f"{year}-{year + 1}",
            "ay_start": year,
            "ay_end": year + 1,
        }
        dimensions = {
            "region_clean": CAPITAL,
            "school_type_clean": "Public",
            "grade_level": "Grade 7",
        }
        rows.append(
            {
                **base,
                **dimensions,
                **counts(60, 40, 100),
                "processed_at": NOON,
                **override,
            }
        )
    return rows


def silver(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return table(spark, silver_rows(*overrides), schemas.SILVER_SCHEMA)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def track_shuffled_rows(
    spark: SparkSession,
) -> AbstractContextManager[Callable[[], int]]:
    """Yield a function that returns the number of shuffle records written by jobs in the ``with`` block."""
    return summed_metric(spark, "shuffleWriteRecords")


@contextmanager
def summed_metric(spark: SparkSession, metric: str) -> Iterator[Callable[[], int]]:
    """Yield a function that sums ``metric`` across the stages of all jobs run in the ``with`` block."""
    sc, job_group = spark.sparkContext, uuid4().hex

    def get_total() -> int:
        scala_sc = sc._jsc.sc()
        tracker = sc.statusTracker()
        scala_sc.listenerBus().waitUntilEmpty()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return sum(
            getattr(scala_sc.statusStore().lastStageAttempt(stage), metric)()
            for stage in stages
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield get_total
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run ``sql`` in DuckDB against the ``tables`` in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a small relative tolerance."""

    def get_column_types(arrow_data: pa.Table) -> list[tuple[str, int]]:
        return [(field.name, field.type.id) for field in arrow_data.schema]

    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for index, (value, reference) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            if value != reference and not (
                name in float_columns and value == pytest.approx(reference, rel=1e-11)
            ):
                pytest.fail(
                    f"{name} differs: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
                )
