"""Bronze layer: ingest every record of the CSV exports as received, and log each file."""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import parse_double, parse_integer
from rollbook.operators.numbering import with_offsets
from rollbook.schemas import (
    BRONZE_SCHEMA,
    CONTENT_COLUMNS,
    COUNT_COLUMNS,
    INGESTION_LOG_SCHEMA,
    YEAR_COLUMNS,
)
from rollbook.sources.landing import Landing
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.sources.warehouse import Change, Snapshot

BRONZE = "bronze_enrollment_raw"
INGESTION_LOG = "bronze_ingestion_log"

logger = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Row counts for a load and for the resulting Bronze table."""

    rows_loaded: int
    rows_stored: int
    null_region_or_total: int


def create_tables(change: Change) -> None:
    """Create the Bronze table and the ingestion log if they do not exist."""
    change.create(BRONZE, BRONZE_SCHEMA)
    change.create(INGESTION_LOG, INGESTION_LOG_SCHEMA)


def typed(df: DataFrame) -> DataFrame:
    """Cast string year and count columns to their Bronze types. Unparseable values become null; no rows are dropped."""
    string_cols = {column for column, dtype in df.dtypes if dtype == "string"}
    year_exprs = {
        column: parse_integer(column, "int")
        for column in YEAR_COLUMNS
        if column in string_cols
    }
    return df.withColumns(
        year_exprs
        | {
            column: parse_double(column)
            for column in COUNT_COLUMNS
            if column in string_cols
        }
    )


def plan_load(
    snapshot: Snapshot, splits: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Assign log ids and row offsets to pre-counted file ``splits``, continuing from the existing ingestion log.

    Files are ordered by name. ``rows_before`` is the number of Bronze rows preceding the
    file, so a record's id is that offset plus its position in the file.
    """
    last_log_id = last_bronze_id = 0
    if INGESTION_LOG in snapshot:
        high_water_marks = (
            snapshot.read(INGESTION_LOG)
            .selectExpr("max(log_id)", "sum(rows_ingested)")
            .first()
        )
        last_log_id, last_bronze_id = (value or 0 for value in high_water_marks)

    weights = {"files_ahead": "int(block = 0)", "records_ahead": "records"}
    split_offsets = with_offsets(splits, ["source_file", "block"], weights)
    return split_offsets.withColumn(
        "ingested_at", F.lit(ingested_at or datetime.now(UTC))
    ).selectExpr(
        "* EXCEPT (files_ahead, records_ahead)",
        f"{last_log_id + 1} + files_ahead AS log_id",
        f"{last_bronze_id} + records_ahead - records_before AS rows_before",
    )


def log_entries(plan: DataFrame) -> DataFrame:
    """Build one log entry per file from `plan_load`. A file with an unclosed quote loads only the records before it."""
    return plan.filter("block = 0").selectExpr(
        "log_id",
        "source_file",
        "ingested_at",
        "file_records AS rows_ingested",
        "rows_before",
        "if(is_unclosed, 'UNCLOSED_QUOTE', 'SUCCESS') AS status",
    )


def append_rows(
    change: Change,
    landing: Landing,
    files: DataFrame | None = None,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Append the records to Bronze and return the log entries the caller must append to complete the load.

    Records are counted first, so each is written once with its final id, without a shuffle or join.
    """
    plan = plan_load(change, landing.pieces(files), ingested_at)
    typed_df = typed(landing.rows(plan, "ingested_at", "rows_before")).withColumn(
        "school_id", parse_integer("school_id")
    )
    lineage = (
        "rows_before + row_no AS bronze_id",
        "source_file",
        "row_no",
        "ingested_at",
        "row_hash",
    )
    change.append(BRONZE, typed_df.selectExpr(*lineage, *CONTENT_COLUMNS))
    return log_entries(plan)


@scratch_scope()
def load(
    change: Change, landing: Landing, ingested_at: datetime | None = None
) -> LoadReport:
    """Append every file in ``landing``, including those already ingested. Silver removes the duplicates."""
    rows_before = change.read(BRONZE).count() if BRONZE in change else 0
    change.append(INGESTION_LOG, append_rows(change, landing, ingested_at=ingested_at))
    counts = change.read(BRONZE).selectExpr(
        "count(*)", "count_if(region IS NULL OR total_enrollment IS NULL)"
    )
    rows_stored, incomplete_count = counts.first()
    report = LoadReport(rows_stored - rows_before, rows_stored, incomplete_count)
    logger.info("Bronze: %s", report)
    return report


def filter_new_files(snapshot: Snapshot, files: DataFrame) -> DataFrame:
    """Return the ``files`` whose ``source_file`` has no entry in the ingestion log."""
    if INGESTION_LOG in snapshot:
        files = files.join(snapshot.read(INGESTION_LOG), "source_file", "left_anti")
    return materialize(files)


@scratch_scope()
def load_new_files(
    change: Change, landing: Landing, candidates: DataFrame | None = None
) -> int:
    """Incrementally load the files not yet in the ingestion log, and return how many were loaded.

    Rows and log entries commit atomically, so this is safe to retry after any interruption. ``candidates``
    restricts the load to a subset of ``landing.files()``.
    """
    new_files = filter_new_files(
        change, landing.files() if candidates is None else candidates
    )
    file_count = new_files.count()
    create_tables(change)
    if file_count:
        change.append(INGESTION_LOG, append_rows(change, landing, new_files))
    logger.info("Bronze: %d new files", file_count)
    return file_count
