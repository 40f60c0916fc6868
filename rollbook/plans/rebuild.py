"""Orchestration of the pipeline stages.

Each stage commits its tables together with the run ID, so retrying an interrupted run with the same
ID skips completed stages. A failure in one stage prevents downstream stages from running.
"""

import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame

from rollbook.plans import bronze, gold, report, silver, views
from rollbook.sources.landing import Landing
from rollbook.sources.warehouse import Change, Warehouse

FINISHED_STAGES = "finished_stages"

logger = logging.getLogger(__name__)


def _run_stage(
    warehouse: Warehouse, stage: str, run_id: str, stage_fn: Callable[[Change], object]
) -> None:
    with warehouse.change() as txn:
        if txn.notes(FINISHED_STAGES).get(stage) == run_id:
            logger.info("run %s has already finished the %s stage", run_id, stage)
            return
        logger.info("run %s starts the %s stage", run_id, stage)
        stage_fn(txn)
        txn.notes(FINISHED_STAGES)[stage] = run_id


def run_bronze_stage(warehouse: Warehouse, run_id: str, landing_dir: str) -> None:
    """Overwrite Bronze and the ingestion log from the CSV exports in ``landing_dir``."""

    def reload_bronze(txn: Change) -> None:
        txn.drop(bronze.BRONZE, bronze.INGESTION_LOG)
        bronze.load(txn, Landing(txn.spark, landing_dir))

    _run_stage(warehouse, "bronze", run_id, reload_bronze)


def run_silver_stage(
    warehouse: Warehouse, run_id: str, bronze_df: DataFrame, aliases: DataFrame
) -> None:
    """Overwrite Silver, the quarantine table and the quality log."""
    _run_stage(
        warehouse, "silver", run_id, lambda txn: silver.rebuild(txn, bronze_df, aliases)
    )


def run_gold_stage(warehouse: Warehouse, run_id: str, islands: DataFrame) -> None:
    """Rebuild the star schema from the stored Silver table and register its views."""
    _run_stage(
        warehouse,
        "gold",
        run_id,
        lambda txn: gold.rebuild(txn, txn.read(silver.SILVER), islands),
    )
    views.register(gold.cube(warehouse.snapshot()))


def refresh(
    warehouse: Warehouse,
    run_id: str,
    bronze_df: DataFrame,
    aliases: DataFrame,
    islands: DataFrame,
) -> None:
    """Rebuild Silver from ``bronze_df``, then Gold."""
    run_silver_stage(warehouse, run_id, bronze_df, aliases)
    run_gold_stage(warehouse, run_id, islands)


def rebuild(
    warehouse: Warehouse,
    landing_dir: str,
    aliases: DataFrame,
    islands: DataFrame,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Rebuild all layers from the CSV exports in ``landing_dir``, write the report lines and return the sections."""
    run_id = run_id or uuid4().hex
    run_bronze_stage(warehouse, run_id, landing_dir)
    refresh(warehouse, run_id, warehouse.read(bronze.BRONZE), aliases, islands)
    sections = report.build_sections(warehouse.snapshot())
    lines = report.flatten_report(sections)
    _run_stage(
        warehouse, "report", run_id, lambda txn: txn.replace(report.REPORT_LINES, lines)
    )
    return sections
