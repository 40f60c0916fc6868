"""Incrementally maintained dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.incremental.partitions import merge_partitions, school_bucket
from rollbook.operators.copies import keep_latest
from rollbook.operators.joins import lookup_join
from rollbook.operators.numbering import number_in_order
from rollbook.operators.temporal import validity_periods
from rollbook.plans.facts import with_island_group
from rollbook.schemas import SCHOOL_ATTRIBUTES
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.sources.warehouse import Change

STABLE_REGIONS = "dim_region_stable"
REGISTER_ENTRIES = "school_register_entries"
SCHOOL_VERSIONS = "dim_school"


@scratch_scope()
def merge_regions(
    change: Change, silver: DataFrame, islands: DataFrame, load_no: int
) -> None:
    """Upsert one load's regions into the dimension, preserving surrogate keys so existing facts stay valid."""
    region_rows = (
        silver.select("region_clean")
        .distinct()
        .selectExpr(
            "int(NULL) AS region_id",
            "region_clean AS region_name",
            f"{load_no} AS first_load",
            f"{load_no} AS last_load",
        )
    )
    if STABLE_REGIONS in change:
        region_rows = region_rows.unionByName(
            change.read(STABLE_REGIONS).drop("island_group")
        )
    regions = region_rows.groupBy("region_name").agg(
        F.expr("max(region_id) IS NULL AS is_new"),
        F.expr("max(region_id) AS stored_id"),
        F.expr("min(first_load) AS first_load"),
        F.expr("max(last_load) AS last_load"),
    )
    # Existing ids are contiguous, so numbering those regions first, in id order, preserves their ids.
    numbered = number_in_order(
        with_island_group(regions, islands),
        ["is_new", "stored_id", "region_name"],
        "number",
    )
    change.replace(
        STABLE_REGIONS,
        numbered.selectExpr(
            "int(number) AS region_id",
            "region_name",
            "island_group",
            "first_load",
            "last_load",
        ),
    )


@scratch_scope()
def merge_school_entries(change: Change, entries: DataFrame, buckets: int = 16) -> None:
    """Merge register entries into the SCD Type 2 school dimension.

    A late-arriving entry can split, merge or shift existing validity periods, so all entries are retained
    and the versions of every school in this load are recomputed. The dimension is hash-partitioned into
    ``buckets`` buckets, and only the ``school_bucket`` partitions of affected schools are rewritten.
    """
    change.append(REGISTER_ENTRIES, entries)
    school_ids = materialize(entries.select("school_id").distinct())
    affected_entries = lookup_join(
        change.read(REGISTER_ENTRIES), school_ids, ["school_id"], "left_semi"
    )
    versions = _build_school_versions(affected_entries).withColumn(
        "school_bucket", school_bucket(change, SCHOOL_VERSIONS, buckets)
    )

    def replace_versions(existing: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = lookup_join(existing, school_ids, ["school_id"], "left_anti")
        return unchanged.unionByName(updates).hint("rebalance", "school_bucket")

    merge_partitions(
        change,
        SCHOOL_VERSIONS,
        materialize(versions),
        replace_versions,
        "school_bucket",
    )


def _build_school_versions(entries: DataFrame) -> DataFrame:
    deduplicated = materialize(
        keep_latest(entries, ["school_id", "changed_at"], ["entry_id"])
    )
    return validity_periods(deduplicated, "school_id", "changed_at", SCHOOL_ATTRIBUTES)
