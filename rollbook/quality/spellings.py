"""Audit region and school type spellings in the feed, and suggest new aliases for the lookup table.

Each job aggregates to distinct spellings before doing any text matching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import map_literal_values, strip
from rollbook.operators.edit_distance import fuzzy_join, propagate_labels
from rollbook.plans.cleaning import SCHOOL_TYPE_SPELLINGS, resolve_regions
from rollbook.sources.scratch import materialize


def _count_spellings(bronze: DataFrame, column: str) -> DataFrame:
    return (
        bronze.withColumn("spelling", F.coalesce(strip(column), F.lit("")))
        .groupBy("spelling")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT source_file) AS file_count"),
        )
    )


def list_school_types(bronze: DataFrame) -> DataFrame:
    """List each trimmed school type spelling with its official type, row count and file count."""
    resolved = _count_spellings(bronze, "school_type").withColumn(
        "school_type_clean", map_literal_values("spelling", SCHOOL_TYPE_SPELLINGS)
    )
    return resolved.selectExpr(
        "spelling",
        "school_type_clean",
        """CASE WHEN school_type_clean IS NULL THEN 'UNKNOWN_SCHOOL_TYPE'
                WHEN school_type_clean = spelling THEN 'UNCHANGED'
                ELSE 'SCHOOL_TYPE_FIXED'
           END AS status""",
        "row_count",
        "file_count",
    )


def list_regions(bronze: DataFrame, aliases: DataFrame) -> DataFrame:
    """List each trimmed region spelling with its official region, row count and file count."""
    return resolve_regions(
        _count_spellings(bronze, "region"), aliases, "spelling"
    ).selectExpr(
        "spelling",
        "region_clean",
        """CASE WHEN spelling = '' THEN 'NULL_REGION'
                WHEN region_clean IS NULL THEN 'UNKNOWN_REGION'
                WHEN region_clean = spelling THEN 'UNCHANGED'
                ELSE 'REGION_STANDARDIZED'
           END AS status""",
        "row_count",
        "file_count",
    )


def find_unknown_spellings(bronze: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each trimmed, non-empty region ``spelling`` missing from ``aliases``, with its ``row_count``."""
    spellings = bronze.groupBy(strip("region").alias("spelling")).agg(
        F.expr("count(*) AS row_count")
    )
    return spellings.filter("spelling <> ''").join(aliases, "spelling", "left_anti")


def suggest_regions(
    bronze: DataFrame, aliases: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each unknown spelling, the region with the closest spelling or official name, ignoring case.

    Nothing is suggested if several regions are equally close or none is within ``max_distance`` edits.
    """
    unknown = materialize(find_unknown_spellings(bronze, aliases))
    candidates = aliases.selectExpr(
        "explode(array(lower(spelling), lower(region_name))) AS candidate",
        "region_name",
    )
    best_matches = (
        fuzzy_join(
            unknown.selectExpr("spelling", "lower(spelling) AS text"),
            candidates.distinct(),
            max_distance,
        )
        .groupBy("spelling")
        .agg(
            F.expr("min(distance) AS distance"),
            F.expr("collect_set(struct(distance, region_name)) AS matches"),
        )
        .selectExpr(
            "spelling",
            "distance",
            "filter(matches, match -> match.distance = distance).region_name AS regions",
        )
    )
    return unknown.join(best_matches, "spelling", "left").selectExpr(
        "spelling",
        "row_count",
        "distance",
        *_region_match_sql("regions", "suggested_region"),
    )


def propagate_regions(bronze: DataFrame, aliases: DataFrame) -> DataFrame:
    """Match unknown spellings to known aliases transitively, through chains of feed spellings one edit apart.

    Matching is case-insensitive. A region is assigned only if it is the unique match at the fewest ``hops``.
    """
    known = aliases.select(
        F.lower(strip("spelling")).alias("text"), F.expr("region_name AS label")
    ).filter("text <> ''")
    unknown = (
        bronze.groupBy("region")
        .count()
        .groupBy(F.lower(strip("region")).alias("text"))
        .agg(F.expr("sum(count) AS row_count"))
        .filter("text <> ''")
        .join(known, "text", "left_anti")
    )
    return propagate_labels(known, unknown).selectExpr(
        "text AS spelling",
        "row_count",
        "hops",
        *_region_match_sql("labels", "region_name"),
    )


def _region_match_sql(regions_column: str, output_column: str) -> tuple[str, str]:
    """Build SQL expressions for the number of matched regions and for the region itself if the match is unique."""
    return (
        f"coalesce(array_size({regions_column}), 0) AS region_count",
        f"if(array_size({regions_column}) = 1, {regions_column}[0], NULL) AS {output_column}",
    )
