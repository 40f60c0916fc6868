"""Distinct counts, quantiles and frequent values, computed with sketches and map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.education import is_fact
from rollbook.quality.spellings import find_unknown_spellings
from rollbook.sources.scratch import materialize

SCHOOL_SKETCHES = "reporting_school_sketches"

# 2^14 HyperLogLog registers: 16 kB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14


def build_school_sketches(silver: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of school IDs per year and region, with its input row count."""
    return (
        silver.filter("school_id IS NOT NULL")
        .groupBy("ay_start", F.expr("region_clean AS region_name"))
        .agg(
            F.expr(f"hll_sketch_agg(school_id, {_HLL_PRECISION}) AS sketch"),
            F.expr("count(*) AS row_count"),
        )
    )


def estimate_distinct_schools(sketches: DataFrame) -> DataFrame:
    """Estimate distinct schools per year and region, per year, per region and overall. Null marks a rolled-up column.

    Sketches from later loads can be appended to ``sketches`` without double-counting schools.
    """
    return sketches.cube("ay_start", "region_name").agg(
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS schools"),
        F.expr("sum(row_count) AS row_count"),
    )


def grade_size_quantiles(
    silver: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of reported grade sizes per year and region, each within ``rank_error`` of its true rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        silver.filter(is_fact())
        .groupBy("ay_start", F.expr("region_clean AS region_name"))
        .agg(
            F.expr("count(*) AS fact_rows"),
            F.percentile_approx(
                "total_enrollment", probabilities, round(1 / rank_error)
            ).alias("sizes"),
        )
        .selectExpr(
            "* EXCEPT (sizes)",
            *(
                f"sizes[{index}] AS p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def frequent_unknown_spellings(
    bronze: DataFrame, aliases: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return unknown region spellings that account for at least ``min_share`` of all rows with an unknown spelling.

    Counts are exact, because map-side partial aggregation is cheap enough to make approximation unnecessary.
    """
    spelling_counts = materialize(find_unknown_spellings(bronze, aliases))
    return (
        spelling_counts.withColumn(
            "unknown_rows", spelling_counts.selectExpr("sum(row_count)").scalar()
        )
        .filter(f"row_count >= {min_share} * unknown_rows")
        .withColumnRenamed("row_count", "estimated_rows")
    )
