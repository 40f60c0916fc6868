"""Enrollment facts aggregated by dimension attributes, the basis of the analytical views.

The same totals can come from a stored `StarSchema`, directly from Silver (`SilverFacts`),
or from a `Cube` that serves many queries after a single scan. Each aggregates before joining, so
only small aggregates are joined to the dimensions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions import education
from rollbook.operators import limits
from rollbook.operators.joins import lookup_join
from rollbook.schemas import COUNT_COLUMNS, YEAR_COLUMNS
from rollbook.sources.scratch import materialize
from rollbook.vocabulary import UNKNOWN_ISLAND_GROUP

# Dimension attributes for each foreign key of the fact table. The first determines the others, except for sy.
DIMENSION_ATTRIBUTES = {
    "year_id": ("ay_start", "sy", "is_pandemic_year"),
    "region_id": ("region_name", "island_group"),
    "school_type_id": ("school_type", "sector"),
    "grade_id": ("grade_name", "education_level", "grade_order"),
}


class Facts(Protocol):
    def totals(self, *attributes: str) -> DataFrame:
        """Sum the three enrollment counts for each combination of ``attributes`` present in the facts.

        Grouping by ``sy`` merges years that share a label; ``first_year`` then holds the earliest of them.
        """


def _sum_counts(
    df: DataFrame, keys: Iterable[str | Column], *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({column}) AS {column}") for column in COUNT_COLUMNS), *extra_aggs
    )


def _aggregate_totals(enriched_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    first_year = [F.expr("min(ay_start) AS first_year")] if "sy" in attributes else []
    return _sum_counts(enriched_df, attributes, *first_year)


def _get_dimension_keys(attributes: Iterable[str]) -> list[str]:
    return [
        key
        for key, dim_attrs in DIMENSION_ATTRIBUTES.items()
        if not set(dim_attrs).isdisjoint(attributes)
    ]


def with_island_group(df: DataFrame, islands: DataFrame | None) -> DataFrame:
    """Look up the ``island_group`` for each ``region_name``, defaulting to Unknown for unmatched regions."""
    if islands is None:
        return df.withColumn("island_group", F.lit(UNKNOWN_ISLAND_GROUP))
    return lookup_join(df, islands, ["region_name"]).fillna(
        {"island_group": UNKNOWN_ISLAND_GROUP}
    )


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its dimension tables, indexed by join key."""

    fact: DataFrame
    dimensions: dict[str, DataFrame]

    def wide(self) -> DataFrame:
        """Denormalize the fact table by joining all four dimensions."""
        return reduce(
            lambda df, key: lookup_join(df, self.dimensions[key], [key], "inner"),
            DIMENSION_ATTRIBUTES,
            self.fact,
        )

    def totals(self, *attributes: str) -> DataFrame:
        keys = _get_dimension_keys(attributes)
        enriched_df = reduce(
            lambda df, key: df.join(self.dimensions[key], key),
            keys,
            _sum_counts(self.fact, keys),
        )
        return _aggregate_totals(enriched_df, attributes)


@dataclass(frozen=True)
class SilverFacts:
    """Facts computed directly from ``silver``, equivalent to those of a star schema built from it."""

    silver: DataFrame
    islands: DataFrame | None = None

    def around(self, year_label: str) -> "SilverFacts":
        """Filter to the range from the first to the last year reported under ``year_label``.

        A label filter cannot be pushed down to the scan, since it depends on all rows of a year. A year filter can.
        """
        matching_years = (
            self.silver.groupBy(*YEAR_COLUMNS)
            .agg(F.max("sy").alias("sy"))
            .filter(F.col("sy") == year_label)
        )
        ((min_year, max_year),) = matching_years.selectExpr(
            "min(ay_start)", "max(ay_start)"
        ).collect()
        return SilverFacts(
            self.silver.filter(
                F.col("ay_start").between(F.lit(min_year), F.lit(max_year))
            ),
            self.islands,
        )

    def totals(self, *attributes: str) -> DataFrame:
        group_cols = [
            DIMENSION_ATTRIBUTES[key][0] for key in _get_dimension_keys(attributes)
        ]
        df = self.silver.withColumn("is_fact", education.is_fact()).withColumnsRenamed(
            {
                "region_clean": "region_name",
                "school_type_clean": "school_type",
                "grade_level": "grade_name",
            }
        )
        aggregated_df = (
            _sum_by_year_label(df, group_cols)
            if "sy" in attributes
            else _sum_counts(df.filter("is_fact"), group_cols)
        )

        derived_cols = {
            "is_pandemic_year": education.pandemic_flag("ay_start"),
            "sector": education.sector("school_type"),
            "education_level": education.education_level("grade_name"),
            "grade_order": education.grade_order("grade_name"),
        }
        enriched_df = aggregated_df.withColumns(
            {name: derived_cols[name] for name in attributes if name in derived_cols}
        )
        if "island_group" in attributes:
            enriched_df = with_island_group(enriched_df, self.islands)
        return _aggregate_totals(enriched_df, attributes)


def _sum_by_year_label(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Sum the facts, labelling each start/end year pair with its maximum ``sy`` across fact and non-fact rows."""
    non_year_keys = [
        F.expr(f"if(is_fact, {name}, NULL) AS {name}")
        for name in group_cols
        if name not in YEAR_COLUMNS
    ]
    aggregated_df = _sum_counts(df, ["sy", *YEAR_COLUMNS, "is_fact", *non_year_keys])
    return aggregated_df.withColumn(
        "sy", F.max("sy").over(Window.partitionBy(*YEAR_COLUMNS))
    ).filter("is_fact")


def build_cube(facts: Facts) -> DataFrame:
    """Aggregate ``facts`` by all attributes. The cell count depends on dimension cardinality, not the fact count."""
    return facts.totals(
        *(name for dim_attrs in DIMENSION_ATTRIBUTES.values() for name in dim_attrs)
    ).drop("first_year")


class Cube:
    """Facts served from the materialized output of `build_cube`."""

    def __init__(self, cells: DataFrame):
        # A cube usually has only a few thousand cells, so coalescing to one partition avoids further shuffles.
        self._cells = cells.coalesce(1) if limits.groups_fit_one_task(cells) else cells

    @classmethod
    def of(cls, facts: Facts) -> "Cube":
        return cls(materialize(build_cube(facts)))

    def totals(self, *attributes: str) -> DataFrame:
        return _aggregate_totals(self._cells, attributes)
