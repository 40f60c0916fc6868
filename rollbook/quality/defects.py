"""Synthetic defect injection into clean data, for testing the cleaning rules at any scale."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.hashing import draw
from rollbook.operators.joins import lookup_join


@dataclass(frozen=True)
class DefectRates:
    """The fraction of rows affected by each defect. The defaults reflect a typical export."""

    repeated_row: float = 0.05
    null_label: float = 0.02
    lower_case_type: float = 0.01
    null_male: float = 0.005
    null_female: float = 0.005
    shifted_total: float = 0.008
    largest_shift: int = 500


def inject_defects(
    silver: DataFrame,
    aliases: DataFrame,
    rates: DefectRates = DefectRates(),
    seed: int = 42,
) -> DataFrame:
    """Return Silver rows as string columns with independently sampled defects; duplicates get ``copy_no`` 2.

    Each region is assigned one of its spellings per year. Sampling depends only on the seed and the row's keys,
    so the output is deterministic.
    """

    def should_inject(defect: str) -> Column:
        return draw(defect, seed, "silver_id") < getattr(rates, defect)

    region_spellings = aliases.groupBy(F.expr("region_name AS region_clean")).agg(
        F.expr("sort_array(collect_list(spelling)) AS spellings")
    )
    spelling_index = (
        draw("spelling", seed, "region_clean", "ay_start") * F.array_size("spellings")
    ).cast("int")
    offset = (
        F.floor(draw("shift", seed, "silver_id") * (2 * rates.largest_shift + 1))
        - rates.largest_shift
    )
    columns = {
        "sy": F.when(~should_inject("null_label"), F.col("sy")),
        "ay_start": F.col("ay_start"),
        "ay_end": F.col("ay_end"),
        "region": F.coalesce(F.get("spellings", spelling_index), "region_clean"),
        "school_type": F.coalesce(
            F.when(should_inject("lower_case_type"), F.lower("school_type_clean")),
            "school_type_clean",
        ),
        "grade_level": F.col("grade_level"),
        "male_enrollment": F.when(
            ~should_inject("null_male"), F.col("male_enrollment")
        ),
        "female_enrollment": F.when(
            ~should_inject("null_female"), F.col("female_enrollment")
        ),
        "total_enrollment": F.coalesce(
            F.when(
                should_inject("shifted_total"), F.try_add("total_enrollment", offset)
            ),
            "total_enrollment",
        ),
    }
    copy_no = F.explode(
        F.sequence(F.lit(1), should_inject("repeated_row").cast("int") + 1)
    )
    return lookup_join(silver, region_spellings, ["region_clean"]).select(
        "silver_id",
        copy_no.alias("copy_no"),
        *(column.cast("string").alias(name) for name, column in columns.items())
    )
