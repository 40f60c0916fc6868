"""Column expressions for grades, education levels, sectors and gender parity."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook import vocabulary
from rollbook.functions.text import is_one_of, map_literal_values


def is_known_grade(grade: str = "grade_level") -> Column:
    """Check whether ``grade`` exactly matches Kindergarten or one of Grades 1 to 12."""
    return is_one_of(grade, vocabulary.GRADES)


def is_known_school_type(school_type: str = "school_type_clean") -> Column:
    """Check whether ``school_type`` exactly matches one of the three official types."""
    return is_one_of(school_type, vocabulary.SCHOOL_TYPES)


def is_fact() -> Column:
    """Check whether a Silver row qualifies for the fact table: its grade and school type have dimension rows."""
    return is_known_grade() & is_known_school_type()


def grade_order(grade: str = "grade_level") -> Column:
    """0 for Kindergarten, else the grade's number; null for an unknown grade."""
    return map_literal_values(
        grade, {name: order for order, name in enumerate(vocabulary.GRADES)}
    )


def education_level(grade: str = "grade_level") -> Column:
    """Elementary, junior high or senior high school; null for an unknown grade."""
    return map_literal_values(grade, vocabulary.GRADE_LEVELS)


def sector(school_type: str = "school_type_clean") -> Column:
    """Map ``school_type`` to Government or Private, or to null if it is unknown."""
    return map_literal_values(school_type, vocabulary.SCHOOL_SECTORS)


def pandemic_flag(
    year: str = "ay_start", pandemic_years: Sequence[int] = vocabulary.PANDEMIC_YEARS
) -> Column:
    """Return 1 if the school year starts in one of ``pandemic_years``, otherwise 0."""
    return is_one_of(year, pandemic_years).cast("int")


def parity_status(
    female: str, male: str, parity_band: tuple[float, float] = vocabulary.PARITY_BAND
) -> Column:
    """Classify the unrounded female-to-male ratio against ``parity_band``. A male count of zero is treated as parity."""
    lower_bound, upper_bound = parity_band
    return F.expr(f"""
        CASE WHEN try_divide({female}, {male}) < {lower_bound}D THEN '{vocabulary.MALE_GAP}'
             WHEN try_divide({female}, {male}) > {upper_bound}D THEN '{vocabulary.FEMALE_GAP}'
             ELSE '{vocabulary.AT_PARITY}'
        END
    """)
