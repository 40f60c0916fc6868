"""Domain constants for the school system and the default reporting periods."""

# Maps each school type to its sector, in dimension order.
SCHOOL_SECTORS = {
    "Public": "Government",
    "Private": "Private",
    "SUCs/LUCs": "Government",
}
SCHOOL_TYPES = tuple(SCHOOL_SECTORS)

# Grades from lowest to highest; a grade's index is its grade order.
GRADES = ("Kindergarten", *(f"Grade {number}" for number in range(1, 13)))

ELEMENTARY = "Elementary"
JUNIOR_HIGH = "Junior High School"
SENIOR_HIGH = "Senior High School"
LEVEL_GRADES = {
    ELEMENTARY: GRADES[:7],
    JUNIOR_HIGH: GRADES[7:11],
    SENIOR_HIGH: GRADES[11:],
}
GRADE_LEVELS = {
    grade: level for level, grades in LEVEL_GRADES.items() for grade in grades
}

# A gender parity index (female / male) inside this band counts as parity.
PARITY_BAND = (0.97, 1.03)
MALE_GAP = "Male-dominant gap"
FEMALE_GAP = "Female-dominant gap"
AT_PARITY = "At parity"

UNKNOWN_ISLAND_GROUP = "Unknown"

# School years are identified by the calendar year in which they start.
FIRST_YEAR = 2018
PRE_PANDEMIC_YEAR = 2019
PANDEMIC_YEARS = (2020, 2021)
REPORT_YEAR = 2023


def year_label(year: int) -> str:
    """Return the label of the school year that starts in ``year``, such as ``2023-2024``."""
    return f"{year}-{year + 1}"
