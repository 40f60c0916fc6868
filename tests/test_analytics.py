"""Tests for analytics edge cases, with hand-computed expected results."""

from datetime import date, timedelta

from pytest import approx

from rollbook.analytics import cohorts, regional, schools
from rollbook.functions.dates import utc
from rollbook.plans.facts import SilverFacts
from rollbook.schemas import REGION_ISLANDS_SCHEMA, REGISTER_SCHEMA
from tests.support import CAPITAL, NOON, counts, silver, table, collect_tuples


def make_row(year=2023, total=100, grade=7, school=1, region=CAPITAL, **overrides):
    dimensions = {
        "ay_start": year,
        "grade_level": f"Grade {grade}",
        "school_id": school,
        "region_clean": region,
    }
    return {**dimensions, "total_enrollment": total, **overrides}


def register(spark, *entries):
    rows = (
        {"entry_id": entry_id, "changed_at": utc(2010), **entry}
        for entry_id, entry in enumerate(entries)
    )
    return table(spark, rows, REGISTER_SCHEMA)


def test_rollup_counts_multi_region_school_once_at_higher_levels(spark):
    df = silver(
        spark,
        make_row(region="A", **counts(10, 20, 30)),
        make_row(region="B", grade=6, **counts(0, 5, 5)),
        make_row(region="C", school=None, **counts(10, 5, 15)),
        make_row(grade=13),
    )
    rollup_df = regional.roll_up_enrollment(
        df, table(spark, [("A", "North"), ("B", "North")], REGION_ISLANDS_SCHEMA)
    )
    columns = (
        "scope",
        "island_group",
        "region_name",
        "total_learners",
        "schools",
        "gpi",
    )
    assert collect_tuples(rollup_df.filter("education_level IS NULL"), *columns) == [
        ("island", "North", None, 35, 1, 2.5),
        ("island", "Unknown", None, 15, 0, 0.5),
        ("nation", None, None, 50, 1, 1.5),
        ("region", "North", "A", 30, 1, 2.0),
        ("region", "North", "B", 5, 1, None),
        ("region", "Unknown", "C", 15, 0, 0.5),
    ]
    level_totals = collect_tuples(
        rollup_df.filter("scope = 'nation'"), "education_level", "total_learners"
    )
    assert level_totals == [(None, 50), ("Elementary", 5), ("Junior High School", 45)]


def test_recovery_requires_reaching_baseline_between_2021_and_2023(spark):
    totals = {
        "A": {2019: 100, 2020: 125, 2021: 50, 2023: 100},
        "B": {2019: 50, 2024: 60},
        "C": {2020: 0, 2021: 9},
    }
    rows = (
        make_row(year, total, region=region)
        for region, years in totals.items()
        for year, total in years.items()
    )
    result = regional.compute_recovery(SilverFacts(silver(spark, *rows)))
    assert collect_tuples(
        result, "region_name", "ay_start", "yoy_pct", "pct_of_2019", "recovery_year"
    ) == [
        ("A", 2019, None, 100, 2023),
        ("A", 2020, 25, 125, 2023),
        ("A", 2021, -60, 50, 2023),
        ("A", 2023, None, 100, 2023),
        ("B", 2019, None, 100, None),
        ("B", 2024, None, 120, None),
        ("C", 2020, None, None, None),
        ("C", 2021, None, None, None),
    ]


def test_sector_shares_compare_only_consecutive_years(spark):
    private = {"school_type_clean": "Private"}
    college = {"school_type_clean": "SUCs/LUCs"}
    df = silver(
        spark,
        make_row(2020, 1, **private),
        make_row(2020, 30),
        make_row(2020, 1, **college),
        make_row(2021, 0),
        make_row(2022, 4, **private),
    )
    shares_df = regional.compute_sector_shares(SilverFacts(df))
    assert collect_tuples(
        shares_df, "ay_start", "sector", "share_pct", "previous_share_pct"
    ) == [
        (2020, "Government", 96.88, None),
        (2020, "Private", 3.13, None),
        (2021, "Government", None, 96.88),
        (2022, "Private", 100, None),
    ]


def test_island_survival_includes_only_regions_with_both_grades(spark):
    totals = {
        "A": {7: 100, 10: 50},
        "B": {7: 300, 10: 240},
        "C": {7: 0, 10: 10},
        "D": {7: 999},
    }
    rows = (
        make_row(2023, total, grade, region=name)
        for name, grades in totals.items()
        for grade, total in grades.items()
    )
    result = regional.compute_island_survival(
        SilverFacts(silver(spark, *rows)), table(spark, [], REGION_ISLANDS_SCHEMA)
    )
    assert collect_tuples(result) == [(2023, "Unknown", 3, 400, 300, 75, 50, 80)]


def test_parity_trend_requires_three_years_with_male_enrollment_in_period(spark):
    trend = [
        make_row(year, **counts(100, girls, 0))
        for year, girls in ((2017, 500), (2018, 90), (2020, 100), (2023, 115))
    ]
    too_few_years = [
        make_row(year, grade=8, **counts(boys, 5, 0))
        for year, boys in ((2018, 5), (2019, 0), (2020, 5))
    ]
    result = regional.fit_parity_trends(
        SilverFacts(silver(spark, *trend, *too_few_years))
    )
    assert collect_tuples(result) == [(CAPITAL, "Grade 7", 3, approx(0.9), approx(1.2))]


def test_restatements_group_by_utc_month_and_skip_empty_months(spark):
    totals_by_time = {
        utc(2023, 10) - timedelta(microseconds=1): 60,
        utc(2023, 10): 15,
        utc(2024, 2): 25,
    }
    df = silver(
        spark,
        *(
            make_row(total=total, processed_at=timestamp)
            for timestamp, total in totals_by_time.items()
        ),
    )
    assert sorted(collect_tuples(regional.compute_restatements(df))) == [
        (2023, date(2023, 9, 1), 60, 60, 60),
        (2023, date(2023, 10, 1), 15, 75, 75),
        (2023, date(2024, 2, 1), 25, 100, 100),
    ]


def test_largest_schools_breaks_ties_by_lowest_id(spark):
    sizes = {9: 5, 1: 30, 2: 25, 3: 20, 4: 15, 8: 5}
    superseded = make_row(total=999, school=9)
    missing_id = make_row(total=999, school=None)
    df = silver(
        spark,
        superseded,
        missing_id,
        *(make_row(total=total, school=school) for school, total in sizes.items()),
    )
    register_df = register(
        spark,
        {"school_id": 1, "school_name": "Old"},
        {"school_id": 1, "school_name": "New"},
    )
    assert collect_tuples(
        schools.get_largest_schools(df, register_df),
        "position",
        "school_id",
        "school_name",
        "pct_of_region",
    ) == [
        (1, 1, "New", 30),
        (2, 2, None, 25),
        (3, 3, None, 20),
        (4, 4, None, 15),
        (5, 8, None, 5),
    ]


def test_parity_gap_streak_ends_at_missing_year_or_parity_threshold(spark):
    girls_per_100_boys = {
        1: {2018: 90, 2019: 90, 2021: 90, 2022: 90},
        2: {2018: 96, 2019: 97, 2020: 96, 2021: 96, 2022: 96},
        3: {2018: 104, 2019: 104, 2020: 104, 2021: 90, 2022: 104, 2023: 103},
    }
    rows = (
        make_row(year, school=school, **counts(100, girls, 0))
        for school, years in girls_per_100_boys.items()
        for year, girls in years.items()
    )
    assert sorted(
        collect_tuples(schools.find_persistent_parity_gaps(silver(spark, *rows)))
    ) == [
        (2, 2020, 2022, "Male-dominant gap", 300, 288),
        (3, 2018, 2020, "Female-dominant gap", 300, 312),
    ]


def test_submission_uses_school_setting_as_of_processing_time(spark):
    register_df = register(
        spark,
        {"school_id": 1, "setting": "remote"},
        {"school_id": 1, "setting": "rural", "changed_at": NOON},
        {"school_id": 1, "setting": "urban", "changed_at": NOON + timedelta(seconds=1)},
    )
    df = silver(
        spark,
        make_row(),
        make_row(grade=10, **counts(40, 40, 80)),
        make_row(school=2, **counts(0, 7, 7)),
    )
    result = collect_tuples(
        schools.compare_settings(df, register_df),
        "setting",
        "total_learners",
        "gpi",
        "survival_pct",
    )
    assert result == [(None, 7, None, None), ("rural", 180, 0.8, 80)]


def test_merged_schools_roll_up_to_final_successor(spark):
    successors = {1: 2, 2: 3, 3: None, 4: 5, 5: 4}
    register_df = register(
        spark,
        *({"school_id": old, "successor_id": new} for old, new in successors.items()),
    )
    df = silver(
        spark, *(make_row(total=10**school, school=school) for school in (1, 3, 4, 6))
    )
    assert sorted(collect_tuples(schools.build_linked_series(df, register_df))) == [
        (3, 2023, 2, 1010),
        (4, 2023, 1, 10**4),
        (6, 2023, 1, 10**6),
    ]


def test_cohort_survival_spans_exactly_three_years_and_uses_starting_region(spark):
    df = silver(
        spark,
        make_row(2018, region="A", **counts(0, 50, 50)),
        make_row(2021, grade=10, region="B", **counts(20, 40, 60)),
        make_row(2018, school=2),
        make_row(2022, grade=10, school=2),
    )
    assert collect_tuples(cohorts.compute_survival_rates(df)) == [
        ("A", 2018, 1, 50, 60, 120, None, 80)
    ]


def test_transition_rates_match_next_grade_and_year_within_school(spark):
    kindergarten = {**make_row(2023), "grade_level": "Kindergarten"}
    promoted = make_row(2023, grade=8, **counts(30, 40, 70))
    df = silver(
        spark,
        make_row(2022),
        promoted,
        make_row(2022, school=2),
        make_row(2022, grade=12),
        kindergarten,
    )
    assert collect_tuples(cohorts.compute_transition_rates(df)) == [
        (2022, "Grade 7", 1, 100, 70, 50, 100)
    ]


def test_projection_promotes_entire_grade_when_rate_denominator_is_zero(spark):
    totals = {
        (2022, 7): 100,
        (2022, 8): 0,
        (2023, 7): 80,
        (2023, 8): 50,
        (2023, 9): 7,
        (2023, 11): 3,
    }
    projected_df = cohorts.project_enrollment(
        silver(
            spark,
            *(make_row(year, total, grade) for (year, grade), total in totals.items()),
        )
    )
    expected = {11: [3] * 5, 7: [80] * 5, 8: [40] * 5, 9: [50, 40, 40, 40, 40]}
    assert collect_tuples(
        projected_df, "grade_level", "ay_start", "projected_total"
    ) == [
        (f"Grade {grade}", year, total)
        for grade, series in expected.items()
        for year, total in enumerate(series, 2024)
    ]
