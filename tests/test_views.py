"""Tests for the views and KPIs, with expected values calculated by hand."""

from rollbook.plans import kpis, views
from rollbook.plans.facts import SilverFacts
from tests.support import counts, silver, collect_tuples


def learners(region, total, **overrides):
    return {"region_clean": region, "total_enrollment": total, **overrides}


def test_parity_status_uses_unrounded_gpi(spark):
    gender_counts = [
        (100, 97),
        (100, 103),
        (100_000, 96_999),
        (100_000, 103_001),
        (0, 40),
        (32, 1),
    ]
    rows = (
        {"grade_level": f"Grade {grade}", **counts(*pair, 0)}
        for grade, pair in enumerate(gender_counts, start=1)
    )
    assert collect_tuples(
        views.gender_parity(SilverFacts(silver(spark, *rows))),
        "grade_order",
        "gpi",
        "parity_status",
    ) == [
        (1, 0.97, "At parity"),
        (2, 1.03, "At parity"),
        (3, 0.97, "Male-dominant gap"),
        (4, 1.03, "Female-dominant gap"),
        (5, None, "At parity"),
        (6, 0.0313, "Male-dominant gap"),
    ]


def test_average_gpi_is_unweighted(spark):
    facts = SilverFacts(
        silver(
            spark, counts(1000, 1000, 0), {"grade_level": "Grade 8", **counts(2, 1, 0)}
        )
    )
    assert collect_tuples(kpis.level_average_gpi(views.gender_parity(facts))) == [
        (0.75,)
    ]


def test_survival_proxy_requires_both_grades_and_can_exceed_100_percent(spark):
    grade_10 = {"grade_level": "Grade 10"}
    rows = [
        learners("A", 80),
        learners("A", 100, **grade_10),
        learners("B", 5),
        learners("C", 0),
        learners("C", 3, **grade_10),
    ]
    proxy_df = views.dropout_proxy(SilverFacts(silver(spark, *rows)))
    assert collect_tuples(proxy_df, "region_name", "jhs_survival_rate_pct") == [
        ("A", 125.0),
        ("C", None),
    ]


def test_covid_drops_ranks_region_missing_comparison_years_first(spark):
    rows = [
        learners("A", 800, ay_start=2019),
        learners("A", 799, ay_start=2020),
        learners("B", 1, ay_start=2022),
    ]
    drops_df = kpis.covid_drops(views.covid_impact(SilverFacts(silver(spark, *rows))))
    assert collect_tuples(drops_df) == [
        (1, "B", None, None, None),
        (2, "A", 800, 799, -0.13),
    ]


def test_comparison_years_and_grades_are_configurable(spark):
    rows = [
        learners("A", 50, ay_start=2022),
        learners("A", 40),
        learners("A", 10, grade_level="Grade 12"),
    ]
    facts = SilverFacts(silver(spark, *rows))
    assert collect_tuples(
        views.covid_impact(facts, 2022, 2023),
        "enroll_2022",
        "enroll_2023",
        "pct_change",
    ) == [(50, 50, 0.0)]
    assert collect_tuples(
        views.dropout_proxy(facts, 7, 12), "grade12_enrollment", "jhs_survival_rate_pct"
    ) == [(10, 25.0)]


def test_registered_view_sorts_by_year_then_descending_enrollment(spark):
    rows = [
        learners("A", 1),
        learners("B", 2),
        learners("A", 3, ay_start=2018, sy="SY 2018"),
    ]
    views.register(SilverFacts(silver(spark, *rows)))
    result_df = spark.sql("SELECT sy, region_name FROM vw_regional_enrollment")
    assert collect_tuples(result_df) == [
        ("SY 2018", "A"),
        ("2023-2024", "B"),
        ("2023-2024", "A"),
    ]
