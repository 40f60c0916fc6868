"""Tests for data quality audit edge cases, with hand-computed expected results. Malformed values are synthetic."""

from datetime import timedelta
from rollbook.quality import feed, integrity, lineage, plausibility
from tests.support import NOON, counts, make_landed_df, silver, collect_tuples


def make_submissions(school_id, totals):
    grades = enumerate(totals, start=1)
    return [
        {"school_id": school_id, "grade_level": f"Grade {n}", "total_enrollment": total}
        for n, total in grades
    ]


def test_outlier_requires_eight_submissions_and_deviation_above_ten_mads(spark):
    # The median is 51.5 (midpoint of 51 and 52); the median absolute deviation (MAD) is 2 (midpoint of 1.5 and 2.5).
    eight_rows = make_submissions(1, [31, 49, 50, 51, 52, 53, 71, 72])
    seven_rows = make_submissions(2, [50] * 6 + [5000])
    zero_mad_rows = make_submissions(3, [50] * 6 + [60, 61])
    outliers_df = plausibility.find_outliers(
        silver(spark, *eight_rows, *seven_rows, *zero_mad_rows)
    )
    assert collect_tuples(
        outliers_df, "school_id", "total_enrollment", "median_total", "mad"
    ) == [
        (1, 31, 51.5, 2),
        (1, 72, 51.5, 2),
        (3, 61, 50, 0),
    ]


def test_finds_gaps_only_between_submissions_in_reporting_period(spark):
    grade_7 = [
        {"ay_start": year, "total_enrollment": total}
        for year, total in ((2016, 1), (2019, 30), (2022, 60))
    ]
    grade_8 = [{"ay_start": year, "grade_level": "Grade 8"} for year in (2021, 2024)]
    assert sorted(
        collect_tuples(plausibility.find_gaps(silver(spark, *grade_7, *grade_8)))
    ) == [
        (1, "Grade 7", 2020, 2019, 2022, 40, True),
        (1, "Grade 7", 2021, 2019, 2022, 50, False),
    ]


def test_grain_conflicts_select_latest_row_by_processed_at(spark):
    latest_row = {"processed_at": NOON + timedelta(days=1), **counts(5, 5, 10)}
    df = silver(
        spark,
        latest_row,
        {},
        {},
        {"school_id": 2},
        {"school_id": None},
        {"school_id": None},
    )
    assert collect_tuples(integrity.find_grain_conflicts(df)) == [
        (1, 2023, "Grade 7", 3, 2, 210, 1, 10, 200)
    ]


def test_inconsistent_label_or_end_year_reports_all_labels_for_year(spark):
    df = silver(
        spark,
        {},
        {},
        {"sy": "SY2023"},
        {"ay_start": 2022},
        {"ay_start": 2021, "ay_end": 2021},
    )
    columns = ("sy", "row_count", "first_silver_id", "is_usual", "reported_as")
    assert collect_tuples(integrity.find_label_conflicts(df), *columns) == [
        ("2021-2022", 1, 5, False, "2021-2022"),
        ("2023-2024", 2, 1, True, "SY2023"),
        ("SY2023", 1, 3, False, "SY2023"),
    ]


def test_learner_reconciliation_balances(spark, aliases):
    repairable_rows = (counts("6", "4", None), counts("6", "4", "50"))
    df = make_landed_df(
        spark, {}, {}, {"region": "?"}, {"grade_level": "Grade 13"}, *repairable_rows
    )
    assert collect_tuples(lineage.reconcile_learners(df, aliases)) == [
        (2023, 450, 100, 100, -30, 100, 120)
    ]


def test_learner_reconciliation_handles_sums_beyond_64_bits(spark, aliases):
    huge_total = 9 * 10**18
    df = make_landed_df(
        spark, {"total_enrollment": "9e18"}, {"total_enrollment": "9e18"}
    )
    assert collect_tuples(lineage.reconcile_learners(df, aliases)) == [
        (2023, 2 * huge_total, huge_total, 0, 100 - huge_total, 0, 100)
    ]


def test_profile_distinguishes_null_blank_and_padded_values(spark):
    regions = [None, "", "\N{NO-BREAK SPACE}", "b", "b", "B", "B", " 𝔸𝔸", "a\t"]
    profile_df = feed.profile_columns(
        make_landed_df(spark, *({"region": name, "sy": None} for name in regions)),
        ["region", "sy"],
    )
    assert sorted(collect_tuples(profile_df)) == [
        ("region", 1, 2, 2, 6, 3, "B", 2),
        ("sy", 9, 0, 0, 0, None, None, None),
    ]


def test_control_totals_use_uncleaned_values(spark):
    totals = ["12.9", "12.9", " -3 ", "1e2", "1,204", "1e30", None]
    unparseable_row = {"source_file": "other.csv", "total_enrollment": "inf"}
    df = make_landed_df(
        spark, *({"total_enrollment": total} for total in totals), unparseable_row
    )
    assert sorted(collect_tuples(feed.control_totals(df))) == [
        ("export.csv", 7, 121, 3),
        ("other.csv", 1, 0, 1),
    ]


def test_duplicate_is_traced_to_file_with_lowest_bronze_id(spark):
    deliveries = [
        ("z", 1),
        ("z", 1),
        ("a", 1),
        ("a", 2),
        ("m", 1),
        ("m", 2),
        ("m", 2),
        ("m", 3),
    ]
    df = make_landed_df(
        spark,
        *(
            {"source_file": name, "school_id": school_id}
            for name, school_id in deliveries
        ),
    )
    assert sorted(collect_tuples(feed.find_file_overlap(df))) == [
        ("a", "z", 1, 2, 50),
        ("m", "a", 2, 4, 50),
        ("m", "z", 1, 4, 25),
        ("z", "z", 1, 2, 50),
    ]


def test_file_scores_count_duplicates_in_own_file_and_break_issue_ties_by_name(
    spark, aliases
):
    duplicate = {"source_file": "resent.csv", "region": "?"}
    df = make_landed_df(
        spark,
        {},
        {"total_enrollment": "106"},
        {"region": "?"},
        {"grade_level": None},
        duplicate,
    )
    assert sorted(collect_tuples(feed.score_files(df, aliases))) == [
        ("export.csv", 4, 0, 2, 2, 1, 50, "NULL_GRADE"),
        ("resent.csv", 1, 1, 0, 0, 0, 0, None),
    ]
