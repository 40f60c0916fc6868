"""Row-level tests for the cleaning rules, with hand-computed expected results."""

import pytest

from rollbook.plans import bronze, cleaning
from rollbook.schemas import COUNT_COLUMNS
from tests.support import CAPITAL, counts, make_landed_df, collect_tuples

REGION_FIX = ("REGION_STANDARDIZED", "NCR", CAPITAL, "FIXED")

# Accepted rows: (column overrides, expected Silver counts, expected log entries).
ACCEPTED_CASES = {
    "valid row": ({}, (60, 40, 100), [REGION_FIX]),
    "all four fixes": (
        {"sy": None, "school_type": "public", "total_enrollment": "200"},
        (60, 40, 100),
        [
            ("NULL_SY_IMPUTED", None, "2023-2024", "IMPUTED"),
            REGION_FIX,
            ("SCHOOL_TYPE_FIXED", "public", "Public", "FIXED"),
            ("TOTAL_MISMATCH", "200", "100", "RECALCULATED"),
        ],
    ),
    "padding is no fix": (
        {"school_type": "\tPublic", "region": "\N{NO-BREAK SPACE}NCR "},
        (60, 40, 100),
        [REGION_FIX],
    ),
    "unknown grade": ({"grade_level": "Grade 13"}, (60, 40, 100), [REGION_FIX]),
    "total 5 off": (counts("60", "40", "105"), (60, 40, 105), [REGION_FIX]),
    "total 6 off": (
        counts("60", "40", "94"),
        (60, 40, 100),
        [REGION_FIX, ("TOTAL_MISMATCH", "94", "100", "RECALCULATED")],
    ),
    "male filled": (counts(None, "40", "100"), (60, 40, 100), [REGION_FIX]),
    "junk female filled": (counts("60", "abc", "100"), (60, 40, 100), [REGION_FIX]),
    "huge total filled": (counts("60.9", "4e1", "1e30"), (60, 40, 100), [REGION_FIX]),
    "total just beyond 64 bits": (
        counts("60", "40", str(2**63)),
        (60, 40, 100),
        [REGION_FIX],
    ),
    "truncated to zero": (counts("-0.9", "40", "40"), (0, 40, 40), [REGION_FIX]),
}

# Rejected rows: (column overrides, expected issue type, offending value).
REJECTED = {
    "first failure wins": (
        {"ay_end": None, "region": None},
        "MISSING_YEAR",
        "2023-2024",
    ),
    "junk year, no label": ({"ay_start": "abc", "sy": None}, "MISSING_YEAR", "None"),
    "year beyond 32 bits": ({"ay_start": "3000000000"}, "MISSING_YEAR", "2023-2024"),
    "blank region": ({"region": "  "}, "NULL_REGION", None),
    "official name": ({"region": CAPITAL}, "UNKNOWN_REGION", CAPITAL),
    "region in other case": ({"region": " ncr"}, "UNKNOWN_REGION", "ncr"),
    "upper-case type": ({"school_type": "PUBLIC"}, "UNKNOWN_SCHOOL_TYPE", "PUBLIC"),
    "blank type": ({"school_type": " "}, "UNKNOWN_SCHOOL_TYPE", ""),
    "null type": ({"school_type": None}, "UNKNOWN_SCHOOL_TYPE", None),
    "fixes are not logged": ({"sy": None, "grade_level": None}, "NULL_GRADE", None),
    "two counts missing": (counts(None, "x", "-1"), "NULL_ENROLLMENT", None),
    "sum beyond 64 bits": (counts("9e18", "9e18", None), "NULL_ENROLLMENT", None),
    "filled below zero": (counts(None, "120", "100"), "NEGATIVE_ENROLLMENT", "100"),
    "negative total": (counts("60", "40", "-1"), "NEGATIVE_ENROLLMENT", "-1"),
    "difference beyond 64 bits": (
        counts(None, "-9e18", "9e18"),
        "NEGATIVE_ENROLLMENT",
        "9000000000000000000",
    ),
}

CASE_NAMES = [*ACCEPTED_CASES, *REJECTED]


@pytest.fixture(scope="module", params=["text", "typed"])
def outcome_of(request, spark, aliases):
    """Return a function that looks up the Silver rows and log entries for a test case by name."""
    df = make_landed_df(
        spark,
        *(overrides for overrides, *_ in [*ACCEPTED_CASES.values(), *REJECTED.values()])
    )
    validated_df = cleaning.validate_rows(
        df if request.param == "text" else bronze.typed(df), aliases
    )
    valid_rows = collect_tuples(
        cleaning.select_valid_rows(validated_df, "bronze_id"),
        "bronze_id",
        *COUNT_COLUMNS
    )
    log_df = cleaning.log_entries(validated_df)
    log_rows = collect_tuples(log_df, *log_df.columns)

    def get_outcome(name):
        row_id = CASE_NAMES.index(name) + 1
        return [row[1:] for row in valid_rows if row[0] == row_id], [
            row[2:] for row in log_rows if row[0] == row_id
        ]

    return get_outcome


@pytest.mark.parametrize("name", ACCEPTED_CASES)
def test_accepted_row(outcome_of, name):
    _, expected_counts, expected_log = ACCEPTED_CASES[name]
    assert outcome_of(name) == ([expected_counts], expected_log)


@pytest.mark.parametrize("name", REJECTED)
def test_rejected_row(outcome_of, name):
    _, issue_type, offending_value = REJECTED[name]
    assert outcome_of(name) == ([], [(issue_type, offending_value, None, "REJECTED")])


def test_fix_is_counted_even_if_later_rule_rejects_row(spark, aliases):
    df = make_landed_df(
        spark,
        {"sy": None, "school_type": "public", "grade_level": None},
        {"ay_end": None},
        {},
        {},
    )
    assert cleaning.compute_quality_stats(
        cleaning.deduplicate_and_validate(df, aliases)
    ).first().asDict() == {
        "duplicates_dropped": 1,
        "null_sy_imputed": 1,
        "region_standardized": 2,
        "school_type_fixed": 1,
        "total_recalculated": 0,
        "rows_rejected": 2,
        "rows_clean": 1,
        "pass_rate_pct": 25.0,
    }


def test_deduplication_compares_raw_strings(spark):
    df = make_landed_df(
        spark,
        {"bronze_id": 9},
        {"source_file": "first.csv"},
        {"male_enrollment": "60.0"},
        {"school_id": None},
    )
    assert collect_tuples(
        cleaning.deduplicate_rows(df), "bronze_id", "source_file", "copies"
    ) == [
        (2, "first.csv", 2),
        (3, "export.csv", 1),
        (4, "export.csv", 1),
    ]


def test_total_mismatch_tolerance_is_configurable(spark):
    repaired_df = cleaning.repair_counts(
        make_landed_df(spark, counts("60", "40", "101")), tolerance=0
    )
    assert collect_tuples(repaired_df) == [(1, 60, 40, 100, "TOTAL_MISMATCH")]


def test_default_lookups_cover_seventeen_regions(aliases, islands):
    region_by_alias = dict(collect_tuples(aliases))
    island_by_region = dict(collect_tuples(islands))
    assert len(region_by_alias) == aliases.count() == 69
    assert (
        set(region_by_alias.values()) == set(island_by_region)
        and len(island_by_region) == 17
    )
    assert region_by_alias.keys().isdisjoint(island_by_region)
