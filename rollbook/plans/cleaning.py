"""Data cleaning and validation rules.

`validate_rows` annotates every row with its cleaned values, the first rule it fails and the fixes applied.
Silver, the quarantine, the quality log and the quality metrics are all projections of these validation results.
Year and count columns may be strings or the numeric types used in Bronze.

The rules are SQL expressions over the raw columns and these derived columns:

- ``start_year``, ``end_year``, ``has_years``, ``sy_clean``: the years as integers, and their label;
- ``region_text``, ``type_text``, ``grade_text``: the raw values with surrounding whitespace trimmed;
- ``region_clean``, ``school_type_clean``: the canonical names, null if the value is not recognized;
- ``male``, ``female``, ``filled_total``: the counts after imputing a single missing one (see ``missing_counts``);
- ``total``: ``filled_total``, or male + female if the difference exceeds the tolerance.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.hashing import row_fingerprint
from rollbook.functions.numbers import parse_integer
from rollbook.functions.text import map_literal_values, sql_literal, strip
from rollbook.operators import limits
from rollbook.operators.bloom import DuplicateKeyFilter
from rollbook.operators.copies import keep_first
from rollbook.operators.joins import lookup_join
from rollbook.operators.numbering import cluster_by_key
from rollbook.schemas import CONTENT_COLUMNS
from rollbook.sources.scratch import materialize
from rollbook.vocabulary import SCHOOL_TYPES

# A reported total may differ from male + female by this much before it is recalculated.
TOLERANCE = 5

SCHOOL_TYPE_SPELLINGS = {
    spelling: name for name in SCHOOL_TYPES for spelling in (name, name.lower())
}

REJECTED = "REJECTED"
UNKNOWN_REGION = "UNKNOWN_REGION"


class RejectionRule(NamedTuple):
    """A rule that rejects a row, with a SQL predicate (``applies``) and an expression for the ``offending`` value."""

    issue_type: str
    applies: str
    offending: str = "NULL"


class FixRule(NamedTuple):
    """A logged fix, with a SQL predicate (``applies``) and the columns holding the ``before`` and ``after`` values."""

    issue_type: str
    action: str
    counter: str
    applies: str
    before: str
    after: str


MISSING_YEAR = RejectionRule("MISSING_YEAR", "NOT has_years", "coalesce(sy, 'None')")
NULL_SY_IMPUTED = FixRule(
    "NULL_SY_IMPUTED",
    "IMPUTED",
    "null_sy_imputed",
    "has_years AND sy IS NULL",
    "sy",
    "sy_clean",
)

COUNT_REJECTION_RULES = (
    RejectionRule(
        "NULL_ENROLLMENT", "missing_counts > 1 OR (sum_overflows AND NOT has_negative)"
    ),
    RejectionRule("NEGATIVE_ENROLLMENT", "has_negative", "string(filled_total)"),
)

# Evaluated in order; the first matching rule is the row's rejection reason.
REJECTION_RULES = (
    MISSING_YEAR,
    RejectionRule("NULL_REGION", "region_text IS NULL OR region_text = ''"),
    RejectionRule(UNKNOWN_REGION, "region_clean IS NULL", "region_text"),
    RejectionRule("UNKNOWN_SCHOOL_TYPE", "school_type_clean IS NULL", "type_text"),
    RejectionRule("NULL_GRADE", "grade_text IS NULL OR grade_text = ''"),
    *COUNT_REJECTION_RULES,
)

# A fix applies once the checks before it have passed, even if a later check rejects the row.
FIX_RULES = (
    NULL_SY_IMPUTED,
    FixRule(
        "REGION_STANDARDIZED",
        "FIXED",
        "region_standardized",
        "has_years AND region_text <> region_clean",
        "region_text",
        "region_clean",
    ),
    FixRule(
        "SCHOOL_TYPE_FIXED",
        "FIXED",
        "school_type_fixed",
        "has_years AND region_clean IS NOT NULL AND type_text <> school_type_clean",
        "type_text",
        "school_type_clean",
    ),
    FixRule(
        "TOTAL_MISMATCH",
        "RECALCULATED",
        "total_recalculated",
        "issue_type IS NULL AND total <> filled_total",
        "filled_total",
        "total",
    ),
)

# SQL predicate for rows that passed validation.
ACCEPTED = "issue_type IS NULL"

# The predicate for each type of log entry, and a SQL expression counting a row's entries.
_LOG_CONDITIONS = (
    f"NOT {ACCEPTED}",
    *(f"{ACCEPTED} AND {fix.counter}" for fix in FIX_RULES),
)
LOG_ENTRY_COUNT_SQL = " + ".join(f"int({condition})" for condition in _LOG_CONDITIONS)

FILE_KEY = ("file_key_1", "file_key_2")


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add a ``row_hash`` of the content columns, unless one was already added at ingestion."""
    return (
        df
        if "row_hash" in df.columns
        else df.withColumn("row_hash", row_fingerprint(CONTENT_COLUMNS))
    )


def with_file_key(df: DataFrame) -> DataFrame:
    """Add the `FILE_KEY` columns, a 128-bit hash of ``source_file``.

    Numeric columns let `deduplicate_rows` use hash aggregation, whereas the file name string would force two sorts.
    """
    return df.withColumns(
        {name: F.xxhash64(F.lit(name), "source_file") for name in FILE_KEY}
    )


def with_file_name(df: DataFrame, bronze: DataFrame) -> DataFrame:
    """Replace the `FILE_KEY` columns with ``source_file``. Only the file names are read from ``bronze``."""
    file_lookup = materialize(with_file_key(bronze.select("source_file").distinct()))
    return lookup_join(df, file_lookup, FILE_KEY).drop(*FILE_KEY)


def deduplicate_rows(bronze: DataFrame, preserve_clustering: bool = False) -> DataFrame:
    """Keep the earliest ingested row of each group of duplicates, with the group size as ``copies``.

    A stored ``row_hash`` also distinguishes rows that differed only in columns that Bronze does not keep.
    In a large table, rows known to be unique skip the shuffle; the rest are compared column by column.
    With ``preserve_clustering``, the shuffled rows are then reclustered by ``bronze_id``.
    """
    keys = (
        ["row_hash", *CONTENT_COLUMNS]
        if "row_hash" in bronze.columns
        else CONTENT_COLUMNS
    )
    if limits.input_bytes(bronze) <= limits.ONE_TASK_BYTES:
        return keep_first(bronze, keys, "bronze_id")
    unique_df, candidates_df = DuplicateKeyFilter(bronze, keys).split(bronze)
    deduped_df = keep_first(candidates_df, keys, "bronze_id")
    return unique_df.selectExpr("*", "1L AS copies").unionByName(
        cluster_by_key(deduped_df, "bronze_id") if preserve_clustering else deduped_df
    )


def parse_integer_column(
    df: DataFrame, column: str, data_type: str = "bigint"
) -> Column:
    """Parse a string or numeric year or count as an integer, truncating toward zero. Invalid values become null."""
    if dict(df.dtypes)[column] == "string":
        return parse_integer(column, data_type)
    # The cast alone would clamp the double 2^63 to the maximum bigint.
    return F.expr(f"try_cast(nullif({column}, {2**63}D) AS {data_type})")


def _parse_years(df: DataFrame) -> dict[str, Column]:
    return {
        "start_year": parse_integer_column(df, "ay_start", "int"),
        "end_year": parse_integer_column(df, "ay_end", "int"),
    }


def _impute_year_label(df: DataFrame) -> DataFrame:
    """Impute a missing label from the two years. Years are never derived from the label or validated against it."""
    return df.selectExpr(
        "*",
        "start_year IS NOT NULL AND end_year IS NOT NULL AS has_years",
        "coalesce(sy, concat(start_year, '-', end_year)) AS sy_clean",
    )


def _parse_counts(df: DataFrame) -> dict[str, Column]:
    return {
        f"given_{measure}": parse_integer_column(df, f"{measure}_enrollment")
        for measure in ("male", "female", "total")
    }


def _reconcile_counts(df: DataFrame, tolerance: int) -> DataFrame:
    """Impute a single missing count from male + female = total, and recalculate totals outside ``tolerance``."""
    imputed_df = df.selectExpr(
        "* EXCEPT (given_male, given_female, given_total)",
        "int(given_male IS NULL) + int(given_female IS NULL) + int(given_total IS NULL) AS missing_counts",
        "coalesce(given_male, try_subtract(given_total, given_female)) AS male",
        "coalesce(given_female, try_subtract(given_total, given_male)) AS female",
        "coalesce(given_total, try_add(given_male, given_female)) AS filled_total",
    )
    exceeds_tolerance = f"try_subtract(greatest(summed, filled_total), least(summed, filled_total)) > {tolerance}"
    return imputed_df.selectExpr("*", "try_add(male, female) AS summed").selectExpr(
        "* EXCEPT (summed)",
        "summed IS NULL AS sum_overflows",
        "least(male, female, filled_total) < 0 AS has_negative",
        f"if({exceeds_tolerance}, summed, filled_total) AS total",
    )


def _first_matching_rule_sql(*rules: RejectionRule | FixRule) -> str:
    return (
        "CASE "
        + " ".join(f"WHEN {rule.applies} THEN '{rule.issue_type}'" for rule in rules)
        + " END"
    )


def repair_years(df: DataFrame) -> DataFrame:
    """Apply only the school year rules. The outcome is MISSING_YEAR, NULL_SY_IMPUTED or OK."""
    return _impute_year_label(df.withColumns(_parse_years(df))).selectExpr(
        "bronze_id",
        "sy_clean AS sy",
        "start_year AS ay_start",
        "end_year AS ay_end",
        f"coalesce({_first_matching_rule_sql(MISSING_YEAR, NULL_SY_IMPUTED)}, 'OK') AS outcome",
    )


def repair_counts(df: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Apply only the enrollment count rules. Counts that cannot be repaired are returned as null."""
    reconciled_df = _reconcile_counts(df.withColumns(_parse_counts(df)), tolerance)
    repair_type_sql = "CASE WHEN missing_counts = 1 THEN 'FILLED' WHEN total <> filled_total THEN 'TOTAL_MISMATCH' END"
    return reconciled_df.withColumn(
        "issue_type", F.expr(_first_matching_rule_sql(*COUNT_REJECTION_RULES))
    ).selectExpr(
        "bronze_id",
        *(
            f"if({ACCEPTED}, {measure}, NULL) AS {measure}_enrollment"
            for measure in ("male", "female", "total")
        ),
        f"coalesce(issue_type, {repair_type_sql}, 'OK') AS outcome",
    )


def resolve_regions(df: DataFrame, aliases: DataFrame, region_col: str) -> DataFrame:
    """Add ``region_clean``: the official name for the stripped text in ``spelling``, or null."""
    region_lookup = aliases.filter("spelling <> ''").selectExpr(
        f"spelling AS {region_col}", "region_name AS region_clean"
    )
    return lookup_join(df, region_lookup, [region_col])


def validate_rows(
    df: DataFrame, aliases: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Add validation results to each row, leaving the raw columns unchanged. ``issue_type`` is null for valid rows."""
    trimmed_cols = {
        "region_text": strip("region"),
        "type_text": strip("school_type"),
        "grade_text": strip("grade_level"),
    }
    parsed_df = df.withColumns(_parse_years(df) | trimmed_cols | _parse_counts(df))
    resolved_df = resolve_regions(parsed_df, aliases, "region_text").withColumn(
        "school_type_clean", map_literal_values("type_text", SCHOOL_TYPE_SPELLINGS)
    )
    repaired_df = _reconcile_counts(_impute_year_label(resolved_df), tolerance)
    # The explode blocks predicate pushdown. Without it, a filter on issue_type would be pushed below the
    # projections above and re-parse every column for each rule that references it.
    validated_df = repaired_df.selectExpr(
        "*",
        f"explode(array({_first_matching_rule_sql(*REJECTION_RULES)})) AS issue_type",
    )
    offending_cases = " ".join(
        f"WHEN '{rule.issue_type}' THEN {rule.offending}" for rule in REJECTION_RULES
    )
    return validated_df.selectExpr(
        "* EXCEPT (has_years, has_negative, missing_counts, sum_overflows)",
        f"CASE issue_type {offending_cases} END AS original_value",
        *(f"coalesce({fix.applies}, false) AS {fix.counter}" for fix in FIX_RULES),
    )


def deduplicate_and_validate(
    bronze: DataFrame,
    aliases: DataFrame,
    tolerance: int = TOLERANCE,
    preserve_clustering: bool = False,
) -> DataFrame:
    """Deduplicate ``bronze`` and run `validate_rows` on the result."""
    return validate_rows(
        deduplicate_rows(bronze, preserve_clustering), aliases, tolerance
    )


def select_valid_rows(validated_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid rows, with ``passthrough_cols`` followed by the cleaned columns."""
    return validated_df.filter(ACCEPTED).selectExpr(
        *passthrough_cols,
        "school_id",
        "sy_clean AS sy",
        "start_year AS ay_start",
        "end_year AS ay_end",
        "region_clean",
        "school_type_clean",
        "grade_text AS grade_level",
        "male AS male_enrollment",
        "female AS female_enrollment",
        "total AS total_enrollment",
        "int(total_recalculated) AS total_recalculated",
    )


def rejected_rows(validated_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the rejected rows with their raw values, the rejection reason and the offending value."""
    return validated_df.filter(f"NOT {ACCEPTED}").select(
        *passthrough_cols, *CONTENT_COLUMNS, "issue_type", "original_value"
    )


def log_entries(validated_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build one log entry per rejected row and one per fix to a valid row. ``entry_no`` starts at 1 for each row."""

    def select_by_step(rejection_sql: str, fix_exprs: Iterable[str]) -> str:
        return f"elt(step, {rejection_sql}, {', '.join(f'string({expr})' for expr in fix_exprs)})"

    steps_sql = ", ".join(
        f"if({condition}, {step}, 0)"
        for step, condition in enumerate(_LOG_CONDITIONS, start=1)
    )
    return validated_df.selectExpr(
        "*", f"posexplode(array_remove(array({steps_sql}), 0)) AS (place, step)"
    ).selectExpr(
        *passthrough_cols,
        "bronze_id",
        "place + 1 AS entry_no",
        select_by_step("issue_type", (sql_literal(fix.issue_type) for fix in FIX_RULES))
        + " AS issue_type",
        select_by_step("original_value", (fix.before for fix in FIX_RULES))
        + " AS original_value",
        select_by_step("NULL", (fix.after for fix in FIX_RULES)) + " AS resolved_value",
        select_by_step(
            sql_literal(REJECTED), (sql_literal(fix.action) for fix in FIX_RULES)
        )
        + " AS action",
    )


def compute_quality_stats(validated_df: DataFrame) -> DataFrame:
    """Summarize `deduplicate_and_validate` output in one row: duplicate, fix and rejection counts, and pass rate."""
    return validated_df.selectExpr(
        "coalesce(sum(copies - 1), 0) AS duplicates_dropped",
        *(f"count_if({fix.counter}) AS {fix.counter}" for fix in FIX_RULES),
        "count(issue_type) AS rows_rejected",
        f"count_if({ACCEPTED}) AS rows_clean",
        f"coalesce(try_divide(100D * count_if({ACCEPTED}), sum(copies)), 0D) AS pass_rate_pct",
    )
