"""Data quality audits of source files and raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import percent
from rollbook.functions.text import sql_literal, strip
from rollbook.operators.copies import keep_first
from rollbook.operators.joins import lookup_join
from rollbook.plans import cleaning
from rollbook.schemas import CSV_COLUMNS
from rollbook.sources.csv_records import parse_header_names
from rollbook.sources.file_tasks import CSV_SUFFIX
from rollbook.sources.scratch import materialize


def check_headers(
    files: DataFrame, expected_columns: Sequence[str] = CSV_COLUMNS
) -> DataFrame:
    """Validate the ``header`` record of each ``file_name`` against the expected columns.

    The status is IGNORED for a file that a load skips, EMPTY if there is no header, INCOMPLETE if a column
    is missing, and otherwise OK. Extra and reordered columns are reported but load correctly.
    """
    expected_sql = f"array({', '.join(map(sql_literal, expected_columns))})"
    is_csv = f"endswith(file_name, '{CSV_SUFFIX}')"
    return files.withColumn(
        "names", F.when(F.expr(is_csv), parse_header_names("header"))
    ).selectExpr(
        "file_name",
        f"""CASE WHEN NOT {is_csv} THEN 'IGNORED'
                 WHEN names IS NULL THEN 'EMPTY'
                 WHEN size(array_except({expected_sql}, names)) > 0 THEN 'INCOMPLETE'
                 ELSE 'OK'
            END AS status""",
        f"array_join(sort_array(array_except({expected_sql}, names)), ',') AS missing_columns",
        f"array_join(sort_array(array_except(names, array_append({expected_sql}, ''))), ',') AS extra_columns",
        f"array_intersect(names, {expected_sql}) <> array_intersect({expected_sql}, names) AS reordered",
    )


def control_totals(bronze: DataFrame) -> DataFrame:
    """Return each source file's row count and sum of parseable totals, to reconcile with the sender's figures."""
    return (
        bronze.withColumn(
            "total", cleaning.parse_integer_column(bronze, "total_enrollment")
        )
        .groupBy("source_file")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("try_sum(coalesce(total, 0)) AS learners"),
            F.expr("count_if(total IS NULL) AS unreadable_totals"),
        )
    )


def audit_bronze(bronze: DataFrame) -> DataFrame:
    """Return a single row with counts of files, rows, and rows with a null region or total."""
    return bronze.selectExpr(
        "count(DISTINCT source_file) AS file_count",
        "count(*) AS rows_stored",
        "count_if(region IS NULL) AS null_region",
        "count_if(total_enrollment IS NULL) AS null_total",
        "count_if(region IS NULL OR total_enrollment IS NULL) AS null_region_or_total",
    )


def profile_columns(df: DataFrame, columns: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """Profile each column: null, blank, padded and distinct counts, maximum length and most frequent value."""
    casts_sql = ", ".join(f"string({column})" for column in columns)
    value_counts = (
        df.selectExpr(f"posexplode(array({casts_sql})) AS (place, value)")
        .groupBy("place", "value")
        .count()
    )
    placeholder_rows = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    profiles = (
        value_counts.union(placeholder_rows)
        .withColumn("stripped", strip("value"))
        .groupBy("place")
        .agg(
            F.expr("sum(if(value IS NULL, count, 0)) AS null_rows"),
            F.expr("sum(if(stripped = '', count, 0)) AS blank_rows"),
            F.expr(
                "sum(if(stripped <> '' AND stripped <> value, count, 0)) AS padded_rows"
            ),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min(struct(-count AS rank, value, count)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
    )
    return profiles.selectExpr(
        f"array({', '.join(map(sql_literal, columns))})[place] AS column_name",
        "* EXCEPT (place, top)",
        "top.value AS top_value",
        "top.count AS top_rows",
    )


def _hashes(bronze: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and ``row_hash``. Materialize the result if the hash must be computed, as it is read twice."""
    hashed = cleaning.with_row_hash(bronze).select(*columns, "row_hash")
    return hashed if "row_hash" in bronze.columns else materialize(hashed)


def count_duplicates(bronze: DataFrame) -> DataFrame:
    """Return each row's ``row_hash`` and the number of rows that share it."""
    hashed = _hashes(bronze, "bronze_id")
    duplicate_counts = hashed.groupBy("row_hash").count().filter("count > 1")
    return lookup_join(hashed, duplicate_counts, ["row_hash"]).selectExpr(
        "bronze_id", "row_hash", "coalesce(count, 1) AS copies"
    )


def _count_rows_per_file(bronze: DataFrame, output_col: str) -> DataFrame:
    return bronze.groupBy("source_file").agg(F.expr(f"count(*) AS {output_col}"))


def find_file_overlap(bronze: DataFrame) -> DataFrame:
    """Count each file's duplicates of rows first loaded from ``first_file``, which may be the same file."""
    hashed = _hashes(bronze, "bronze_id", "source_file")
    first_occurrences = (
        keep_first(hashed, ["row_hash"], "bronze_id")
        .filter("copies > 1")
        .selectExpr("row_hash", "bronze_id AS first_id", "source_file AS first_file")
    )
    duplicate_counts = materialize(
        lookup_join(hashed, first_occurrences, ["row_hash"], "inner")
        .filter("bronze_id <> first_id")
        .groupBy("source_file", "first_file")
        .agg(F.expr("count(*) AS repeated_rows"))
    )
    overlap = lookup_join(
        duplicate_counts,
        _count_rows_per_file(hashed, "file_rows"),
        ["source_file"],
        "inner",
    )
    return overlap.withColumn("pct_of_file", percent("repeated_rows", "file_rows"))


def score_files(bronze: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each source file's duplicate, rejected and clean row counts, pass rate and top rejection reason.

    A duplicate counts against the file that contains it, regardless of which file has the first occurrence.
    """
    validation_stats = (
        cleaning.deduplicate_and_validate(cleaning.with_file_key(bronze), aliases)
        .groupBy(*cleaning.FILE_KEY, "issue_type")
        .agg(
            F.expr("count(*) AS assessed"),
            F.expr("count_if(total_recalculated) AS recalculated"),
        )
        .groupBy(*cleaning.FILE_KEY)
        .agg(
            F.expr(f"sum(if({cleaning.ACCEPTED}, 0, assessed)) AS rows_rejected"),
            F.expr(f"sum(if({cleaning.ACCEPTED}, assessed, 0)) AS rows_clean"),
            F.expr("sum(recalculated) AS totals_recalculated"),
            F.expr(
                f"min(struct(-assessed, issue_type)) FILTER (WHERE NOT {cleaning.ACCEPTED}) AS top"
            ),
        )
    )
    row_counts = cleaning.with_file_key(_count_rows_per_file(bronze, "row_count"))
    file_stats = row_counts.join(
        validation_stats, list(cleaning.FILE_KEY), "left"
    ).fillna(0)
    return file_stats.select(
        "source_file",
        "row_count",
        F.expr("row_count - rows_rejected - rows_clean AS duplicates_dropped"),
        "rows_rejected",
        "rows_clean",
        "totals_recalculated",
        percent("rows_clean", "row_count").alias("pass_rate_pct"),
        F.expr("top.issue_type AS top_issue"),
    )
