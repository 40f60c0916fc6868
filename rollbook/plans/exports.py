"""Export raw rows as CSV partitioned by school year, and the star schema as one denormalized table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.sizing import small_task_settings
from rollbook.plans.cleaning import parse_integer_column
from rollbook.plans.facts import StarSchema
from rollbook.schemas import CSV_COLUMNS, CONTENT_COLUMNS, COUNT_COLUMNS
from rollbook.session import run_concurrently
from rollbook.sources.warehouse import Change, Snapshot

CSV_EXPORT = "csv_export"
CSV_EXPORT_TOTALS = "csv_export_totals"
WIDE_EXPORT = "enrollment_wide"

# Multiline CSV is not splittable: each file is read by a single task, so cap the file size.
ROWS_PER_CSV_FILE = 1_000_000

_CSV_SCHEMA = ", ".join(
    [
        "school_id bigint",
        *(f"{column} string" for column in CSV_COLUMNS),
        "year_folder string",
    ]
)
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(transaction: Change, raw_df: DataFrame) -> None:
    """Overwrite the CSV export with ``raw_df``, partitioned by school year and with all values unchanged.

    Rows without a parseable ``ay_start`` go to the ``unknown`` partition. There is no shuffle, so a
    large year is written by as many tasks as read it. Row counts and learner totals per year are written
    to a separate table, so that consumers can reconcile the files against them.
    """
    year_folder = F.coalesce(
        parse_integer_column(raw_df, "ay_start", "int").cast("string"), F.lit("unknown")
    )
    export_df = raw_df.select(*CONTENT_COLUMNS, year_folder.alias("year_folder"))
    control_totals = (
        export_df.withColumn("total", parse_integer_column(raw_df, "total_enrollment"))
        .groupBy("year_folder")
        .agg(F.expr("count(*) AS row_count"), F.expr("try_sum(total) AS learners"))
    )
    writer = export_df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_CSV_FILE
    )
    with small_task_settings(raw_df):
        run_concurrently(
            transaction.spark,
            lambda: writer.partitionBy("year_folder").csv(
                transaction.draft(CSV_EXPORT)
            ),
            lambda: transaction.replace(CSV_EXPORT_TOTALS, control_totals),
        )


def get_csv_export_path(snapshot: Snapshot) -> str:
    """Return the stable path of the current CSV export. It can be loaded as a landing directory."""
    return snapshot.published(CSV_EXPORT)


def read_csv_export(snapshot: Snapshot) -> DataFrame:
    """Read the current CSV export, including ``year_folder``. Empty strings are read as null."""
    reader = snapshot.spark.read.schema(_CSV_SCHEMA).options(
        **_CSV_OPTIONS, multiLine=True
    )
    return reader.csv(get_csv_export_path(snapshot)).select(
        "year_folder", *CONTENT_COLUMNS
    )


def export_wide(transaction: Change, star_schema: StarSchema) -> None:
    """Overwrite the wide table with every fact and its dimension attributes, partitioned by ``ay_start``."""
    wide_df = star_schema.wide().select(
        "fact_id",
        "sy",
        "ay_start",
        "is_pandemic_year",
        "region_name",
        "island_group",
        "school_type",
        "sector",
        "grade_name",
        "education_level",
        *COUNT_COLUMNS,
    )
    with small_task_settings(wide_df):
        transaction.replace(WIDE_EXPORT, wide_df, partition_by="ay_start")
