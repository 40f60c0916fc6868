"""Column groups and schemas for the input tables and Bronze."""

YEAR_COLUMNS = ("ay_start", "ay_end")
COUNT_COLUMNS = ("male_enrollment", "female_enrollment", "total_enrollment")

# The nine columns of an enrollment export, in their expected order.
CSV_COLUMNS = (
    "sy",
    *YEAR_COLUMNS,
    "region",
    "school_type",
    "grade_level",
    *COUNT_COLUMNS,
)

# The columns reported by a school. Raw rows that match on all of them are duplicates.
CONTENT_COLUMNS = ("school_id", *CSV_COLUMNS)

# The content columns after cleaning.
CLEAN_CONTENT_COLUMNS = (
    "school_id",
    "sy",
    *YEAR_COLUMNS,
    "region_clean",
    "school_type_clean",
    "grade_level",
    *COUNT_COLUMNS,
    "total_recalculated",
)

# A submission is one school's enrollment count for one grade in one school year.
SUBMISSION_KEY = ("school_id", "ay_start", "grade_level")

# Chronological sort keys for Silver rows and register entries, with the ID as a tiebreaker.
SUBMISSION_ORDER = ("processed_at", "silver_id")
REGISTER_ENTRY_ORDER = ("changed_at", "entry_id")

SCHOOL_ATTRIBUTES = (
    "school_name",
    "region_name",
    "school_type",
    "setting",
    "successor_id",
)

DELIVERED_FILES_SCHEMA = "file_name string, delivered_at timestamp, file_text string"

LANDING_SCHEMA = """
    bronze_id bigint, source_file string, ingested_at timestamp, school_id bigint,
    sy string, ay_start string, ay_end string, region string, school_type string, grade_level string,
    male_enrollment string, female_enrollment string, total_enrollment string
"""

BRONZE_SCHEMA = """
    bronze_id bigint, source_file string, row_no bigint, ingested_at timestamp, row_hash string, school_id bigint,
    sy string, ay_start int, ay_end int, region string, school_type string, grade_level string,
    male_enrollment double, female_enrollment double, total_enrollment double
"""

INGESTION_LOG_SCHEMA = """
    log_id bigint, source_file string, ingested_at timestamp, rows_ingested bigint, rows_before bigint, status string
"""

SILVER_SCHEMA = """
    silver_id bigint, school_id bigint, sy string, ay_start int, ay_end int,
    region_clean string, school_type_clean string, grade_level string,
    male_enrollment bigint, female_enrollment bigint, total_enrollment bigint, processed_at timestamp
"""

REGISTER_SCHEMA = """
    entry_id bigint, school_id bigint, changed_at timestamp,
    school_name string, region_name string, school_type string, setting string, successor_id bigint
"""

REGION_ALIASES_SCHEMA = "spelling string, region_name string"

REGION_ISLANDS_SCHEMA = "region_name string, island_group string"
