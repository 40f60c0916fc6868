"""Input tables for the named queries, and lookup table helpers."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import schemas
from rollbook.functions.text import sql_literal
from rollbook.sources.warehouse import Snapshot

SCHEMAS = {
    "enrollment_files": schemas.DELIVERED_FILES_SCHEMA,
    "enrollment_raw": schemas.LANDING_SCHEMA,
    "enrollment_history": schemas.SILVER_SCHEMA,
    "school_register": schemas.REGISTER_SCHEMA,
    "region_aliases": schemas.REGION_ALIASES_SCHEMA,
    "region_islands": schemas.REGION_ISLANDS_SCHEMA,
}

# Maps input table names to their warehouse equivalents.
WAREHOUSE_TABLE_NAMES = {
    "enrollment_raw": "bronze_enrollment_raw",
    "enrollment_history": "silver_enrollment",
    "school_register": "school_register_entries",
}


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[str | int]], *columns: str
) -> DataFrame:
    """Build an inline table from a small, non-empty list of rows, so that the optimizer knows its size."""
    values = ", ".join(f"({', '.join(map(sql_literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values} AS constants ({', '.join(columns)})")


def read_lookup(
    spark: SparkSession, path: str, key_column: str, value_column: str
) -> DataFrame:
    """Read a lookup table from CSV (with a header) or Parquet. Raise unless every key has exactly one value."""
    raw_df = (
        spark.read.csv(path, header=True, escape='"')
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    lookup_df = raw_df.select(key_column, value_column).distinct()
    key_checks_df = lookup_df.groupBy(key_column).agg(
        F.expr(f"count(*) = 1 AND count({value_column}) = 1 AS is_sound")
    )
    if invalid_row := key_checks_df.filter("NOT is_sound").first():
        raise ValueError(
            f"{path} must give exactly one {value_column} for the {key_column} {invalid_row[key_column]!r}"
        )
    return lookup_df


@dataclass(frozen=True)
class InputTables:
    """Reader for the tables in ``folder``: a warehouse, or Parquet files or folders named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @cached_property
    def _stored(self) -> Snapshot:
        return Snapshot(self.spark, self.folder)

    def read(self, table: str) -> DataFrame:
        if self._stored.version:
            return self._stored.read(WAREHOUSE_TABLE_NAMES.get(table, table))
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    @property
    def files(self) -> DataFrame:
        """The archive of delivered files: one row per file, with its full text."""
        return self.read("enrollment_files")

    @property
    def raw(self) -> DataFrame:
        """Bronze rows as ingested. Outside a warehouse, all CSV fields are still strings."""
        return self.read("enrollment_raw")

    @property
    def history(self) -> DataFrame:
        """Silver rows written by previous runs."""
        return self.read("enrollment_history")

    @property
    def register(self) -> DataFrame:
        """The school change log. Each entry holds a school's full state."""
        return self.read("school_register")

    @property
    def aliases(self) -> DataFrame:
        """The alias-to-region lookup, unique by alias."""
        return self.read("region_aliases")

    @property
    def islands(self) -> DataFrame:
        """The region-to-island-group lookup, unique by region."""
        return self.read("region_islands")
