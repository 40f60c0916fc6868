"""Queries that replay a full input table through a streaming job in several batches, restarting between them.

Each runs in a temporary warehouse and returns its final contents.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import period_conditions, utc
from rollbook.operators.limits import estimate_size_in_bytes
from rollbook.plans.bronze import BRONZE
from rollbook.schemas import CSV_COLUMNS, CLEAN_CONTENT_COLUMNS
from rollbook.sources.landing import restore_files
from rollbook.sources.scratch import scratch_path
from rollbook.sources.tables import InputTables
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming import monitors, revisions
from rollbook.streaming.sink import Sink

# These timestamps split the archived files into three deliveries to the landing zone.
FILE_DELIVERY_CUTOFFS = (utc(2020, 8), utc(2022, 8))

# Targets a few million keys per state store. In larger stores, lookups cost more and keys are rewritten more often.
INPUT_BYTES_PER_STATE_PARTITION = 32 * 2**20

INPUT_BYTES_PER_BUCKET = 2**30


def _create_stateful_sink(input_df: DataFrame) -> Sink:
    """Create a temporary sink with one state partition per core, or more if the size of ``input_df`` requires it."""
    spark = input_df.sparkSession
    required_partitions = (
        estimate_size_in_bytes(input_df) // INPUT_BYTES_PER_STATE_PARTITION
    )
    return Sink(
        Warehouse.temporary(spark),
        state_partitions=max(
            spark.sparkContext.defaultParallelism, required_partitions
        ),
    )
