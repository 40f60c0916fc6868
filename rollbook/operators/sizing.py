"""Partition sizing: scale the number of tasks with the input so that each task stays small.

Spark sizes tasks by compressed bytes. An enrollment row takes under ten bytes in Parquet but a few hundred in a
sort or hash table, so with the default settings a task holds gigabytes and spills to disk.
"""

import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from rollbook.operators import limits
from rollbook.session import changed_settings
from rollbook.sources.scratch import materialize

_MAX_PARTITIONS = 2**15


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Estimate how many partitions split the input of ``dfs`` into about half a million rows each."""
    return min(
        sum(map(limits.input_bytes, dfs)) // limits.PARTITION_INPUT_BYTES + 1,
        _MAX_PARTITIONS,
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def small_task_settings(*dfs: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that keeps tasks small for actions that sort, aggregate or write all of ``dfs``.

    Session settings that request smaller tasks or specify a Parquet codec take precedence.
    """
    spark = dfs[0].sparkSession
    size_limits = {
        "spark.sql.files.maxPartitionBytes": limits.TASK_FILE_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": limits.TASK_SHUFFLE_BYTES,
    }
    settings = {
        key: str(size)
        for key, size in size_limits.items()
        if _parse_byte_size(spark.conf.get(key)) > size
    }
    if (partition_count := estimate_partition_count(*dfs)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        settings["spark.sql.shuffle.partitions"] = str(partition_count)
    if spark.conf.get("spark.sql.parquet.compression.codec", None) is None:
        settings["spark.sql.parquet.compression.codec"] = "zstd"
    return changed_settings(spark, settings)


def materialize_in_small_tasks(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` under `small_task_settings`, unless its entire input fits in one small task."""
    if limits.input_bytes(df) <= limits.TASK_FILE_BYTES:
        return df
    with small_task_settings(df):
        return materialize(df)
