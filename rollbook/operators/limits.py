"""Size thresholds at which operators switch execution strategy. They do not affect results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Approximate maximum number of rows from one group that a single task processes.
ONE_TASK_ROWS = 250_000

# A table up to this size fits in one task, so its group sizes do not need to be checked.
ONE_TASK_BYTES = 2**20

# Maximum in-memory size of a broadcast table.
BROADCAST_BYTES = 32 * 2**20

# Per-row overhead in a broadcast hash table. It also caps such a table at about a million rows.
ROW_OVERHEAD_BYTES = 32

# Maximum Parquet input and shuffle input for a task that holds its rows in memory.
TASK_FILE_BYTES = 16 * 2**20
TASK_SHUFFLE_BYTES = 8 * 2**20

# Parquet input bytes per shuffle partition.
PARTITION_INPUT_BYTES = 4 * 2**20

# Keys that differ only in this many low bits form a key range small enough for one task to sort.
RUN_BITS = 17

# Minimum average row count that justifies a separate file.
FILE_ROWS = 20_000

# An estimate above this means the optimizer does not know the size.
_UNKNOWN_BYTES = 2**50

# Expected number of rows sampled from a group of `ONE_TASK_ROWS` during skew detection.
_SAMPLED_ROWS = 2500

# Approximate size of an enrollment row in Parquet.
_STORED_ROW_BYTES = 8


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Estimate the compressed file size of ``table``, scaled to its selected columns. Very large if unknown."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(table: DataFrame) -> int:
    """Sum the known compressed sizes of the sources that ``table`` reads. Joins do not inflate the result."""
    sources = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def estimated_rows(table: DataFrame) -> int:
    """Estimate the row count of ``table`` to an order of magnitude, without scanning it."""
    return estimate_size_in_bytes(table) // _STORED_ROW_BYTES


def find_oversized_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Sample ``df`` to find groups too large for one task, with the number of ``_tasks`` each needs."""
    fraction = min(1.0, _SAMPLED_ROWS / ONE_TASK_ROWS)
    task_count = F.expr(f"ceil(count(*) / {fraction * ONE_TASK_ROWS}D) AS _tasks")
    return (
        df.sample(fraction, seed=0).groupBy(*keys).agg(task_count).filter("_tasks > 1")
    )


def groups_fit_one_task(df: DataFrame, *keys: str) -> bool:
    """Return whether each group of ``df`` fits in a single task. With no keys, the whole table is one group."""
    return (
        estimate_size_in_bytes(df) <= ONE_TASK_BYTES
        or find_oversized_groups(df, *keys).isEmpty()
    )


def _decoded_size(column: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            payload_size = F.octet_length(column)
        case StructType():
            payload_size = sum(
                (_decoded_size(column[field.name], field.dataType) for field in kind),
                F.lit(0),
            )
        case ArrayType(elementType=value_type):
            payload_size = F.aggregate(
                column, F.expr("0L"), lambda acc, x: acc + _decoded_size(x, value_type)
            )
        case MapType(keyType=key_type, valueType=value_type):
            entry_type = StructType().add("key", key_type).add("value", value_type)
            payload_size = _decoded_size(F.map_entries(column), ArrayType(entry_type))
        case _:
            return F.expr("8L")
    return F.coalesce(payload_size, F.expr("0L")) + 8


def can_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is confirmed to fit within `BROADCAST_BYTES`.

    File size alone is unreliable, since repeated text can compress 1000x, so small tables are scanned and measured.
    """
    compressed_bytes = estimate_size_in_bytes(table)
    if compressed_bytes > BROADCAST_BYTES:
        return False
    if compressed_bytes <= ONE_TASK_BYTES:
        table = table.coalesce(1)
    row_size = sum(
        (_decoded_size(table[field.name], field.dataType) for field in table.schema),
        ROW_OVERHEAD_BYTES,
    )
    ((decoded_bytes,),) = table.select(F.sum(row_size)).collect()
    return (decoded_bytes or 0) <= BROADCAST_BYTES
