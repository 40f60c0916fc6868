"""Materialize intermediate results to scratch storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import changed_settings
from rollbook.sources.filesystem import TemporaryFolder

# Maximum concurrent file writers per task before Spark falls back to sorting rows by bucket.
_MAX_OPEN_FILES = 32

_cleanups: ContextVar[ExitStack | None] = ContextVar("scratch_cleanups", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _new_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    if cleanups := _cleanups.get():
        cleanups.callback(folder.remove)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    What is written there lasts until the enclosing `scratch_scope` ends, or else until the application exits.
    """
    return f"{_new_folder(spark)}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch data of a block or decorated job on exit. Its DataFrames must not be read afterwards."""
    with ExitStack() as cleanups:
        cleanups.callback(_cleanups.reset, _cleanups.set(cleanups))
        yield


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, computing it once and truncating its lineage."""
    return _stored(df, scratch_path(df.sparkSession, "table"))


def materialize_bucketed(
    df: DataFrame, bucket_column: str, num_buckets: int
) -> DataFrame:
    """Materialize ``df`` as a bucketed table so that windows and aggregations by ``bucket_column`` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so it should hold only a few values of ``bucket_column``.
    Spark only buckets named tables, so the table is registered and immediately dropped, leaving its files in place.
    """
    spark = df.sparkSession
    table_name = f"rollbook_scratch_{uuid4().hex}"
    try:
        with changed_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
        ):
            df.write.bucketBy(num_buckets, bucket_column).saveAsTable(
                table_name, "parquet", path=scratch_path(spark, "table")
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class IterationState:
    """Checkpointed state of an iterative algorithm. Only the latest iteration's table is retained."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: TemporaryFolder | None = None

    def store(self, job: Callable[[], DataFrame]) -> DataFrame:
        """Materialize the result of ``job``, then delete its intermediate scratch data and the previous state."""
        previous_folder, self._folder = self._folder, _new_folder(self._spark)
        with scratch_scope():
            state_df = _stored(job(), f"{self._folder}/table")
        if previous_folder:
            previous_folder.remove()
        return state_df


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch data."""
    return IterationState(spark).store(job)
