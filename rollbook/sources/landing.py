"""Read CSV exports from the landing zone and restore archived files to it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import sql_literal
from rollbook.schemas import CONTENT_COLUMNS
from rollbook.session import changed_settings
from rollbook.sources import csv_records, file_tasks
from rollbook.sources.file_tasks import CSV_SUFFIX, RENAMED_PREFIX
from rollbook.sources.filesystem import Location
from rollbook.sources.scratch import materialize

BLOCK_BYTES = 8 * 2**20

# Target minimum and maximum input size per task, and the estimated cost of opening a file.
TASK_BYTES = (256 * 2**10, 128 * 2**20)
_FILE_OPEN_COST_BYTES = 2**10

# Cap the Arrow batch size: by default Spark sends a Python worker up to 10,000 rows, each a whole file here.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}

_FILE_LIST_SCHEMA = "path string, size long, source_file string"

# Matches file names that are invalid on some file systems or ignored by Spark's file stream source.
_NEEDS_RENAMING = rf"\A(?:[_.]|{RENAMED_PREFIX}|\z|.{{200}})|[^ -~]|[:/\\]"


class Landing:
    """Reader for the ``*.csv`` files in ``folder`` and its ``key=value`` subfolders. Files must be immutable.

    ``source_file`` is a file's path relative to the folder. Files are read in blocks of ``block_bytes``, so small
    files share a task and large files are split across tasks. File listings stay in DataFrames throughout.
    """

    def __init__(
        self, spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
    ):
        self.spark = spark
        self._uri = Location(spark, folder).uri()
        self._block_bytes = block_bytes

    def files(self) -> DataFrame:
        """List the ``path``, ``size`` and ``source_file`` of each file currently in the landing zone."""
        uri = self._uri

        def list_source_files(_: file_tasks.Batches) -> file_tasks.Batches:
            return file_tasks.add_delivered_names(uri, file_tasks.list_exports(uri))

        return materialize(
            self.spark.range(1, numPartitions=1).mapInArrow(
                list_source_files, _FILE_LIST_SCHEMA
            )
        )

    def named(self, files_df: DataFrame) -> DataFrame:
        """Add ``source_file`` to the files given by ``path`` and ``size``, without listing the folder."""
        return files_df.select("path", "size").mapInArrow(
            partial(file_tasks.add_delivered_names, self._uri), _FILE_LIST_SCHEMA
        )

    def pieces(self, files_df: DataFrame | None = None) -> DataFrame:
        """Compute splits and record counts for all `files` or a materialized subset.

        See `csv_records.compute_file_splits`.
        """
        files_df = self.files() if files_df is None else files_df
        blocks_df = files_df.selectExpr(
            "*",
            f"explode(sequence(0, greatest(size - 1, 0) div {self._block_bytes})) AS block",
        )
        repartitioned_df = self._dealt(blocks_df, f"least(size, {self._block_bytes})")
        read_blocks = partial(file_tasks.read_blocks, self._uri, self._block_bytes)
        return csv_records.compute_file_splits(
            repartitioned_df.mapInArrow(
                read_blocks,
                f"{repartitioned_df.schema.toDDL()}, start long, content binary",
            )
        )

    def rows(
        self, splits_df: DataFrame | None = None, *passthrough_columns: str
    ) -> DataFrame:
        """Parse each record into ``source_file``, ``row_no``, ``row_hash``, ``school_id`` and the nine CSV columns.

        If a materialized ``splits_df`` is given, read only those splits and copy their ``passthrough_columns``
        to their records.
        """
        splits_df = materialize(self.pieces()) if splits_df is None else splits_df
        return csv_records.parse_file_splits(
            self._with_text(splits_df.filter("records > 0")),
            CONTENT_COLUMNS,
            passthrough_columns,
        )

    def headers(self) -> DataFrame:
        """Return each ``source_file`` with its ``header`` record, or null if it has none."""
        header_only_range = dict.fromkeys(("start", "stop"), F.col("header_stop"))
        headers_df = self._with_text(
            materialize(
                self.pieces().filter("block = 0").withColumns(header_only_range)
            )
        )
        return headers_df.select(
            "source_file", csv_records.extract_header_record("text").alias("header")
        )

    def _with_text(self, splits_df: DataFrame) -> DataFrame:
        read_splits = partial(file_tasks.read_pieces, self._uri)
        content_df = self._dealt(splits_df, "stop - start").mapInArrow(
            read_splits, f"{splits_df.schema.toDDL()}, content binary"
        )
        return content_df.withColumn("text", F.col("content").cast("string"))

    def _dealt(self, ranges_df: DataFrame, size_expr: str) -> DataFrame:
        """Repartition to one task per core, adjusted to keep the input size per task within `TASK_BYTES`."""
        ((total_bytes,),) = ranges_df.selectExpr(
            f"coalesce(sum({size_expr} + {_FILE_OPEN_COST_BYTES}), 0)"
        ).collect()
        max_partitions, min_partitions = (
            total_bytes // task_bytes + 1 for task_bytes in TASK_BYTES
        )
        return ranges_df.repartition(
            max(
                min_partitions,
                min(self.spark.sparkContext.defaultParallelism, max_partitions),
            ),
            "path",
            "block",
        )


def restore_files(archive_df: DataFrame, folder: str) -> None:
    """Write each archived (``file_name``, ``file_text``) row to ``folder`` as a UTF-8 file, on the executors."""
    target = Location(archive_df.sparkSession, folder)
    target.make_folder()
    suffix_expr = f"if(endswith(file_name, '{CSV_SUFFIX}'), '{CSV_SUFFIX}', '')"
    hashed_name_expr = f"'{RENAMED_PREFIX}' || sha2(file_name, 256) || {suffix_expr}"
    path_expr = f"if(file_name RLIKE {sql_literal(_NEEDS_RENAMING)}, {hashed_name_expr}, file_name) AS path"
    files_df = archive_df.selectExpr(path_expr, "file_name", "file_text")
    with changed_settings(archive_df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        files_df.mapInArrow(
            partial(file_tasks.write_files, target.uri()), "path string"
        ).collect()
