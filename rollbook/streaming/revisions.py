"""Track the latest counts per school, year and grade from Silver rows that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.incremental.partitions import merge_partitions, school_bucket
from rollbook.schemas import COUNT_COLUMNS, SUBMISSION_KEY, SUBMISSION_ORDER
from rollbook.sources.warehouse import Change, Snapshot
from rollbook.streaming.sink import Sink

REVISIONS = "return_revisions"


def _merge_aggregates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the stored aggregates. Min, max and sum are independent of batching and order."""
    agg_exprs = (
        "min(earliest) AS earliest",
        "max(latest) AS latest",
        "sum(versions) AS versions",
    )
    merged_df = (
        stored.unionByName(updates)
        .groupBy(*SUBMISSION_KEY, "year_bucket")
        .agg(*map(F.expr, agg_exprs))
    )
    return merged_df.hint("rebalance", "year_bucket")


def track_revisions(
    silver_df: DataFrame, sink: Sink, num_buckets: int = 64
) -> StreamingQuery:
    """Upsert every micro-batch into a table of each key's earliest row, latest row and row count.

    That table is the only state. Each school year is split by school into ``num_buckets`` buckets, and a batch
    rewrites only the affected ones. The first batch fixes the bucket count; use about one per 100 MB of a year's data.
    """
    order_by = ", ".join(SUBMISSION_ORDER)
    updates_df = silver_df.filter("school_id IS NOT NULL").selectExpr(
        *SUBMISSION_KEY,
        f"struct({order_by}, total_enrollment) AS earliest",
        f"struct({order_by}, {', '.join(COUNT_COLUMNS)}) AS latest",
        "1L AS versions",
    )

    def upsert(txn: Change, batch_df: DataFrame) -> None:
        year_bucket = F.concat_ws(
            "_", "ay_start", school_bucket(txn, REVISIONS, num_buckets)
        )
        merge_partitions(
            txn,
            REVISIONS,
            batch_df.withColumn("year_bucket", year_bucket),
            _merge_aggregates,
            "year_bucket",
        )

    return sink.start("track_revisions", updates_df, upsert)


def get_latest_submissions(stored: Snapshot) -> DataFrame:
    """Return the latest counts per key, with the number of ``versions`` and the net change in total enrollment."""
    return stored.read(REVISIONS).selectExpr(
        *SUBMISSION_KEY,
        *(f"latest.{column}" for column in ("silver_id", *COUNT_COLUMNS)),
        "versions",
        "latest.total_enrollment - earliest.total_enrollment AS net_revision",
    )
