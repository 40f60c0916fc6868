"""Streaming monitors for the incoming feed: daily data quality and delivery sessions per region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.dates import MICROS_PER_DAY, utc_day
from rollbook.functions.text import strip
from rollbook.operators.joins import lookup_join
from rollbook.plans.cleaning import resolve_regions
from rollbook.sources.warehouse import Change
from rollbook.streaming.sink import Sink

DAILY_QUALITY = "feed_daily_quality"
ARRIVALS = "feed_arrivals"


def _with_region_and_day(raw_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    dated_df = raw_df.withColumns(
        {"spelling": strip("region"), "ingest_day": utc_day("ingested_at")}
    )
    return resolve_regions(dated_df, aliases_df, "spelling")


def daily_quality(
    raw_df: DataFrame, aliases_df: DataFrame, alert_pct: int = 5
) -> DataFrame:
    """Count rows with an unresolved region or null total per UTC day, alerting above ``alert_pct`` percent."""
    return (
        _with_region_and_day(raw_df, aliases_df)
        .groupBy("ingest_day")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(total_enrollment IS NULL) AS null_total"),
            F.expr("count_if(region_clean IS NULL) AS unresolved_region"),
            F.expr(
                "count_if(total_enrollment IS NULL OR region_clean IS NULL) AS flagged_rows"
            ),
        )
        .withColumn("alert", F.expr(f"100 * flagged_rows > {alert_pct} * row_count"))
    )


def monitor_quality(
    raw_df: DataFrame, aliases_df: DataFrame, sink: Sink
) -> StreamingQuery:
    """Write `daily_quality` after every micro-batch. The state is one row per day, which late data updates."""

    def write_metrics(txn: Change, metrics_df: DataFrame) -> None:
        txn.replace(DAILY_QUALITY, metrics_df)

    return sink.start(
        "monitor_quality", daily_quality(raw_df, aliases_df), write_metrics, "complete"
    )


def record_arrivals(
    raw_df: DataFrame, aliases_df: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append each micro-batch's arrival times and row counts per resolved region, day and file, for sessionization."""

    def append_arrivals(txn: Change, batch_df: DataFrame) -> None:
        arrivals_df = batch_df.groupBy("region_name", "ingest_day", "source_file").agg(
            F.expr("min(ingested_at) AS first_at"),
            F.expr("max(ingested_at) AS last_at"),
            F.expr("count(*) AS row_count"),
        )
        txn.append(ARRIVALS, arrivals_df)

    resolved_df = _with_region_and_day(raw_df, aliases_df).filter(
        "region_clean IS NOT NULL"
    )
    stream_df = resolved_df.selectExpr(
        "region_clean AS region_name", "ingest_day", "source_file", "ingested_at"
    )
    return sink.start("record_arrivals", stream_df, append_arrivals)


def sessionize_arrivals(arrivals_df: DataFrame, gap_days: int = 14) -> DataFrame:
    """Group recorded arrivals into sessions per region; a gap of more than ``gap_days`` starts a new session.

    A session boundary cannot fall within a day, so the window runs over daily aggregates rather than individual rows.
    Sessions are computed at read time because a late row can merge two of them.
    """
    time_range_aggs = [
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
    ]
    region_window = "OVER (PARTITION BY region_name ORDER BY ingest_day)"
    session_days_df = (
        arrivals_df.groupBy("region_name", "ingest_day")
        .agg(*time_range_aggs)
        .withColumn(
            "silence",
            F.expr(
                f"unix_micros(first_at) - unix_micros(lag(last_at) {region_window})"
            ),
        )
        .selectExpr(
            "region_name",
            "ingest_day",
            f"count_if(silence > {gap_days * MICROS_PER_DAY}) {region_window} AS wave",
        )
    )
    return (
        lookup_join(
            arrivals_df, session_days_df, ["region_name", "ingest_day"], "inner"
        )
        .groupBy("region_name", "wave")
        .agg(
            *time_range_aggs,
            F.expr("sum(row_count) AS row_count"),
            F.expr("count(DISTINCT source_file) AS file_count"),
        )
        .drop("wave")
    )
