"""An exactly-once streaming sink for the warehouse."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.session import changed_settings
from rollbook.sources.scratch import scratch_scope
from rollbook.sources.warehouse import Change, Warehouse

# Use RocksDB for state that grows with the data and must stay off the JVM heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Changelog checkpointing suits long-running queries, which snapshot state in the background. An availableNow
# query exits without a snapshot, so every restart would reinsert all earlier keys.
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


@dataclass(frozen=True)
class Sink:
    """The target warehouse and trigger configuration for streaming queries.

    With an ``interval`` such as ``"1 minute"``, a query runs until stopped. Without one, it processes the
    available data and exits. Checkpoints are stored in the warehouse, so a restarted query resumes from them.
    A query's first run fixes its number of ``state_partitions``, which defaults to ``spark.sql.shuffle.partitions``.
    """

    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[Change, DataFrame], object],
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Call ``write_batch`` for each micro-batch. Its writes commit with the batch id, so replays are skipped."""

        def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(), self.warehouse.change() as txn:
                last_batch_ids = txn.notes("streams")
                if batch_id > last_batch_ids.get(name, -1):
                    write_batch(txn, batch_df)
                    last_batch_ids[name] = batch_id
                else:
                    # Consume the replayed batch anyway: Spark only saves a batch's state when its rows are read.
                    batch_df.write.format("noop").mode("append").save()

        settings = {
            _CHANGELOG_CHECKPOINTING_KEY: "true" if self.interval else "false",
            **(settings or {}),
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch_once)
            .trigger(**trigger)
        )
        # A query copies the session settings when it starts.
        with changed_settings(stream_df.sparkSession, settings):
            return writer.start(
                checkpointLocation=f"{self.warehouse.root}/_streams/{name}"
            )
