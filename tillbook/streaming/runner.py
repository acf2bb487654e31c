"""Shared startup, checkpointing and recovery logic for streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.sources.keyed_table import KeyedTable
from tillbook.workspace import get_target_parallelism


class StreamJob:
    """Base class for streaming jobs that store their output and checkpoint under one directory.

    Restarting with the same `folder` resumes from the checkpoint. With a trigger `interval`, such
    as "1 minute", the job runs until stopped. Otherwise it processes the available input and exits.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        with _state_store_defaults(self.spark):
            return writer.trigger(**self._trigger).start()

    def _launch_batches(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch and its 1-based number.

        After a restart, the last batch may be replayed with the same number.
        """
        writer = stream.writeStream.outputMode("update")
        return self._launch(
            writer.foreachBatch(lambda df, batch_id: process_batch(df, batch_id + 1))
        )

    def _launch_upserts(
        self, aggregates: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Start a query that upserts the results of a streaming aggregation into `table`."""

        def upsert(updates: DataFrame, version: int) -> None:
            if table.version() < version:
                table.upsert(updates, version)
            else:
                # Already applied, but Spark only commits state once the batch is fully consumed.
                updates.write.format("noop").mode("append").save()

        return self._launch_batches(aggregates, upsert)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs while a starting query copies the session conf.

    State never expires, so RocksDB keeps it on disk and changelog checkpointing uploads only the
    changes. Row count tracking is disabled because it adds a lookup for every write.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(get_target_parallelism(spark)),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
