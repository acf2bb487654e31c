"""Streaming ingestion: route records by validity and lateness, and deduplicate re-sent records."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.rules import is_valid
from tillbook.functions.times import is_late_arrival
from tillbook.operators.cleaning import clean_transactions, enrich
from tillbook.schema import CLEAN_TYPES, FIELD_TYPES, FIELDS, RECORD_TYPES, to_ddl
from tillbook.sources.batches import BatchTable
from tillbook.streaming.runner import StreamJob

# Column types for each destination table, excluding `received_at`, which they all have.
DESTINATIONS = {"accepted": CLEAN_TYPES, "late": CLEAN_TYPES, "rejected": RECORD_TYPES}


class Router(StreamJob):
    """Routes each record to exactly one of three tables: accepted, late or rejected."""

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start routing a stream of raw records."""
        valid_destination = F.when(is_late_arrival(), "late").otherwise("accepted")
        destination = F.when(is_valid(), valid_destination).otherwise("rejected")
        routed = enrich(records).withColumn("destination", destination)
        return self._launch_batches(routed, self._deliver)

    def store(self, destination: str) -> BatchTable:
        """Return the output table for `destination`."""
        types = DESTINATIONS[destination] | {"received_at": "timestamp"}
        return BatchTable(self.spark, f"{self.folder}/{destination}", types)

    def read(self) -> DataFrame:
        """Union the three tables, adding `destination` and filling missing columns with nulls."""
        accepted, late, rejected = (
            self.store(name).read().select(F.lit(name).alias("destination"), "*")
            for name in DESTINATIONS
        )
        return accepted.union(late).unionByName(rejected, allowMissingColumns=True)

    def _deliver(self, batch_df: DataFrame, batch_number: int) -> None:
        # Re-reading the batch's files for each destination is no more expensive than caching them.
        for name in DESTINATIONS:
            self.store(name).append(
                batch_df.filter(F.col("destination") == name), batch_number
            )


class Deduplicator(StreamJob):
    """Emits each distinct valid record once, no matter how late a duplicate arrives.

    The state store holds a 32-byte hash of each record rather than the full record.
    """

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start deduplicating a stream of raw records."""
        # Adding zero normalizes -0.0 to 0.0 so that both produce the same hash.
        normalized_fields = (
            f"{name} + 0 AS {name}" if dtype == "double" else name
            for name, dtype in FIELD_TYPES.items()
        )
        digest_expr = f"unhex(sha2(to_json(struct({', '.join(normalized_fields)})), 256)) AS digest"
        hashed = clean_transactions(records).selectExpr(*FIELDS, digest_expr)
        deduplicated = deduplicate_stream(hashed, ["digest"])
        writer = enrich(deduplicated.drop("digest")).writeStream.format("parquet")
        return self._launch(writer.option("path", f"{self.folder}/records"))

    def read(self) -> DataFrame:
        """Return the deduplicated records written so far."""
        return self.spark.read.schema(to_ddl(CLEAN_TYPES)).parquet(
            f"{self.folder}/records"
        )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row seen for each key.

    Spark shuffles all rows for a key to the task that holds its state. To limit skew, each task
    deduplicates locally first, so a hot key is shuffled only once per Arrow batch.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
