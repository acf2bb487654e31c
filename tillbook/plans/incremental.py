"""Incremental refresh of the published summary, one delivery at a time.

Distinct customer counts are not additive, so each delivery stores per-customer partial aggregates.
The dates a delivery affects are recomputed from those, without rereading earlier transactions.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import utc_date
from tillbook.operators.cleaning import clean_transactions
from tillbook.operators.dates import build_date_filter
from tillbook.operators.summary import (
    PARTIAL_AGGREGATE_TYPES,
    summarize_partial_aggregates,
    compute_partial_aggregates,
)
from tillbook.schema import SUMMARY_KEYS, SUMMARY_TYPES, to_ddl
from tillbook.sources.batches import BatchTable, empty_frame
from tillbook.sources.published import read_summary, replace_dates

# A delivery ID is the delivery timestamp encoded as a yyyyMMddHHmmss integer.
_DELIVERY_TYPE = {"delivery": "bigint"}
_DELIVERY_ID_FORMAT = "%Y%m%d%H%M%S"


class IncrementalSummary:
    """An incrementally updated summary at `<folder>/summary`, with its state stored alongside.

    A delivery is identified by its UTC timestamp, to the second; a date is treated as midnight.
    It is marked as loaded last and all earlier steps are idempotent, so an interrupted load can
    simply be retried.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._summary_path = f"{folder}/summary"
        self._tallies_path = f"{folder}/tallies"
        self._receipts = BatchTable(spark, f"{folder}/loaded", _DELIVERY_TYPE)

    def load(self, records: DataFrame, delivery: date | datetime) -> bool:
        """Load one delivery, and return False if it was loaded before."""
        if isinstance(delivery, datetime) and delivery.tzinfo:
            delivery = delivery.astimezone(UTC)
        delivery_id = int(delivery.strftime(_DELIVERY_ID_FORMAT))
        return bool(
            self._load(
                records.withColumn("delivery", F.lit(delivery_id)), [delivery_id]
            )
        )

    def load_by_month(self, records: DataFrame) -> list[date]:
        """Load each calendar month of `received_at` as one full delivery; return the new months."""
        delivery_id = F.date_format(utc_date("received_at"), "yyyyMM'01000000'").cast(
            "bigint"
        )
        with_delivery = records.withColumn("delivery", delivery_id)
        months = [
            month for (month,) in with_delivery.select("delivery").distinct().collect()
        ]
        return [
            _parse_delivery_time(month).date()
            for month in self._load(with_delivery, months)
        ]

    def loaded(self) -> list[datetime]:
        """Return the timestamps of the loaded deliveries, oldest first."""
        return list(map(_parse_delivery_time, self._receipts.completed()))

    def read(self) -> DataFrame:
        """Read the summary. `last_delivery` is the date of the delivery that last wrote the row."""
        column_types = SUMMARY_TYPES | {"last_delivery": "date"}
        if not self.loaded():
            return empty_frame(self._spark, column_types)
        return read_summary(self._spark, self._summary_path, column_types)

    def _load(self, records: DataFrame, delivery_ids: Collection[int]) -> list[int]:
        pending = sorted(set(delivery_ids) - set(self._receipts.completed()))
        if pending:
            partial_aggs = self._store_tallies(
                records.filter(F.col("delivery").isin(pending))
            )
            for delivery in pending:
                self._publish(partial_aggs, delivery)
        return pending

    def _store_tallies(self, records: DataFrame) -> DataFrame:
        """Validate, aggregate and write deliveries in one pass; return all partial aggregates."""
        # Sort by date so that reads filtering on a few dates can skip Parquet pages.
        (
            compute_partial_aggregates(
                clean_transactions(records), ("delivery", *SUMMARY_KEYS)
            )
            .sortWithinPartitions("delivery", "event_date")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self._tallies_path, mode="overwrite", partitionBy="delivery")
        )
        reader = self._spark.read.schema(
            to_ddl(PARTIAL_AGGREGATE_TYPES | _DELIVERY_TYPE)
        )
        return reader.parquet(self._tallies_path)

    def _publish(self, partial_aggs: DataFrame, delivery: int) -> None:
        """Overwrite the date partitions affected by a delivery, then mark it as loaded."""
        is_affected_date = build_date_filter(
            partial_aggs.filter(F.col("delivery") == delivery)
        )
        is_loaded_or_current = F.col("delivery").isin(
            [*self._receipts.completed(), delivery]
        )
        summary = summarize_partial_aggregates(
            partial_aggs.filter(is_loaded_or_current & is_affected_date)
        )
        delivery_date = F.lit(_parse_delivery_time(delivery).date())
        replace_dates(
            summary.withColumn("last_delivery", delivery_date), self._summary_path
        )
        commit_marker = self._spark.range(delivery, delivery + 1, numPartitions=1).toDF(
            "delivery"
        )
        self._receipts.append(commit_marker, delivery)


def _parse_delivery_time(delivery: int) -> datetime:
    return datetime.strptime(f"{delivery:014d}", _DELIVERY_ID_FORMAT).replace(
        tzinfo=UTC
    )
