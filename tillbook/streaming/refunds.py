"""Compute time to refund by joining the refund notice stream to the purchase stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    seconds_since_event,
    utc_date,
)
from tillbook.operators.cleaning import clean_transactions
from tillbook.operators.joins import hint_by_size, join_many_to_many
from tillbook.schema import to_ddl
from tillbook.sources.batches import BATCH_COLUMN, BatchTable, empty_frame
from tillbook.streaming.runner import StreamJob
from tillbook.workspace import checkpoint, glob_paths

REFUND_WINDOW_DAYS = 30

# `week` is the Monday of the purchase week. A notice is stored once for each week that its refund
# window overlaps.
_PURCHASE_TYPES = {
    "transaction_id": "string",
    "event_time": "timestamp",
    "week": "date",
}
_NOTICE_TYPES = {
    "correction_id": "bigint",
    "transaction_id": "string",
    "corrected_at": "timestamp",
    "week": "date",
}


class RefundMatcher(StreamJob):
    """Matches refund notices to completed purchases, regardless of arrival order.

    Either side can arrive arbitrarily late, and a placeholder ID can appear on any number of rows.
    A stream-stream join would keep unbounded state on the executors, with each ID in a single
    task. Instead, both sides are persisted by week and each batch reads only the weeks it needs.
    """

    def start(self, records: DataFrame, corrections: DataFrame) -> StreamingQuery:
        """Start matching the raw record and correction streams, writing each match once."""
        completed = clean_transactions(records).filter("status = 'completed'")
        purchases = completed.withColumn("week", F.trunc("event_date", "week"))

        refunds = corrections.filter("change_type = 'restate' AND status = 'refunded'")
        refund_date = utc_date("corrected_at")
        first_week = F.unix_date(
            F.trunc(F.date_sub(refund_date, REFUND_WINDOW_DAYS), "week")
        )
        weeks = F.sequence(first_week, F.unix_date(refund_date), F.lit(7))
        notices = refunds.withColumn(
            "week", F.explode(F.transform(weeks, F.date_from_unix_date))
        )

        events = purchases.select(*_PURCHASE_TYPES).unionByName(
            notices.select(*_NOTICE_TYPES), allowMissingColumns=True
        )
        return self._launch_batches(events, self._match)

    def read(self) -> DataFrame:
        """Return the matches found so far, with `seconds_to_refund`."""
        refund_delay = seconds_since_event("corrected_at").alias("seconds_to_refund")
        output_columns = (
            "correction_id",
            "transaction_id",
            "event_time",
            "corrected_at",
        )
        return self._matches().read().select(*output_columns, refund_delay)

    def _match(self, batch_df: DataFrame, batch_number: int) -> None:
        """Match one micro-batch. Each pair is emitted once, when its second side arrives."""
        batch_df = checkpoint(batch_df.filter("transaction_id IS NOT NULL").distinct())
        is_notice = F.col("correction_id").isNotNull()
        purchases = _WeeklyStore(
            self.spark, f"{self.folder}/purchases", _PURCHASE_TYPES
        )
        notices = _WeeklyStore(self.spark, f"{self.folder}/notices", _NOTICE_TYPES)
        new_purchases = purchases.add_unseen(batch_df.filter(~is_notice), batch_number)
        new_notices = notices.add_unseen(batch_df.filter(is_notice), batch_number)

        candidate_purchases = purchases.before(
            batch_number, weeks_of=new_notices
        ).union(new_purchases)
        earlier_notices = notices.before(batch_number, weeks_of=new_purchases)
        notice_matches = _join_within_refund_window(candidate_purchases, new_notices)
        purchase_matches = _join_within_refund_window(earlier_notices, new_purchases)
        self._matches().append(
            notice_matches.union(purchase_matches).distinct(), batch_number
        )

    def _matches(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/matches", _PURCHASE_TYPES | _NOTICE_TYPES
        )


@dataclass(frozen=True)
class _WeeklyStore:
    """Parquet store partitioned by week and batch. A retried batch may write duplicate rows."""

    spark: SparkSession
    path: str
    types: dict[str, str]

    def before(self, batch_number: int, weeks_of: DataFrame) -> DataFrame:
        """Read rows from earlier batches, listing only the week partitions found in `weeks_of`."""
        weeks = weeks_of.selectExpr("string(week)").distinct().collect()
        pattern = f"{self.path}/week={{{','.join(week for (week,) in weeks)}}}"
        if not (partition_paths := weeks and glob_paths(self.spark, pattern)):
            return empty_frame(self.spark, self.types)
        reader = self.spark.read.schema(to_ddl(self.types | {BATCH_COLUMN: "bigint"}))
        stored = reader.option("basePath", self.path).parquet(*partition_paths)
        return stored.filter(F.col(BATCH_COLUMN) < batch_number).select(*self.types)

    def add_unseen(self, distinct_rows: DataFrame, batch_number: int) -> DataFrame:
        """Append and return the rows not present in any earlier batch."""
        columns = list(self.types)
        rows = distinct_rows.select(*columns)
        existing = self.before(batch_number, rows).join(
            hint_by_size(rows), columns, "left_semi"
        )
        new_rows = rows.join(existing, columns, "left_anti").select(*columns)
        # Range partitioning keeps a small week in one file and spreads a large one across tasks.
        new_rows = checkpoint(new_rows.repartitionByRange("week", F.xxhash64(*columns)))
        new_rows.withColumn(BATCH_COLUMN, F.lit(batch_number)).write.parquet(
            self.path, "append", ["week", BATCH_COLUMN]
        )
        return new_rows


def _join_within_refund_window(
    stored_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Join purchases and notices within the refund window. Either side can be `new_rows`."""
    delay_micros = micros_between("event_time", "corrected_at")
    return (
        join_many_to_many(stored_rows, new_rows, ["transaction_id", "week"])
        .filter(delay_micros.between(0, REFUND_WINDOW_DAYS * DAY * MICROS_PER_SECOND))
        .select(*(_PURCHASE_TYPES | _NOTICE_TYPES))
    )
