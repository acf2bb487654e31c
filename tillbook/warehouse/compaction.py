"""A store of valid transactions, partitioned by month and compacted for customer lookups."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import event_month, utc_date
from tillbook.operators.ordered import number_in_order
from tillbook.schema import CLEAN_TYPES
from tillbook.sources.generations import PartitionGeneration, GenerationStore
from tillbook.workspace import checkpoint, get_target_parallelism

logger = logging.getLogger(__name__)

MAX_ROWS = 100_000
ROWS_PER_TASK = 2_000_000

_FILE_TYPES = {"event_month": "date", "file_no": "int"}
_RANGE_TYPES = _FILE_TYPES | dict.fromkeys(
    ("compaction", "least_id", "greatest_id"), "string"
)


class CompactionResult(NamedTuple):
    """File counts (before, after) per rewritten month, and superseded directories that remain."""

    files: dict[str, tuple[int, int]]
    leftovers: list[str]


class TransactionStore:
    """Stores cleaned transactions partitioned by `event_month`.

    Each ingestion date adds its own files, with `file_no` set to that date as yyyyMMdd. Compaction
    rewrites a month into a few files, sorted by customer and numbered from 1.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        types = CLEAN_TYPES | _FILE_TYPES
        self._rows = GenerationStore(
            spark, f"{path}/rows", types, "event_month", ["file_no"]
        )
        self._ranges = GenerationStore(
            spark, f"{path}/ranges", _RANGE_TYPES, "event_month"
        )

    def add(self, transactions: DataFrame) -> None:
        """Atomically append cleaned transactions, which must include `received_at`."""
        date_key = F.date_format(utc_date("received_at"), "yyyyMMdd").cast("int")
        with_file_no = transactions.withColumns(
            {"event_month": event_month(), "file_no": date_key}
        )
        # Range partitioning keeps a small day in one file and spreads a large one across tasks.
        range_keys = (*_FILE_TYPES, "event_ts", "transaction_id")
        repartitioned = with_file_no.repartitionByRange(
            get_target_parallelism(self._spark), *range_keys
        )
        self._rows.commit(self._rows.stage(repartitioned, "delivery"))

    def read(self) -> DataFrame:
        """Return all transactions with their `event_month` and source `file_no`."""
        return self._rows.read()

    def of_customer(self, customer_id: str) -> DataFrame:
        """Return a customer's transactions, pruning compacted files by min/max customer ID."""
        current = self._rows.current()
        compacted = {gen for gen in current if gen.generation.startswith("compact")}
        matching_ranges = self._ranges.read().filter(
            F.lit(customer_id).between(F.col("least_id"), F.col("greatest_id"))
        )
        ranges = matching_ranges.selectExpr(
            "string(event_month)", "compaction", "file_no"
        ).collect()
        files = [
            f"{month}/{file_no}"
            for month, generation, file_no in ranges
            if (month, generation) in current
        ]
        in_range = self._rows.read(compacted).filter(
            F.concat_ws("/", *_FILE_TYPES).isin(files)
        )
        candidates = in_range.unionByName(self._rows.read(current - compacted))
        return candidates.filter(F.col("customer_id") == customer_id)

    def compact(self, max_rows: int = MAX_ROWS) -> CompactionResult:
        """Compact monthly partitions into files of at most `max_rows` rows.

        Months that are unchanged since their last compaction with the same limit are skipped.
        """
        if max_rows < 1:
            raise ValueError(f"a file can't be limited to {max_rows} rows")
        label = f"compact{max_rows}"
        current = self._rows.current()
        months = {
            month
            for month, generation in current
            if not generation.startswith(f"{label}-")
        }
        to_compact = {gen for gen in current if gen.partition in months}
        file_counts = self._rewrite(to_compact, label, max_rows) if to_compact else {}
        for month, counts in file_counts.items():
            logger.info("%s: %d files before compaction, %d after", month, *counts)
        return CompactionResult(file_counts, self._rows.remove_superseded())

    def _rewrite(
        self, generations: set[PartitionGeneration], label: str, max_rows: int
    ) -> dict[str, tuple[int, int]]:
        stored = self._rows.read(generations)
        old_stats = _collect_month_stats(_compute_file_stats(stored))
        row_counts = {month: stats.rows for month, stats in old_stats.items()}
        num_partitions = max(
            get_target_parallelism(self._spark),
            sum(row_counts.values()) // ROWS_PER_TASK,
        )

        # Break ties by source file and row index so that duplicate rows also spread across tasks.
        rows = stored.withColumn(
            "origin", F.xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        numbered = number_in_order(
            rows, ["event_month"], ["customer_id", "origin"], "number"
        )
        with_file_no = numbered.withColumn(
            "file_no", F.expr(f"int((number - 1) div {max_rows} + 1)")
        )
        with_file_no = with_file_no.repartition(num_partitions, *_FILE_TYPES)
        staged = self._rows.stage(
            with_file_no.sortWithinPartitions(*_FILE_TYPES, "customer_id"), label
        )

        file_stats = checkpoint(_compute_file_stats(self._rows.read(staged)))
        new_stats = _collect_month_stats(file_stats)
        if {month: stats.rows for month, stats in new_stats.items()} != row_counts:
            raise RuntimeError("compaction would change a month's number of rows")
        ranges = file_stats.withColumn("compaction", F.lit(min(staged).generation))
        self._ranges.commit(self._ranges.stage(ranges, label))
        self._rows.commit(staged, replace=True)
        return {
            month: (old_stats[month].files, new_stats[month].files)
            for month in sorted(old_stats)
        }


def _compute_file_stats(df: DataFrame) -> DataFrame:
    return df.groupBy(*_FILE_TYPES, "_metadata.file_name").agg(
        F.count("*").alias("rows"),
        F.min("customer_id").alias("least_id"),
        F.max("customer_id").alias("greatest_id"),
    )


def _collect_month_stats(file_stats: DataFrame) -> dict:
    by_month = file_stats.groupBy(F.expr("string(event_month) AS month"))
    totals = by_month.agg(F.count("*").alias("files"), F.sum("rows").alias("rows"))
    return {row.month: row for row in totals.collect()}
