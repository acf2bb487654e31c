"""Data retention: erase the PII of long-inactive customers while preserving their sales."""

import logging
from datetime import datetime
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import utc_date
from tillbook.operators.joins import lookup_materialized
from tillbook.schema import CORRUPT_RECORD, RECORD_TYPES
from tillbook.sources.generations import GenerationStore
from tillbook.workspace import checkpoint

logger = logging.getLogger(__name__)

ERASED = "ERASED"

_SOURCE_TYPES = {
    "source_table": "string",
    "recorded_at": "timestamp",
    "correction_id": "bigint",
}


class ErasureResult(NamedTuple):
    """Counts of redacted customers and rows, and superseded directories that still contain PII."""

    persons: int
    rows: int
    leftovers: list[str]


class RecordArchive:
    """Archives all raw records and corrections, valid or not, partitioned by `recorded_at` month.

    Both sources share one store, so a single commit redacts all of a customer's rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        types = _SOURCE_TYPES | RECORD_TYPES | {"month": "date"}
        self._store = GenerationStore(spark, path, types, "month", ["source_table"])

    def open(self, records: DataFrame, corrections: DataFrame) -> None:
        """Initialize the archive with a full load of both tables, unless it already exists."""
        if not self._store.exists():
            self.add(records, corrections)

    def add(self, records: DataFrame, corrections: DataFrame) -> None:
        """Atomically append records and corrections."""
        tagged_records = records.selectExpr("*", "'raw_transactions' source_table")
        tagged_corrections = corrections.selectExpr(
            "*", "'transaction_corrections' source_table"
        )
        rows = (
            tagged_records.unionByName(tagged_corrections, allowMissingColumns=True)
            .withColumn("recorded_at", F.coalesce("received_at", "corrected_at"))
            .withColumn("month", F.trunc(utc_date("recorded_at"), "month"))
        )
        self._store.commit(self._store.stage(rows, "delivery"))

    def read(self) -> DataFrame:
        """Return all archived rows with their `source_table` and `recorded_at`."""
        return self._store.read().drop("month")

    def erase_expired(self, cutoff: datetime) -> ErasureResult:
        """Redact the ID and corrupt record text of customers with no rows at or after `cutoff`.

        Only monthly partitions with rows to redact are rewritten. Intermediate results identify
        customers by hash, so no raw ID is left in the shared directory.
        """
        current = self._store.current()
        has_pii = F.expr(f"customer_id != '{ERASED}' OR {CORRUPT_RECORD} != '{ERASED}'")
        expired = checkpoint(
            self._store.read(current)
            .groupBy(_hash_customer_id())
            .agg(
                F.max("recorded_at").alias("last_seen"),
                F.count_if(has_pii).alias("rows"),
                F.collect_set(F.when(has_pii, F.col("month").cast("string"))).alias(
                    "months"
                ),
            )
            .filter("person IS NOT NULL AND rows > 0")
            .filter(F.col("last_seen") < cutoff)
        )
        num_customers, num_rows = expired.selectExpr(
            "count(*)", "nvl(sum(rows), 0)"
        ).first()
        if num_customers:
            months = {
                row[0]
                for row in expired.select(F.explode("months")).distinct().collect()
            }
            affected = self._store.read(
                {gen for gen in current if gen.partition in months}
            )
            staged = self._store.stage(
                _redact_expired_pii(affected, expired), "erasure"
            )
            self._store.commit(staged, replace=True)

        undeleted_paths = self._store.remove_superseded()
        logger.info("%d persons erased from %d rows", num_customers, num_rows)
        for path in undeleted_paths:
            logger.warning(
                "the erasure is not complete until this folder is removed: %s", path
            )
        return ErasureResult(num_customers, num_rows, undeleted_paths)


def _hash_customer_id() -> Column:
    """Hash the trimmed, ASCII-uppercased customer ID. Return null if the ID is null or blank."""
    normalized_id = F.translate(F.trim("customer_id"), ascii_lowercase, ascii_uppercase)
    return F.unhex(F.sha2(F.nullif(normalized_id, F.lit("")), 256)).alias("person")


def _redact_expired_pii(df: DataFrame, expired: DataFrame) -> DataFrame:
    flags = expired.selectExpr("person", "true AS expired")
    flagged = lookup_materialized(
        df.select("*", _hash_customer_id()), flags, ["person"], "left"
    )
    return flagged.withColumns(
        {
            name: F.expr(f"if(expired AND {name} IS NOT NULL, '{ERASED}', {name})")
            for name in ("customer_id", CORRUPT_RECORD)
        }
    )
