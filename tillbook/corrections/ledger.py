"""The stored table of current transactions, into which corrections are merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.corrections.entries import (
    ENTRY_ORDER,
    ENTRY_TYPES,
    get_latest_record_entries,
    get_latest_corrections,
)
from tillbook.schema import CLEAN_COLUMNS, SUMMARY_KEYS
from tillbook.sources.keyed_table import KeyedTable
from tillbook.workspace import checkpoint

# The grouping keys and values that a transaction contributes to the daily summary.
CONTRIBUTION_COLUMNS = (
    *SUMMARY_KEYS,
    "customer_id",
    "quantity",
    "gross_amount",
    "net_amount",
)
_SUMMARY_STATE_COLUMNS = (*CONTRIBUTION_COLUMNS, "voided")


class Ledger:
    """Stores the latest entry for each transaction id.

    Voids are kept as tombstones, so an older restatement can't restore a voided transaction. An
    entry is only ever replaced by a later one, which makes merges idempotent and independent of
    order and batching.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ENTRY_TYPES, ["transaction_id"])

    def open(self, transactions: DataFrame) -> None:
        """Initialize the ledger with the latest valid record per id, unless it already exists."""
        self._table.create(get_latest_record_entries(transactions))

    def receive(self, transactions: DataFrame) -> None:
        """Upsert delivered records, replacing an existing entry only if the record is newer."""
        if self._table.version() < 0:
            self.open(transactions)
        else:
            self._apply(get_latest_record_entries(transactions))

    def merge(self, corrections: DataFrame, version: int | None = None) -> DataFrame:
        """Validate corrections and apply them as `version`, by default the next one.

        Returns the id and `CONTRIBUTION_COLUMNS` of each changed row, with a `step` of -1 for a
        retraction or +1 for an insertion. Replaying a version is a no-op with the same result.
        """
        return self._apply(get_latest_corrections(corrections), version)

    def transactions(self, version: int | None = None) -> DataFrame:
        """Return non-voided transactions, each with the `correction_id` that set its values."""
        active = self._table.read(version).filter("NOT voided")
        return active.select(*CLEAN_COLUMNS, "correction_id")

    def _apply(self, entries: DataFrame, version: int | None = None) -> DataFrame:
        version = self._table.version() + 1 if version is None else version
        incoming = checkpoint(entries)
        sort_key = F.struct(*ENTRY_ORDER)
        existing = self._table.lookup(incoming, version - 1).select(
            "transaction_id",
            sort_key.alias("held_position"),
            F.struct(*_SUMMARY_STATE_COLUMNS).alias("held"),
        )
        is_newer = F.col("held").isNull() | (sort_key > F.col("held_position"))
        upserts = checkpoint(
            incoming.join(existing, "transaction_id", "left").filter(is_newer)
        )
        self._table.upsert(upserts, version)

        insertions = upserts.selectExpr(
            "transaction_id", *_SUMMARY_STATE_COLUMNS, "1 AS step"
        )
        retractions = upserts.selectExpr("transaction_id", "held.*", "-1 AS step")
        return insertions.unionByName(retractions).filter("NOT voided").drop("voided")
