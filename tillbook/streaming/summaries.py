"""Incremental updates to the daily summary from incoming files or corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.corrections.ledger import CONTRIBUTION_COLUMNS, Ledger
from tillbook.operators.cleaning import clean_transactions
from tillbook.operators.dates import build_date_filter
from tillbook.operators.joins import lookup
from tillbook.operators.selection import max_row_per_key
from tillbook.operators.summary import (
    select_measures,
    metric_exprs,
    summarize,
    measure_sum_exprs,
)
from tillbook.schema import CLEAN_TYPES, SUMMARY_KEYS, SUMMARY_TYPES
from tillbook.sources.keyed_table import DELETED_COLUMN, KeyedTable
from tillbook.streaming.intake import deduplicate_stream
from tillbook.streaming.runner import StreamJob

# Identifies a customer within a summary group. `unique_customers` counts these distinct keys.
_GROUP_CUSTOMER_KEYS = (*SUMMARY_KEYS, "customer_id")
_TRANSACTION_KEYS = ("event_date", "transaction_id")


class _SummaryJob(StreamJob):
    def read(self) -> DataFrame:
        """Return the summary as of the last completed batch."""
        return self._summary().read()

    def _summary(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/summary", SUMMARY_TYPES, SUMMARY_KEYS
        )


class LandingSummary(_SummaryJob):
    """Maintains an exact daily summary of all received records, no matter how late they arrive.

    The state store holds each group's totals plus one small entry per customer in the group, so
    the cost of a batch depends only on its own records and groups can grow to any size.
    """

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start updating the summary from a stream of parsed records."""
        sales = select_measures(clean_transactions(records))
        distinct_customers = deduplicate_stream(
            sales.select(*_GROUP_CUSTOMER_KEYS), _GROUP_CUSTOMER_KEYS
        )
        combined = sales.drop("customer_id").unionByName(
            distinct_customers, allowMissingColumns=True
        )
        groups = combined.groupBy(*SUMMARY_KEYS).agg(
            *metric_exprs(customers=F.count("customer_id"))
        )
        return self._launch_upserts(groups, self._summary())


class CorrectedSummary(_SummaryJob):
    """Maintains the daily summary of active transactions as corrections are applied.

    The ledger, sorted by ID, provides the previous dates of a batch's transactions. A narrow
    projection of it is sorted by date, so each batch reads only the IDs and dates it affects.

    Amounts are fully recomputed for every group that a correction moves a transaction into or out
    of, because a NaN cannot be retracted by subtraction. Distinct customer counts are updated
    incrementally from the affected customers only, so the others are never shuffled.
    """

    def start(self, transactions: DataFrame, corrections: DataFrame) -> StreamingQuery:
        """Apply a stream of corrections, bootstrapping from cleaned `transactions` on first run."""
        self._ledger().open(transactions)
        self._by_date().create(self._ledger().transactions(version=0))
        self._summary().create(summarize(self._by_date().read(0)))
        return self._launch_batches(corrections, self._apply)

    def _apply(self, corrections: DataFrame, version: int) -> None:
        deltas = self._ledger().merge(corrections, version)
        updates = max_row_per_key(deltas, _TRANSACTION_KEYS, ["step"])
        self._by_date().upsert(
            updates.withColumn(DELETED_COLUMN, F.col("step") < 0), version
        )

        date_filter = build_date_filter(deltas)
        groups = _recompute_affected_groups(
            self._summary().read(version - 1, only=date_filter),
            self._by_date().read(version, only=date_filter),
            deltas.select(*_GROUP_CUSTOMER_KEYS, "step"),
        )
        is_empty = F.col("transaction_count").isNull()
        self._summary().upsert(groups.withColumn(DELETED_COLUMN, is_empty), version)

    def _ledger(self) -> Ledger:
        return Ledger(self.spark, f"{self.folder}/ledger")

    def _by_date(self) -> KeyedTable:
        types = {
            name: CLEAN_TYPES[name]
            for name in ("transaction_id", *CONTRIBUTION_COLUMNS)
        }
        return KeyedTable(
            self.spark, f"{self.folder}/by-date", types, _TRANSACTION_KEYS
        )


def _recompute_affected_groups(
    previous_summary: DataFrame, transactions: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Recompute metrics for the groups affected by `deltas`. Groups left empty get null counts.

    `previous_summary` is the summary before the deltas; `transactions` are the active rows after
    them. Each delta changes a customer's transaction count within a group by its `step`.
    """
    # Aggregate unaffected customers under a null ID. A hash collision is harmless: it only causes
    # an unaffected customer to be aggregated separately.
    digest = F.xxhash64(*_GROUP_CUSTOMER_KEYS).alias("digest")
    affected_keys = deltas.select(digest, F.lit(True).alias("moved")).distinct()
    flagged = lookup(
        select_measures(transactions).select("*", digest),
        affected_keys,
        ["digest"],
        "left",
    )
    measures = flagged.withColumn(
        "customer_id", F.when(F.col("moved"), F.col("customer_id"))
    )
    customer_totals = (
        measures.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*_GROUP_CUSTOMER_KEYS)
        .agg(*measure_sum_exprs(), F.sum("step").alias("step"))
    )
    customer_delta = F.expr(
        "int(nvl(transactions, 0) > 0) - int(nvl(transactions, 0) - step > 0)"
    )
    previous_counts = previous_summary.select(*SUMMARY_KEYS, "unique_customers")
    return (
        customer_totals.withColumn("unique_customers", customer_delta)
        .unionByName(previous_counts, allowMissingColumns=True)
        .groupBy(*SUMMARY_KEYS)
        .agg(
            *metric_exprs(customers=F.sum("unique_customers")),
            F.count("step").alias("moves"),
        )
        .filter("moves > 0")
    )
