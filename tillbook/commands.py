"""CLI command handlers. Each handler's docstring is used as its command's help text."""

import inspect
from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog import discover_queries
from tillbook.corrections.ledger import Ledger
from tillbook.functions.times import utc_date
from tillbook.operators.cleaning import clean_transactions
from tillbook.plans.backfill import backfill_dates
from tillbook.plans.daily_summary import run_daily_summary
from tillbook.plans.incremental import IncrementalSummary
from tillbook.plans.reconcile import find_stale_dates
from tillbook.quality import files
from tillbook.revenue.periods import monthly_report
from tillbook.sources.csv_feed import (
    read_transactions,
    stream_transactions,
    write_transactions,
)
from tillbook.sources.landing import restore_files
from tillbook.sources.published import read_summary
from tillbook.sources.sample import write_sample
from tillbook.sources.tables import read_table, stream_table, read_valid_transactions
from tillbook.streaming.intake import Deduplicator, Router
from tillbook.streaming.monitors import SlidingRevenue, VelocityAlerts
from tillbook.streaming.refunds import RefundMatcher
from tillbook.streaming.summaries import CorrectedSummary, LandingSummary
from tillbook.warehouse.closing import Books
from tillbook.warehouse.compaction import TransactionStore
from tillbook.warehouse.erasure import RecordArchive
from tillbook.warehouse.mart import SalesMart
from tillbook.workspace import validate_no_path_overlap

_RECORDS = "raw_transactions"
_CORRECTIONS = "transaction_corrections"
_STARTING_ROWS = None

# Maps each streaming job over stored tables to its class and inputs.
STREAMS = {
    "route": (Router, [_RECORDS]),
    "deduplicate": (Deduplicator, [_RECORDS]),
    "sliding-revenue": (SlidingRevenue, [_RECORDS]),
    "velocity-alerts": (VelocityAlerts, [_RECORDS]),
    "refund-matches": (RefundMatcher, [_RECORDS, _CORRECTIONS]),
    "corrected-summary": (CorrectedSummary, [_STARTING_ROWS, _CORRECTIONS]),
}


def summarize(spark: SparkSession, feed: str, summary: str) -> None:
    """Summarize CSV files per day, overwriting the summary with date-partitioned Parquet."""
    counts = run_daily_summary(spark, feed, summary)
    print(f"{counts.records_read} records read from {feed}")
    print(f"{counts.valid_records} valid records summarized in {summary}")


def generate(spark: SparkSession, feed: str, rows: int) -> None:
    """Overwrite the feed with deterministic sample data."""
    print(f"{write_sample(spark, feed, rows)} records written to {feed}")


def export(spark: SparkSession, feed: str, output: str) -> None:
    """Export valid records from a CSV feed to new CSV files with the same schema."""
    validate_no_path_overlap(spark, feed, output)
    write_transactions(clean_transactions(read_transactions(spark, feed)), output)


def reconcile(spark: SparkSession, feed: str, summary: str) -> None:
    """List the dates on which a published summary differs from its feed; fail if there are any."""
    transactions = clean_transactions(read_transactions(spark, feed))
    stale_dates = sorted(
        find_stale_dates(read_summary(spark, summary), transactions).collect()
    )
    for day, groups, published, actual in stale_dates:
        print(
            f"{day}: {groups} stale groups, {published} of {actual} transactions published"
        )
    if stale_dates:
        raise SystemExit(f"{len(stale_dates)} dates need a backfill")


def backfill(
    spark: SparkSession, feed: str, summary: str, first_date: date, last_date: date
) -> None:
    """Rebuild a date range in a published summary from a feed with all records for that range."""
    validate_no_path_overlap(spark, feed, summary)
    backfill_dates(read_transactions(spark, feed), summary, first_date, last_date)


def report(
    spark: SparkSession, summary: str, output: str, first_date: date, last_date: date
) -> None:
    """Write monthly totals for a date range as Parquet, reading only the published summary."""
    monthly_report(read_summary(spark, summary), first_date, last_date).write.parquet(
        output
    )


def refresh(spark: SparkSession, feed: str, folder: str, delivery: datetime) -> None:
    """Incrementally load one delivery into a summary, rewriting only the affected dates."""
    validate_no_path_overlap(spark, feed, folder)
    is_new = IncrementalSummary(spark, folder).load(
        read_transactions(spark, feed), delivery
    )
    print(f"delivery {delivery} {'loaded' if is_new else 'was loaded before'}")


def restore(spark: SparkSession, tables: str, output: str) -> None:
    """Restore archived lines to CSV files for reprocessing."""
    restore_files(read_table(spark, tables, "landing_lines"), output)


def quarantine(spark: SparkSession, tables: str, folder: str) -> None:
    """Quarantine ingested lines that fail validation."""
    quarantined = files.quarantine(read_table(spark, tables, "landing_lines"), folder)
    print(f"{quarantined.count()} lines held in {folder}")


def merge(
    spark: SparkSession, tables: str, folder: str, received_from: date | None
) -> None:
    """Merge deliveries and corrections into the ledger of current transactions."""
    transactions = read_valid_transactions(spark, tables)
    if received_from:
        transactions = transactions.filter(utc_date("received_at") >= received_from)
    ledger = Ledger(spark, folder)
    ledger.receive(transactions)
    ledger.merge(read_table(spark, tables, _CORRECTIONS))


def close(
    spark: SparkSession, tables: str, folder: str, last_month: date, close_day: int
) -> None:
    """Close the books for every open month up to the given month."""
    inputs = (read_table(spark, tables, name) for name in (_RECORDS, _CORRECTIONS))
    Books(spark, folder, close_day).close(*inputs, last_month)


def mart(spark: SparkSession, tables: str, folder: str) -> None:
    """Load new monthly deliveries into the star schema."""
    inputs = (
        read_table(spark, tables, name)
        for name in (_RECORDS, "product_catalog", "markets")
    )
    print(f"{len(SalesMart(spark, folder).load(*inputs))} deliveries loaded")


def compact(spark: SparkSession, folder: str, add: str | None, max_rows: int) -> None:
    """Compact a transaction store's small files into larger files sorted by customer."""
    store = TransactionStore(spark, folder)
    if add:
        store.add(read_valid_transactions(spark, add))
    for obsolete_path in store.compact(max_rows).leftovers:
        print(f"no longer needed: {obsolete_path}")


def erase(spark: SparkSession, tables: str, folder: str, keep_from: date) -> None:
    """Erase long-inactive customers from an archive; fail if old folders still hold their data."""
    archive = RecordArchive(spark, folder)
    archive.open(
        *(read_table(spark, tables, name) for name in (_RECORDS, _CORRECTIONS))
    )
    if obsolete_paths := archive.erase_expired(
        datetime.combine(keep_from, time(), UTC)
    ).leftovers:
        raise SystemExit(
            f"{len(obsolete_paths)} folders of earlier runs must be removed"
        )


def watch(
    spark: SparkSession,
    landing: str,
    folder: str,
    interval: str | None,
    files_per_batch: int,
) -> None:
    """Keep a summary up to date as CSV files arrive."""
    validate_no_path_overlap(spark, landing, folder)
    records = stream_transactions(spark, landing, files_per_batch)
    LandingSummary(spark, folder, interval).start(records).awaitTermination()


def stream(
    spark: SparkSession,
    tables: str,
    folder: str,
    job: str,
    interval: str | None,
    files_per_batch: int,
) -> None:
    """Start or resume a streaming job over tables stored as append-only folders."""

    def read_source(table: str | None) -> DataFrame:
        if table is _STARTING_ROWS:
            return read_valid_transactions(spark, tables)
        return stream_table(spark, tables, table, files_per_batch)

    job_class, inputs = STREAMS[job]
    job_class(spark, folder, interval).start(
        *map(read_source, inputs)
    ).awaitTermination()


def query(
    spark: SparkSession, name: str, tables: str, output: str, parameters: Sequence[str]
) -> None:
    """Run a named query and write its result as Parquet."""
    query_fn = discover_queries()[name]
    defaults = {
        key: parameter.default
        for key, parameter in inspect.signature(query_fn).parameters.items()
        if parameter.default is not parameter.empty
    }
    overrides = {}
    for key, _, text in (pair.partition("=") for pair in parameters):
        if key not in defaults:
            raise SystemExit(
                f"{name} has no parameter {key!r}; it has {list(defaults)}"
            )
        overrides[key] = _parse_as_type_of(defaults[key], text)
    query_fn(spark, tables, **overrides).write.parquet(output)


def _parse_as_type_of(default: object, text: str) -> object:
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (
        date.fromisoformat(text) if isinstance(default, date) else type(default)(text)
    )
