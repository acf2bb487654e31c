"""Queries that replay stored tables through the streaming jobs until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.csv_feed import stream_transactions
from tillbook.sources.file_streams import estimate_files_per_batch
from tillbook.sources.landing import restore_files
from tillbook.sources.tables import read_table, replay_table, read_valid_transactions
from tillbook.streaming.intake import Deduplicator, Router
from tillbook.streaming.monitors import SlidingRevenue, VelocityAlerts
from tillbook.streaming.refunds import RefundMatcher
from tillbook.streaming.summaries import CorrectedSummary, LandingSummary
from tillbook.workspace import create_scratch_folder

REPLAY_BATCHES = 3


def stream_csv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily summary incrementally as CSV files arrive in a landing directory."""
    landing_dir = f"{create_scratch_folder(spark, 'landing')}/files"
    restore_files(read_table(spark, tables_dir, "landing_lines"), landing_dir)
    records = stream_transactions(
        spark, landing_dir, estimate_files_per_batch(spark, landing_dir, REPLAY_BATCHES)
    )
    job = LandingSummary(spark, create_scratch_folder(spark, "landing-summary"))
    job.start(records).awaitTermination()
    return job.read()


def stream_validate_and_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route incoming records and return each with its destination: accepted, late or rejected."""
    job = Router(spark, create_scratch_folder(spark, "routing"))
    job.start(_replay_records(spark, tables_dir)).awaitTermination()
    return job.read().select(
        "destination",
        "transaction_id",
        "customer_id",
        "event_ts",
        "received_at",
        "event_date",
        "net_amount",
    )


def stream_drop_resent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate valid records, including those the feed re-sends days later."""
    job = Deduplicator(spark, create_scratch_folder(spark, "deduplication"))
    job.start(_replay_records(spark, tables_dir)).awaitTermination()
    return job.read()


def stream_sliding_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate on-time sales per region over one-hour windows that slide every 15 minutes."""
    job = SlidingRevenue(spark, create_scratch_folder(spark, "sliding-revenue"))
    job.start(_replay_records(spark, tables_dir)).awaitTermination()
    return job.read()


def stream_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find customers with five or more checkouts in a 10-minute tumbling window."""
    job = VelocityAlerts(spark, create_scratch_folder(spark, "velocity"))
    job.start(_replay_records(spark, tables_dir)).awaitTermination()
    return job.read()


def stream_refund_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match refund notices to their purchases and compute the time to refund."""
    job = RefundMatcher(spark, create_scratch_folder(spark, "refunds"))
    job.start(
        _replay_records(spark, tables_dir), _replay_corrections(spark, tables_dir)
    ).awaitTermination()
    return job.read()


def stream_corrected_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the daily summary incrementally from a stream of restatements and voids."""
    job = CorrectedSummary(spark, create_scratch_folder(spark, "corrected-summary"))
    transactions = read_valid_transactions(spark, tables_dir)
    job.start(transactions, _replay_corrections(spark, tables_dir)).awaitTermination()
    return job.read()


def _replay_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_table(spark, tables_dir, "raw_transactions", REPLAY_BATCHES)


def _replay_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_table(spark, tables_dir, "transaction_corrections", REPLAY_BATCHES)
