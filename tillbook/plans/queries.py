"""Queries that run the batch jobs on a folder of stored tables, writing to a scratch folder."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import summary
from tillbook.plans.backfill import backfill_dates
from tillbook.plans.daily_summary import (
    count_records,
    run_daily_summary,
    summarize_and_count,
)
from tillbook.plans.incremental import IncrementalSummary
from tillbook.plans.reconcile import find_stale_dates
from tillbook.schema import CLEAN_COLUMNS, FIELD_TYPES, FIELDS, SUMMARY_KEYS, to_ddl
from tillbook.sources import sample
from tillbook.sources.batches import empty_frame
from tillbook.sources.csv_feed import read_transactions, write_transactions
from tillbook.sources.landing import restore_files, with_landing_time
from tillbook.sources.published import publish_summary, read_summary
from tillbook.sources.tables import (
    raw_transactions,
    read_table,
    read_valid_transactions,
)
from tillbook.workspace import create_scratch_folder

PUBLISHED_AT = datetime(2024, 4, 1, tzinfo=UTC)


def read_transactions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all records of the landed files with the CSV reader, including malformed ones."""
    return read_transactions(
        spark,
        _restore_to_scratch_folder(read_table(spark, tables_dir, "landing_lines")),
    )


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the valid records with their event time, event date, gross amount and net amount."""
    return read_valid_transactions(spark, tables_dir).select(*CLEAN_COLUMNS)


def summarize_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate sales by day, region, country, product category and status."""
    return summary.summarize_transactions(read_valid_transactions(spark, tables_dir))


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the total and valid records in the landed files."""
    return count_records(read_transactions_csv(spark, tables_dir))


def daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job on the landed files and return the published summary."""
    output_path = create_scratch_folder(spark, "summary")
    run_daily_summary(
        spark,
        _restore_to_scratch_folder(read_table(spark, tables_dir, "landing_lines")),
        output_path,
    )
    return read_summary(spark, output_path)


def daily_summary_rerun(
    spark: SparkSession,
    tables_dir: str,
    split_at: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Run the job on the earlier files, then the later ones, and read their shared output path."""
    lines = with_landing_time(read_table(spark, tables_dir, "landing_lines"))
    is_before_split = F.col("landed_at") < split_at
    output_path = create_scratch_folder(spark, "summary")
    for batch_lines in (lines.filter(is_before_split), lines.filter(~is_before_split)):
        run_daily_summary(spark, _restore_to_scratch_folder(batch_lines), output_path)
    return read_summary(spark, output_path)


def export_clean_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the valid records to CSV and read them back."""
    output_path = create_scratch_folder(spark, "export")
    write_transactions(read_valid_transactions(spark, tables_dir), output_path)
    return read_transactions(spark, output_path).select(*FIELDS)


def generate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate as many typed sample records as the real feed has, for load tests without files."""
    row_count = raw_transactions(spark, tables_dir).count()
    return (
        sample.generate_transactions(spark, row_count)
        if row_count
        else empty_frame(spark, FIELD_TYPES)
    )


def generate_sample_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a sample CSV feed with the real feed's row count and read it back as strings."""
    string_schema = to_ddl(dict.fromkeys(FIELDS, "string"))
    return spark.read.csv(
        _write_feed_sized_sample(spark, tables_dir), schema=string_schema, header=True
    )


def sample_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a sample with the real feed's row count, then read it back and summarize it."""
    records = read_transactions(spark, _write_feed_sized_sample(spark, tables_dir))
    sample_summary, _ = summarize_and_count(records)
    return sample_summary.orderBy(*SUMMARY_KEYS)


def incremental_summary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed in monthly deliveries and return the published summary."""
    incremental_summary = IncrementalSummary(
        spark, create_scratch_folder(spark, "incremental")
    )
    incremental_summary.load_by_month(raw_transactions(spark, tables_dir))
    return incremental_summary.read()


def backfill_summary_dates(
    spark: SparkSession,
    tables_dir: str,
    published_at: datetime = PUBLISHED_AT,
    first_date: date = date(2024, 3, 25),
    last_date: date = date(2024, 4, 30),
) -> DataFrame:
    """Return the summary as of `published_at`, with a date range backfilled from the full feed."""
    output_path = _publish_summary_as_of(spark, tables_dir, published_at)
    backfill_dates(
        raw_transactions(spark, tables_dir), output_path, first_date, last_date
    )
    return read_summary(spark, output_path)


def stale_summary_dates(
    spark: SparkSession, tables_dir: str, published_at: datetime = PUBLISHED_AT
) -> DataFrame:
    """Return the dates on which the summary as of `published_at` no longer matches the feed."""
    published = read_summary(
        spark, _publish_summary_as_of(spark, tables_dir, published_at)
    )
    return find_stale_dates(published, read_valid_transactions(spark, tables_dir))


def _publish_summary_as_of(
    spark: SparkSession, tables_dir: str, as_of: datetime
) -> str:
    folder = create_scratch_folder(spark, "summary")
    snapshot = read_valid_transactions(spark, tables_dir).filter(
        F.col("received_at") < as_of
    )
    publish_summary(summary.summarize(snapshot), folder)
    return folder


def _restore_to_scratch_folder(lines: DataFrame) -> str:
    folder = create_scratch_folder(lines.sparkSession, "landing") + "/files"
    restore_files(lines, folder)
    return folder


def _write_feed_sized_sample(spark: SparkSession, tables_dir: str) -> str:
    folder = create_scratch_folder(spark, "sample")
    if row_count := raw_transactions(spark, tables_dir).count():
        sample.write_sample(spark, folder, row_count)
    return folder
