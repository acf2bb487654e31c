"""Audit queries that run against a directory of stored tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.audits import days, transactions
from tillbook.corrections.entries import latest_transactions
from tillbook.sources.tables import (
    read_finite_sales,
    raw_transactions,
    read_valid_transactions,
)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize late-arriving sales by event date, to help decide when a day can be closed."""
    return days.summarize_late_arrivals(read_finite_sales(spark, tables_dir))


def delivery_outages(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = datetime(2024, 5, 1, tzinfo=UTC),
    min_hours: int = 6,
) -> DataFrame:
    """Find periods of near-zero feed volume and the backlog that followed each."""
    return days.detect_outages(raw_transactions(spark, tables_dir), as_of, min_hours)


def daily_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find days when a country's volume doubled or halved versus its four-week weekday mean."""
    return days.detect_volume_anomalies(read_valid_transactions(spark, tables_dir))


def double_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find purchases duplicated under a new transaction ID within one minute."""
    return transactions.double_charges(read_finite_sales(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find valid sales whose price is an outlier for the product."""
    return transactions.price_outliers(read_finite_sales(spark, tables_dir))


def implausible_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find valid sales whose event time is implausible given their arrival time."""
    return transactions.find_implausible_timestamps(
        read_valid_transactions(spark, tables_dir)
    )


def audit_sample(
    spark: SparkSession, tables_dir: str, seed: str = "audit-1"
) -> DataFrame:
    """Draw a reproducible stratified sample of 25 transactions per month and region."""
    population = latest_transactions(read_valid_transactions(spark, tables_dir))
    return transactions.draw_stratified_sample(population, seed)
