"""Individual steps of the daily job, run on stored tables to trace how a value is derived.

Each query computes one validation rule, derived column or metric in isolation.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.rules import passes_rules, violates_rule
from tillbook.operators.summary import summarize
from tillbook.schema import CORRUPT_RECORD, FIELDS
from tillbook.sources.landing import parse_landed_records
from tillbook.sources.published import publish_summary, read_summary
from tillbook.sources.tables import (
    raw_transactions,
    read_table,
    read_valid_transactions,
)
from tillbook.workspace import create_scratch_folder


def csv_corrupt_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the landed files' malformed records, with the fields that parsed and the raw line."""
    records = parse_landed_records(read_table(spark, tables_dir, "landing_lines"))
    return records.filter(violates_rule("malformed")).select(*FIELDS, CORRUPT_RECORD)


def filter_well_formed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return records whose line has twelve parseable fields."""
    return _filter_by_rule(spark, tables_dir, "malformed")


def filter_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return records that have both required IDs and a timestamp."""
    return _filter_by_rule(spark, tables_dir, "missing_required")


def filter_positive_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return records with a quantity of at least 1."""
    return _filter_by_rule(spark, tables_dir, "bad_quantity")


def filter_nonnegative_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return records with a non-negative price."""
    return _filter_by_rule(spark, tables_dir, "bad_price")


def filter_discount_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return records with a discount between 0 and 1."""
    return _filter_by_rule(spark, tables_dir, "bad_discount")


def filter_valid_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return records with a valid timestamp in the feed's format."""
    return _filter_by_rule(spark, tables_dir, "bad_timestamp").filter(
        "event_ts IS NOT NULL"
    )


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid record's timestamp string and parsed event time."""
    return read_valid_transactions(spark, tables_dir).select(
        "transaction_id", "event_ts", "event_time"
    )


def derive_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid record's timestamp string and the event date it is reported under."""
    return read_valid_transactions(spark, tables_dir).select(
        "transaction_id", "event_ts", "event_date"
    )


def gross_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid record's quantity, unit price and unrounded gross amount."""
    columns = ("transaction_id", "quantity", "unit_price", "gross_amount")
    return read_valid_transactions(spark, tables_dir).select(*columns)


def net_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid record's gross amount, discount and rounded net amount."""
    columns = ("transaction_id", "gross_amount", "discount_pct", "net_amount")
    return read_valid_transactions(spark, tables_dir).select(*columns)


def agg_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count transactions per summary group, including duplicates."""
    return _aggregate_metric(spark, tables_dir, "transaction_count")


def agg_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct customers per summary group."""
    return _aggregate_metric(spark, tables_dir, "unique_customers")


def agg_units_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum units sold per summary group."""
    return _aggregate_metric(spark, tables_dir, "units_sold")


def agg_gross_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum revenue before discounts per summary group."""
    return _aggregate_metric(spark, tables_dir, "gross_revenue")


def agg_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum revenue after discounts per summary group."""
    return _aggregate_metric(spark, tables_dir, "net_revenue")


def parquet_partitioned_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the summary of the stored transactions as partitioned Parquet and read it back."""
    output_path = create_scratch_folder(spark, "summary")
    publish_summary(summarize(read_valid_transactions(spark, tables_dir)), output_path)
    return read_summary(spark, output_path)


def _filter_by_rule(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    return (
        raw_transactions(spark, tables_dir).filter(passes_rules(rule)).select(*FIELDS)
    )


def _aggregate_metric(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    return summarize(read_valid_transactions(spark, tables_dir), [metric])
