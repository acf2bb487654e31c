"""Queries that run the data quality checks on a folder of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.summary import summarize
from tillbook.quality import files, labels, records
from tillbook.sources.tables import (
    raw_transactions,
    read_table,
    read_valid_transactions,
)
from tillbook.workspace import create_scratch_folder


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine each line the daily job rejects, with the reason, so its sender can fix it."""
    lines = read_table(spark, tables_dir, "landing_lines")
    return files.quarantine(lines, create_scratch_folder(spark, "quarantine"))


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each landed file has the expected header and enough valid records to load."""
    return files.audit_files(read_table(spark, tables_dir, "landing_lines"))


def recover_misformatted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover valid records dropped because their file has no header or is semicolon-delimited."""
    return files.recover_records(read_table(spark, tables_dir, "landing_lines"))


def resent_file_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files fully or partly resent under another name, which would be double-counted."""
    return files.find_resent_files(read_table(spark, tables_dir, "landing_lines"))


def validation_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the records that violate each validation rule per delivery date."""
    return records.count_rule_violations(raw_transactions(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each field's nulls, distinct values, range and padding before validation."""
    return records.profile_fields(raw_transactions(spark, tables_dir))


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report duplicate transaction IDs, covering both exact duplicates and conflicting records."""
    return records.find_duplicate_ids(read_valid_transactions(spark, tables_dir))


def transaction_id_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find gaps in the feed's transaction ID sequence."""
    return records.find_id_gaps(raw_transactions(spark, tables_dir))


def recover_near_miss_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover and clean records that were rejected only for their timestamp format."""
    return records.recover_timestamps(raw_transactions(spark, tables_dir))


def reference_data_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report labels of valid records that don't match the markets table or the product catalog."""
    return labels.find_label_mismatches(
        *_read_transactions_and_reference_tables(spark, tables_dir)
    )


def conformed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily summary on conformed labels, so spelling variants don't split groups."""
    return summarize(
        labels.conform_labels(
            *_read_transactions_and_reference_tables(spark, tables_dir)
        )
    )


def customer_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find case and padding variants of known customer IDs, which inflate customer counts."""
    return labels.find_customer_id_variants(read_valid_transactions(spark, tables_dir))


def monthly_label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the month-over-month drift in each label's distribution."""
    return labels.compute_label_drift(read_valid_transactions(spark, tables_dir))


def _read_transactions_and_reference_tables(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, ...]:
    return (
        read_valid_transactions(spark, tables_dir),
        read_table(spark, tables_dir, "markets"),
        read_table(spark, tables_dir, "product_catalog"),
    )
