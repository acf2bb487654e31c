"""Correction queries over a directory of stored tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.corrections import entries, history
from tillbook.corrections.ledger import Ledger
from tillbook.operators.summary import summarize
from tillbook.sources.tables import read_table, read_valid_transactions
from tillbook.workspace import create_scratch_folder


def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the most recently received valid record for each transaction id."""
    return entries.latest_transactions(read_valid_transactions(spark, tables_dir))


def merge_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all restatements and voids into a ledger and return the current transactions."""
    ledger = Ledger(spark, create_scratch_folder(spark, "ledger"))
    ledger.open(read_valid_transactions(spark, tables_dir))
    ledger.merge(read_table(spark, tables_dir, "transaction_corrections"))
    return ledger.transactions()


def transaction_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every transaction version with its validity interval, for auditing."""
    corrections = read_table(spark, tables_dir, "transaction_corrections")
    return history.build_version_history(
        read_valid_transactions(spark, tables_dir), corrections
    )


def summary_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return before and after values for the daily metrics changed by corrections."""
    corrections = read_table(spark, tables_dir, "transaction_corrections")
    return history.compute_summary_changes(
        read_valid_transactions(spark, tables_dir), corrections
    )


def summary_as_of(
    spark: SparkSession,
    tables_dir: str,
    moment: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Compute the corrected daily summary as of `moment`, to reproduce a historical report."""
    corrections = read_table(spark, tables_dir, "transaction_corrections")
    transactions = read_valid_transactions(spark, tables_dir)
    return summarize(history.transactions_as_of(transactions, corrections, moment))


def correction_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each correction is in effect and, if not, why, for back-office review."""
    corrections = read_table(spark, tables_dir, "transaction_corrections")
    return history.classify_corrections(
        read_valid_transactions(spark, tables_dir), corrections
    )
