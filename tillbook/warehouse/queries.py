"""Queries that build and maintain warehouse stores from source tables and return their contents."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.tables import (
    raw_transactions,
    read_table,
    read_valid_transactions,
)
from tillbook.warehouse.closing import CLOSE_DAY, Books
from tillbook.warehouse.compaction import MAX_ROWS, TransactionStore
from tillbook.warehouse.erasure import RecordArchive
from tillbook.warehouse.mart import SalesMart
from tillbook.workspace import create_scratch_folder


def month_end_close(
    spark: SparkSession,
    tables_dir: str,
    last_month: date = date(2024, 4, 1),
    close_day: int = CLOSE_DAY,
) -> DataFrame:
    """Return each monthly close's postings, with late records and corrections as adjustments."""
    books = Books(spark, create_scratch_folder(spark, "books"), close_day)
    corrections_df = read_table(spark, tables_dir, "transaction_corrections")
    books.close(raw_transactions(spark, tables_dir), corrections_df, last_month)
    return books.read()


def load_sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the sales mart and return its facts joined with customers, products and markets."""
    mart = SalesMart(spark, create_scratch_folder(spark, "mart"))
    table_names = ("raw_transactions", "product_catalog", "markets")
    mart.load(*(read_table(spark, tables_dir, name) for name in table_names))
    return mart.read()


def compact_transaction_store(
    spark: SparkSession, tables_dir: str, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Compact daily files into fewer files sorted by customer and return the valid records."""
    store = TransactionStore(spark, create_scratch_folder(spark, "store"))
    store.add(read_valid_transactions(spark, tables_dir))
    store.compact(max_rows)
    return store.read()


def erase_expired_customers(
    spark: SparkSession,
    tables_dir: str,
    retention_cutoff: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Return all records and corrections after erasing customers inactive since the cutoff."""
    archive = RecordArchive(spark, create_scratch_folder(spark, "archive"))
    corrections_df = read_table(spark, tables_dir, "transaction_corrections")
    archive.open(raw_transactions(spark, tables_dir), corrections_df)
    archive.erase_expired(retention_cutoff)
    return archive.read()
