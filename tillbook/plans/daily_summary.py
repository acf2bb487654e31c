"""The daily job, which reads CSV files and writes a date-partitioned summary."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.rules import is_valid
from tillbook.operators.cleaning import enrich
from tillbook.operators.summary import summarize
from tillbook.schema import FIELDS
from tillbook.sources.csv_feed import read_transactions
from tillbook.sources.published import publish_summary
from tillbook.workspace import validate_no_path_overlap

logger = logging.getLogger(__name__)


class RecordCounts(NamedTuple):
    """A run's control totals. Malformed records count as read; headers and blank lines don't."""

    records_read: int
    valid_records: int


def run_daily_summary(
    spark: SparkSession, input_path: str, output_path: str
) -> RecordCounts:
    """Summarize the CSV files at `input_path` and overwrite everything at `output_path`."""
    validate_no_path_overlap(spark, input_path, output_path)
    summary, counts = summarize_and_count(read_transactions(spark, input_path))
    publish_summary(summary, output_path)
    return counts


def summarize_and_count(records: DataFrame) -> tuple[DataFrame, RecordCounts]:
    """Compute the summary of valid records and the control totals in one pass over the input.

    Invalid records are nulled out instead of dropped, so they form a single group with a null
    date. Both totals can then be derived from the summary without caching the transactions.
    """
    masked_records = records.withColumn("valid", is_valid()).selectExpr(
        *(f"if(valid, {name}, NULL) AS {name}" for name in FIELDS)
    )
    summary = summarize(enrich(masked_records), store=True)
    has_date = F.col("event_date").isNotNull()
    transaction_count = F.col("transaction_count")
    read_count, valid_count = summary.agg(
        F.sum(transaction_count), F.sum(F.when(has_date, transaction_count))
    ).first()
    counts = RecordCounts(read_count or 0, valid_count or 0)
    logger.info("%d records read, %d of them valid", *counts)
    return summary.filter(has_date), counts


def count_records(records: DataFrame) -> DataFrame:
    """Return only the control totals, as a single row."""
    return records.agg(
        F.count("*").alias("records_read"),
        F.count_if(is_valid()).alias("valid_records"),
    )
