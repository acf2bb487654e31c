"""Validation, daily summaries and analytics for sales transaction feeds, on Apache Spark."""

from tillbook.operators.cleaning import clean_transactions
from tillbook.operators.summary import summarize_transactions
from tillbook.plans.daily_summary import RecordCounts, run_daily_summary
from tillbook.sources.csv_feed import read_transactions, write_transactions
from tillbook.sources.published import publish_summary, read_summary
from tillbook.sources.sample import generate_transactions, write_sample

__all__ = [
    "RecordCounts",
    "clean_transactions",
    "generate_transactions",
    "publish_summary",
    "read_summary",
    "read_transactions",
    "run_daily_summary",
    "summarize_transactions",
    "write_sample",
    "write_transactions",
]
