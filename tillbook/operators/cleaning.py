"""Validation and enrichment. All transformations are shuffle-free and support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import is_finite, round_to_cents
from tillbook.functions.rules import is_valid
from tillbook.functions.times import parse_utc_timestamp
from tillbook.schema import CLEAN_COLUMNS, CORRUPT_RECORD


def clean_transactions(records: DataFrame) -> DataFrame:
    """Filter to valid records and add the derived timestamp, date and amount columns.

    Records are not deduplicated and strings are not trimmed. Columns outside the feed schema are
    passed through after the standard columns.
    """
    if CORRUPT_RECORD not in records.columns:
        records = records.withColumn(CORRUPT_RECORD, F.lit(None).cast("string"))
    extra_cols = [
        name for name in records.columns if name not in (*CLEAN_COLUMNS, CORRUPT_RECORD)
    ]
    return enrich(records.filter(is_valid())).select(*CLEAN_COLUMNS, *extra_cols)


def enrich(records: DataFrame) -> DataFrame:
    """Add `event_time` (parsed as UTC), `event_date` and both amounts. Safe on invalid records."""
    time_cols = {
        "event_time": parse_utc_timestamp("event_ts"),
        "event_date": F.expr("try_cast(event_ts AS date)"),
    }
    return records.withColumns(time_cols | amount_columns())


def amount_columns() -> dict[str, Column]:
    """Return expressions for the gross (unrounded) and net (discounted, cent-rounded) amounts."""
    gross = F.expr("quantity * unit_price")
    return {
        "gross_amount": gross,
        "net_amount": round_to_cents(gross * F.expr("1 - discount_pct")),
    }


def filter_finite_amounts(transactions: DataFrame) -> DataFrame:
    """Drop rows with NaN or infinite amounts, which would propagate into report totals."""
    return transactions.filter(is_finite("gross_amount"))
