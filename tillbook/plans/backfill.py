"""Backfill of a date range in the published summary."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import clean_transactions
from tillbook.operators.summary import summarize
from tillbook.sources.published import (
    truncate_date_partitions,
    list_published_dates,
    replace_dates,
)


def backfill_dates(
    records: DataFrame, path: str, first_date: date, last_date: date
) -> None:
    """Recompute and overwrite only the partitions from `first_date` to `last_date`, inclusive.

    Partitions in the range that no longer have a valid transaction in `records` are truncated.
    """
    if first_date > last_date:
        raise ValueError(f"the range from {first_date} to {last_date} holds no date")
    # Valid timestamps sort lexicographically, and filtering the raw string allows predicate pushdown.
    in_range = F.col("event_ts").between(
        f"{first_date}T00:00:00", f"{last_date}T23:59:59"
    )
    summary = summarize(clean_transactions(records.filter(in_range)), store=True)

    spark = records.sparkSession
    rebuilt_dates = {
        row.event_date for row in summary.select("event_date").distinct().collect()
    }
    obsolete_dates = (
        list_published_dates(spark, path, first_date, last_date) - rebuilt_dates
    )
    replace_dates(summary, path)
    truncate_date_partitions(spark, path, obsolete_dates)
