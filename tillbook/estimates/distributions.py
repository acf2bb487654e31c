"""Approximate distribution statistics for the feed: amount percentiles and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A percentile's rank error is at most the row count divided by this value.
RANK_ACCURACY = 2000


def estimate_daily_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of net amounts. Each estimate is an observed value."""
    estimates = F.percentile_approx(
        "net_amount", list(PERCENTILES.values()), RANK_ACCURACY
    )
    return sales.groupBy("event_date").agg(
        F.count("*").alias("transaction_count"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def heavy_hitters(
    transactions: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_id"),
    inverse_support: int = 200,
) -> DataFrame:
    """Find and count each column's values that occur in at least 1 / `inverse_support` of rows.

    The first pass uses a fixed number of counters per column and has no false negatives at this
    frequency. The second counts only those candidates, so the long tail is never shuffled.
    """
    num_counters = inverse_support + inverse_support // 4 + 1
    frequent_items = transactions.freqItems(list(columns), 1 / num_counters).first()
    candidate_exprs = (
        F.when(
            F.col(name).isin([value for value in values if value is not None]),
            F.col(name),
        )
        for name, values in zip(columns, frequent_items)
    )
    # Non-candidate values are grouped under null so they still count towards the total.
    return (
        transactions.select(*candidate_exprs)
        .toDF(*columns)
        .unpivot([], list(columns), "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("approx_count"))
        .withColumn(
            "total_rows", F.sum("approx_count").over(Window.partitionBy("column_name"))
        )
        .filter(
            f"column_value IS NOT NULL AND approx_count * {inverse_support} >= total_rows"
        )
    )
