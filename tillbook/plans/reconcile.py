"""Reconciliation of the published summary against the transactions, to find dates to backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.summary import summarize
from tillbook.schema import SUMMARY_KEYS, SUMMARY_METRICS


def find_stale_dates(published: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the dates on which `published` differs from the summary of cleaned transactions.

    A group is stale if any of its metrics differs, or if it is missing, extra or duplicated.
    """
    summaries = {"published": published, "actual": summarize(transactions)}
    published_metrics, actual_metrics = (
        df.selectExpr(
            *SUMMARY_KEYS, *(f"{name} AS {prefix}_{name}" for name in SUMMARY_METRICS)
        )
        for prefix, df in summaries.items()
    )
    combined = published_metrics.unionByName(actual_metrics, allowMissingColumns=True)
    group_metrics = combined.groupBy(*SUMMARY_KEYS).agg(
        *(
            F.sum(name).alias(name)
            for name in combined.columns
            if name not in SUMMARY_KEYS
        )
    )
    metrics_match = " AND ".join(
        f"published_{name} <=> actual_{name}" for name in SUMMARY_METRICS
    )
    daily_counts = group_metrics.groupBy("event_date").agg(
        F.expr(f"count_if(NOT ({metrics_match})) AS stale_groups"),
        *(
            F.expr(f"nvl(sum({prefix}_transaction_count), 0) AS {prefix}_count")
            for prefix in summaries
        ),
    )
    return daily_counts.filter("stale_groups > 0")
