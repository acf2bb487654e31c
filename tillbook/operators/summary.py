"""The five metrics of the daily summary: transactions, customers, units, gross and net revenue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import cents, round_to_cents, split_for_summing
from tillbook.schema import SUMMARY_KEY_TYPES, SUMMARY_KEYS, SUMMARY_METRICS
from tillbook.workspace import run_with_small_tasks

# Additive measures, which can be summed in any order and in any number of stages.
MEASURE_TYPES = {
    "transactions": "bigint",
    "units": "bigint",
    "gross_coarse": "double",
    "gross_fine": "double",
    "net_cents": "double",
}
PARTIAL_AGGREGATE_TYPES = SUMMARY_KEY_TYPES | {"customer_id": "string"} | MEASURE_TYPES


def summarize_transactions(transactions: DataFrame) -> DataFrame:
    """Return the daily summary of cleaned transactions, sorted by its five keys with nulls first.

    Status is only a grouping key, so refunds appear as positive revenue in separate groups.
    """
    return summarize(transactions).orderBy(*SUMMARY_KEYS)


def summarize(
    transactions: DataFrame,
    metrics: Sequence[str] = SUMMARY_METRICS,
    store: bool = False,
) -> DataFrame:
    """Return the unsorted daily summary with the given `metrics`."""
    return summarize_partial_aggregates(select_measures(transactions), metrics, store)


def summarize_partial_aggregates(
    partial_aggs: DataFrame,
    metrics: Sequence[str] = SUMMARY_METRICS,
    store: bool = False,
) -> DataFrame:
    """Merge partial aggregates into the daily summary. A customer may appear in multiple rows.

    Spark shuffles by keys and customer first, which spreads a skewed group across many tasks.
    The summary is materialized eagerly if its input is large or if `store` is set.
    """
    summary = partial_aggs.groupBy(*SUMMARY_KEYS).agg(*metric_exprs())
    return run_with_small_tasks(summary.select(*SUMMARY_KEYS, *metrics), store)


def compute_partial_aggregates(
    transactions: DataFrame, keys: Sequence[str] = SUMMARY_KEYS
) -> DataFrame:
    """Sum measures by `keys` and customer, the coarsest grain that merges into exact metrics."""
    return (
        select_measures(transactions, keys)
        .groupBy(*keys, "customer_id")
        .agg(*measure_sum_exprs())
    )


def measure_sum_exprs() -> list[Column]:
    """Return the sum expressions that merge partial aggregates."""
    return [F.sum(name).alias(name) for name in MEASURE_TYPES]


def select_measures(
    transactions: DataFrame, keys: Sequence[str] = SUMMARY_KEYS
) -> DataFrame:
    """Project each transaction to its keys, customer ID and additive measures."""
    coarse, fine = split_for_summing(F.col("gross_amount"))
    return transactions.select(
        *keys,
        "customer_id",
        F.lit(1).alias("transactions"),
        F.col("quantity").alias("units"),
        coarse.alias("gross_coarse"),
        fine.alias("gross_fine"),
        cents().alias("net_cents"),
    )


def metric_exprs(customers: Column | None = None) -> list[Column]:
    """Return the final metric aggregations. `customers` overrides the exact distinct count."""
    customers = F.count_distinct("customer_id") if customers is None else customers
    return [
        F.sum("transactions").alias("transaction_count"),
        customers.alias("unique_customers"),
        F.sum("units").alias("units_sold"),
        round_to_cents(F.sum("gross_coarse") + F.sum("gross_fine")).alias(
            "gross_revenue"
        ),
        (F.sum("net_cents") / 100).alias("net_revenue"),
    ]
