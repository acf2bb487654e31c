"""Customer report queries that read from a directory of stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.customers import activity, value
from tillbook.sources.tables import read_finite_sales, read_valid_transactions


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each customer's lifetime purchase activity, spend and top category."""
    return value.build_lifetime_summary(read_finite_sales(spark, tables_dir))


def customer_rfm_scores(
    spark: SparkSession, tables_dir: str, as_of: date = date(2024, 5, 1)
) -> DataFrame:
    """Each customer's scores from 1 to 5 for recency, frequency and spending."""
    return value.compute_rfm_scores(read_finite_sales(spark, tables_dir), as_of)


def customer_revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all customers by revenue to show revenue concentration (Pareto analysis)."""
    return value.compute_revenue_concentration(read_finite_sales(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly retention and net revenue for cohorts defined by first purchase month."""
    return activity.cohort_retention(read_finite_sales(spark, tables_dir))


def customer_revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split monthly revenue change into new, reactivation, expansion, contraction and churn."""
    return activity.compute_revenue_movements(read_finite_sales(spark, tables_dir))


def rolling_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact distinct customer counts per region over rolling 1, 7 and 30-day windows."""
    return activity.count_rolling_customers(read_valid_transactions(spark, tables_dir))


def purchase_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each customer's purchases with a 30-minute inactivity timeout."""
    return activity.purchase_sessions(read_finite_sales(spark, tables_dir))
