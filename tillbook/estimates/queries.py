"""Approximate queries that read from a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.estimates import customers, distributions
from tillbook.sources.tables import (
    read_finite_sales,
    read_table,
    read_valid_transactions,
)
from tillbook.workspace import create_scratch_folder


def approx_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a cheaper daily summary in which only the distinct customer count is approximate."""
    return customers.approximate_summary(read_valid_transactions(spark, tables_dir))


def mergeable_customer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate weekly, monthly and all-time distinct customers from stored daily sketches."""
    sketch_dir = create_scratch_folder(spark, "digests")
    customers.write_sketches(read_valid_transactions(spark, tables_dir), sketch_dir)
    return customers.estimate_customers_per_period(
        customers.read_sketches(spark, sketch_dir)
    )


def approx_category_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate customer overlap for each pair of product categories, for cross-sell analysis."""
    catalog = read_table(spark, tables_dir, "product_catalog")
    return customers.estimate_category_overlap(
        read_valid_transactions(spark, tables_dir), catalog
    )


def approx_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the daily median and upper percentiles of transaction amounts."""
    return distributions.estimate_daily_percentiles(
        read_finite_sales(spark, tables_dir)
    )


def heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the customers and products that appear in at least 0.5% of valid records."""
    return distributions.heavy_hitters(read_valid_transactions(spark, tables_dir))
