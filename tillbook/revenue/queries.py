"""Entry points that run the revenue reports against a directory of stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.summary import summarize
from tillbook.revenue import periods, products
from tillbook.sources.published import publish_summary, read_summary
from tillbook.sources.tables import (
    read_finite_sales,
    read_table,
    read_valid_transactions,
)
from tillbook.workspace import create_scratch_folder


def monthly_report_from_summary(
    spark: SparkSession,
    tables_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Publish the daily summary to a scratch path and compute monthly totals for a date range."""
    summary_path = create_scratch_folder(spark, "summary")
    publish_summary(summarize(read_valid_transactions(spark, tables_dir)), summary_path)
    return periods.monthly_report(
        read_summary(spark, summary_path), start_date, end_date
    )


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up sales by month, region, country and category, with distinct customers per level."""
    return periods.rollup(read_finite_sales(spark, tables_dir))


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily revenue per country with 7-day average, month-to-date and prior-week values."""
    return periods.daily_trend(read_finite_sales(spark, tables_dir))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return monthly revenue per country, pivoted by payment method."""
    return periods.payment_mix(read_finite_sales(spark, tables_dir))


def discount_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sales and discount amounts by month, category and discount band."""
    return periods.discount_bands(read_finite_sales(spark, tables_dir))


def amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return exact percentiles of net transaction amount per region and category."""
    return periods.amount_percentiles(read_finite_sales(spark, tables_dir))


def product_refund_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each product's monthly refund rate along with the month's overall rate."""
    return products.refund_rates(read_finite_sales(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten products by net revenue per month and region."""
    return products.top_products(read_finite_sales(spark, tables_dir))


def price_volume_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each category's monthly revenue change into assortment, volume and price effects."""
    return products.price_volume_bridge(read_finite_sales(spark, tables_dir))


def catalog_price_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare net revenue to list-price revenue for each catalog product."""
    catalog = read_table(spark, tables_dir, "product_catalog")
    return products.price_variance(read_finite_sales(spark, tables_dir), catalog)


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the price history per product and country, derived from sales."""
    return products.price_history(read_finite_sales(spark, tables_dir))
