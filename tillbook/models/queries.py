"""Entry points that train and apply the models on a directory of stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.corrections.entries import latest_transactions
from tillbook.models.arrivals import estimate_incomplete_days
from tillbook.models.discounts import fit_discount_slopes
from tillbook.models.forecast import forecast_revenue
from tillbook.models.recommendations import recommend_products
from tillbook.models.refunds import predict_refund_risk
from tillbook.models.retention import predict_repeat_purchases
from tillbook.models.segments import segment_customers
from tillbook.models.unusual import rank_for_review, score_transactions
from tillbook.operators.cleaning import filter_finite_amounts
from tillbook.sources.tables import (
    read_finite_sales,
    read_table,
    read_valid_transactions,
)

CUTOFF = date(2024, 4, 1)


def refund_risk_model(
    spark: SparkSession, tables_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the refund probability of each settled transaction on or after the cutoff."""
    sales = filter_finite_amounts(
        latest_transactions(read_valid_transactions(spark, tables_dir))
    )
    return predict_refund_risk(sales, cutoff).predictions


def repeat_purchase_model(
    spark: SparkSession, tables_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of buying within 30 days, to identify churn risk."""
    return predict_repeat_purchases(
        read_valid_transactions(spark, tables_dir), cutoff
    ).predictions


def revenue_forecast(
    spark: SparkSession, tables_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast four weeks of daily revenue per region, alongside actuals."""
    markets = read_table(spark, tables_dir, "markets")
    return forecast_revenue(read_finite_sales(spark, tables_dir), markets, cutoff)


def open_day_estimates(
    spark: SparkSession, tables_dir: str, as_of: date = CUTOFF
) -> DataFrame:
    """Estimate final daily totals for the last six weeks, accounting for late-arriving records."""
    return estimate_incomplete_days(read_finite_sales(spark, tables_dir), as_of)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group customers into five segments by frequency, spend per transaction and discount usage."""
    return segment_customers(read_finite_sales(spark, tables_dir))


def product_recommendations(
    spark: SparkSession, tables_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    return recommend_products(
        read_valid_transactions(spark, tables_dir), cutoff
    ).predictions


def discount_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the effect of discounts on purchase quantity for each category."""
    return fit_discount_slopes(read_valid_transactions(spark, tables_dir))


def unusual_transaction_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each transaction's anomaly score and reason, ranking the top anomalies for review."""
    transactions = latest_transactions(read_valid_transactions(spark, tables_dir))
    return rank_for_review(score_transactions(transactions))
