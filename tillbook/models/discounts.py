"""Estimate the effect of discounts on purchase quantity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_discount_slopes(transactions: DataFrame, min_rows: int = 100) -> DataFrame:
    """Fit the OLS slope of ln(quantity) on discount per category, with product fixed effects.

    Using only within-product variation keeps bulk goods from confounding the estimate. The slope
    is null if no product's discount varies; otherwise it is 0 if no product's quantity varies.
    """
    product_stats = (
        transactions.filter("product_id IS NOT NULL")
        .groupBy("product_category", "product_id")
        .agg(
            F.count("*").alias("count"),
            F.expr("regr_sxy(ln(quantity), discount_pct) AS covariation"),
            F.expr("regr_sxx(ln(quantity), discount_pct) AS variation"),
            F.expr("min(discount_pct) < max(discount_pct) AS discount_varies"),
            F.expr("min(quantity) < max(quantity) AS quantity_varies"),
        )
    )
    slope = (
        F.when(~F.bool_or("discount_varies"), None)
        .when(~F.bool_or("quantity_varies"), 0.0)
        .otherwise(F.try_divide(F.sum("covariation"), F.sum("variation")))
    )
    category_slopes = product_stats.groupBy("product_category").agg(
        F.sum("count").alias("transaction_count"),
        F.count("*").alias("product_count"),
        slope.alias("slope"),
    )
    return category_slopes.filter(F.col("transaction_count") >= min_rows)
