"""Revenue reports by product.

`sales` contains cleaned transactions with finite amounts. IDs and other keys are compared exactly.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import cents, is_finite, sum_amounts
from tillbook.functions.times import event_month
from tillbook.operators.dates import join_previous_month
from tillbook.operators.joins import lookup_materialized, with_group_totals
from tillbook.operators.selection import top_n_per_key
from tillbook.workspace import checkpoint


def refund_rates(sales: DataFrame) -> DataFrame:
    """Aggregate completed and refunded sales per month and product.

    Each row includes the product's refund rate and the month's overall refund rate.
    """
    is_refunded = F.col("status") == "refunded"
    product_totals = (
        sales.filter(F.col("status").isin("completed", "refunded"))
        .groupBy(event_month(), "product_id")
        .agg(
            F.count_if(~is_refunded).alias("completed_count"),
            F.count_if(is_refunded).alias("refunded_count"),
            sum_amounts(where=~is_refunded).alias("completed_revenue"),
            sum_amounts(where=is_refunded).alias("refunded_revenue"),
            (F.count_if(is_refunded) / F.count("*")).alias("refund_rate"),
        )
    )
    month_rate = F.expr("sum(refunded_count) / sum(completed_count + refunded_count)")
    return with_group_totals(
        product_totals, ["event_month"], month_rate.alias("month_refund_rate")
    )


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` products by net revenue per month and region; ties go to the lowest ID."""
    group_keys = ("event_month", "region")
    product_totals = (
        sales.filter("product_id IS NOT NULL")
        .groupBy(event_month(), "region", "product_id")
        .agg(
            sum_amounts().alias("net_revenue"),
            F.sum("quantity").alias("units_sold"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )
    order_by = [F.desc("net_revenue"), "product_id"]
    ranked = top_n_per_key(product_totals, group_keys, order_by, n, "revenue_rank")
    return ranked.select(
        *group_keys, "revenue_rank", *product_totals.columns[len(group_keys) :]
    )


def price_volume_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into a price-volume bridge.

    `previous_revenue` minus `dropped_revenue` is the baseline for products sold in both months.
    The volume effect is `constant_price_revenue` minus that baseline. The price effect is
    `net_revenue` minus `new_revenue` and `constant_price_revenue`.
    """
    product_totals = sales.groupBy("product_category", "product_id", event_month()).agg(
        F.sum("quantity").alias("units"), F.sum(cents()).alias("cents")
    )
    components = {
        "previous_revenue": "previous_cents",
        "dropped_revenue": "if(units IS NULL, previous_cents, 0)",
        "constant_price_revenue": "nvl(units * previous_cents / previous_units, 0)",
        "new_revenue": "if(previous_units IS NULL, cents, 0)",
        "net_revenue": "cents",
    }
    return (
        join_previous_month(
            product_totals, ["product_category", "product_id"], ["units", "cents"]
        )
        .groupBy("product_category", "event_month")
        .agg(
            *(
                F.expr(f"sum({expr}) / 100").alias(name)
                for name, expr in components.items()
            )
        )
        .filter("previous_revenue IS NOT NULL AND net_revenue IS NOT NULL")
    )


def price_variance(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare net revenue to list-price revenue per catalog product, including unsold products."""
    list_prices = catalog.select("product_id", "base_price")
    product_totals = (
        lookup_materialized(sales, list_prices, ["product_id"])
        .groupBy("product_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("quantity").alias("units_sold"),
            sum_amounts().alias("net_revenue"),
            F.expr("count_if(unit_price < base_price) AS below_list"),
        )
    )
    has_list_price = is_finite("base_price")
    return (
        catalog.select("product_id", "product_category", "base_price")
        .join(product_totals, "product_id", "left")
        .fillna(0, product_totals.columns[1:])
        .withColumn(
            "list_revenue", F.when(has_list_price, F.expr("units_sold * base_price"))
        )
        .withColumn("below_list_count", F.when(has_list_price, F.col("below_list")))
        .withColumn("realization", F.try_divide("net_revenue", "list_revenue"))
        .drop("below_list")
    )


def price_history(sales: DataFrame, min_rows: int = 3) -> DataFrame:
    """Derive an SCD Type 2 price history per product and country from sales.

    A week's majority price must account for more than half of its rows, and at least `min_rows`.
    Weeks without one are forward-filled from the previous period. Each window partition holds at
    most one row per week.
    """
    keys = ["product_id", "country"]
    week = F.trunc("event_date", "week").alias("week")
    price_counts = checkpoint(
        sales.dropna(subset=keys).groupBy(*keys, week, "unit_price").count()
    )
    has_majority = f"max(count) >= {min_rows} AND 2 * max(count) > sum(count)"
    majority_price = F.expr(
        f"if({has_majority}, max_by(unit_price, count), NULL) AS going"
    )
    weekly = price_counts.groupBy(*keys, "week").agg(
        F.sum("count").alias("rows"), majority_price
    )

    week_window = Window.partitionBy(*keys).orderBy("week")
    price_change_week = F.when(
        ~F.col("unit_price").eqNullSafe(F.col("before")), F.col("week")
    )
    period_window = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        weekly.withColumn(
            "unit_price", F.last("going", ignorenulls=True).over(week_window)
        )
        .withColumn("before", F.lag("unit_price").over(week_window))
        .withColumn("valid_from", F.max(price_change_week).over(week_window))
        .filter("valid_from IS NOT NULL")
        .join(price_counts, [*keys, "week", "unit_price"], "left")
        .groupBy(*keys, "valid_from", "unit_price")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr("sum(rows - nvl(count, 0)) AS off_price_count"),
        )
        .select(
            *keys,
            "valid_from",
            F.lead("valid_from").over(period_window).alias("valid_to"),
            "unit_price",
            F.lag("unit_price").over(period_window).alias("previous_price"),
            F.col("rows").alias("transaction_count"),
            "off_price_count",
        )
    )
