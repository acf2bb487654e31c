"""Revenue reports by time period and market.

`sales` contains cleaned transactions with finite amounts. Grouping keys are compared exactly, null
keys form their own group, and all statuses are included.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import cents, is_finite, round_to_cents, sum_amounts
from tillbook.functions.times import event_month
from tillbook.operators.ordered import order_statistics
from tillbook.operators.summary import (
    select_measures,
    metric_exprs,
    measure_sum_exprs,
    compute_partial_aggregates,
)

# Payment methods that are pivoted into their own revenue column.
PAYMENT_METHODS = (
    "credit",
    "debit",
    "mobile",
    "bank_transfer",
    "on_account",
    "voucher",
)

ROLLUP_KEYS = ("event_month", "region", "country", "product_category")
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def monthly_report(summary: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Aggregate a date range of the daily summary into monthly totals per region and status.

    Groups with NaN or infinite revenue are counted separately and excluded from both revenue
    totals. Distinct customers are not reported, because daily distinct counts are not additive.
    """
    has_finite_revenue = is_finite("gross_revenue") & is_finite("net_revenue")
    return (
        summary.filter(F.col("event_date").between(start_date, end_date))
        .groupBy(event_month(), "region", "status")
        .agg(
            F.count_distinct("event_date").alias("active_days"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("units_sold").alias("units_sold"),
            sum_amounts("gross_revenue", has_finite_revenue).alias("gross_revenue"),
            sum_amounts("net_revenue", has_finite_revenue).alias("net_revenue"),
            F.count_if(~has_finite_revenue).alias("non_finite_groups"),
        )
    )


def rollup(sales: DataFrame) -> DataFrame:
    """Roll up the five metrics by month, region, country and category, including all subtotals.

    `rollup_level` is the number of active grouping keys (0 for the grand total), which
    distinguishes a subtotal from a null key.

    A distinct count inside the rollup would shuffle each customer once per level. Instead, each of
    a customer's partial aggregates is tagged with the lowest level at which it is that customer's
    first row in its group, which makes customer counts additive. No customer has more partial
    aggregates than the report has rows, so window partitions are bounded.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(*ROLLUP_KEYS)
    key_changes = [
        ~F.col(key).eqNullSafe(F.lag(key).over(customer_window)) for key in ROLLUP_KEYS
    ]
    is_new = [F.row_number().over(customer_window) == 1, *key_changes]
    new_from = F.coalesce(
        *(F.when(condition, level) for level, condition in enumerate(is_new))
    )
    preaggregated = (
        compute_partial_aggregates(sales.select("*", event_month()), ROLLUP_KEYS)
        .withColumn("new_from", new_from)
        .groupBy(*ROLLUP_KEYS, "new_from")
        .agg(*measure_sum_exprs(), F.count("*").alias("customers"))
    )

    level = len(ROLLUP_KEYS) - F.bit_count(F.grouping_id())
    level_counts = (
        F.expr(f"sum(if(new_from <= {n}, customers, 0))") for n in range(len(is_new))
    )
    totals = preaggregated.rollup(*ROLLUP_KEYS).agg(
        *metric_exprs(customers=F.get(F.array(*level_counts), level)),
        level.alias("rollup_level"),
    )
    return totals.select("rollup_level", *totals.columns[:-1])


def daily_trend(sales: DataFrame) -> DataFrame:
    """Compute daily net revenue per country, with trend metrics.

    Adds the 7-day moving average, month-to-date total and week-over-week ratio. Calendar days
    without sales count as 0. The windows run over data pre-aggregated to one row per day.
    """
    daily = sales.groupBy("country", "event_date").agg(F.sum(cents()).alias("cents"))
    day_window = Window.partitionBy("country").orderBy(F.unix_date("event_date"))
    month_window = Window.partitionBy("country", event_month()).orderBy("event_date")
    revenue = F.sum("cents")
    return daily.select(
        "country",
        "event_date",
        (F.col("cents") / 100).alias("net_revenue"),
        (revenue.over(day_window.rangeBetween(-6, 0)) / 100 / 7).alias("average_7d"),
        (revenue.over(month_window) / 100).alias("month_to_date"),
        (F.zeroifnull(revenue.over(day_window.rangeBetween(-7, -7))) / 100).alias(
            "week_before"
        ),
    ).withColumn("week_ratio", F.try_divide("net_revenue", "week_before"))


def payment_mix(sales: DataFrame) -> DataFrame:
    """Pivot monthly net revenue per country by payment method.

    Null and unlisted methods are summed into `other_revenue`.
    """
    method = F.col("payment_method")
    is_other_method = method.isNull() | ~method.isin(*PAYMENT_METHODS)
    return sales.groupBy(event_month(), "country").agg(
        *(
            sum_amounts(where=method == name).alias(f"{name}_revenue")
            for name in PAYMENT_METHODS
        ),
        sum_amounts(where=is_other_method).alias("other_revenue"),
        sum_amounts().alias("net_revenue"),
    )


def discount_bands(sales: DataFrame) -> DataFrame:
    """Aggregate sales and discount amounts by month, category and discount band."""
    discount = F.col("discount_pct")
    band = (
        F.when(discount == 0, "none")
        .when(discount <= 0.1, "low")
        .when(discount <= 0.25, "medium")
        .when(discount < 1, "deep")
        .otherwise("free")
    )
    group_keys = ("event_month", "product_category", "band")
    banded = select_measures(
        sales.select("*", event_month(), band.alias("band")), group_keys
    )
    count = F.col("transaction_count")
    month_category_window = Window.partitionBy("event_month", "product_category")
    return (
        banded.groupBy(*group_keys)
        .agg(*metric_exprs())
        .drop("unique_customers")
        .withColumn(
            "discount_given", round_to_cents(F.expr("gross_revenue - net_revenue"))
        )
        .withColumn(
            "transaction_share", count / F.sum(count).over(month_category_window)
        )
    )


def amount_percentiles(sales: DataFrame) -> DataFrame:
    """Compute exact net amount percentiles per region and category, using linear interpolation."""

    def make_rank_fn(
        q: float, round_fn: Callable[[Column], Column]
    ) -> Callable[[Column], Column]:
        return lambda row_count: round_fn(q * (row_count - 1)) + 1

    rank_fns = {
        "min_amount": make_rank_fn(0, F.floor),
        "max_amount": make_rank_fn(1, F.floor),
    }
    percentile_exprs = []
    for name, q in PERCENTILES.items():
        rank_fns[f"below_{name}"] = make_rank_fn(q, F.floor)
        rank_fns[f"above_{name}"] = make_rank_fn(q, F.ceil)
        weight = f"{q}D * (row_count - 1) % 1"
        percentile_exprs.append(
            f"below_{name} + (above_{name} - below_{name}) * ({weight}) AS {name}"
        )

    group_keys = ("region", "product_category")
    return order_statistics(sales, group_keys, "net_amount", rank_fns).selectExpr(
        *group_keys,
        "row_count AS transaction_count",
        "min_amount",
        *percentile_exprs,
        "max_amount",
    )
