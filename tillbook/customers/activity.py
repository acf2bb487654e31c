"""Customer activity metrics: cohort retention, revenue movements, rolling counts and sessions.

Rows are pre-aggregated to one per customer and calendar period. Window partitions are therefore
bounded by the number of periods, regardless of how many transactions a customer has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import cents
from tillbook.functions.times import MINUTE, event_month, period_number
from tillbook.operators.dates import join_previous_month


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and net revenue for cohorts defined by first purchase month."""
    cohorts = (
        _aggregate_monthly_spend(sales)
        .groupBy("cohort_month", "event_month")
        .agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "12 * (year(event_month) - year(cohort_month))"
        " + month(event_month) - month(cohort_month) AS months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "cents / 100 AS net_revenue",
    )


def compute_revenue_movements(sales: DataFrame) -> DataFrame:
    """Break down the month-over-month revenue change for each month with sales.

    `net_revenue` equals `previous_revenue` plus `new_revenue`, `returned_revenue` (reactivated
    customers) and `increased_revenue`, minus `decreased_revenue` and `lapsed_revenue` (churn).
    """
    monthly_spend = _aggregate_monthly_spend(sales).withColumn(
        "is_first", F.expr("event_month = cohort_month")
    )
    movement_exprs = {
        "previous_revenue": "nvl(previous_cents, 0)",
        "new_revenue": "if(is_first, cents, 0)",
        "returned_revenue": "if(NOT is_first AND previous_cents IS NULL, cents, 0)",
        "increased_revenue": "greatest(cents - previous_cents, 0)",
        "decreased_revenue": "greatest(previous_cents - cents, 0)",
        "lapsed_revenue": "if(cents IS NULL, previous_cents, 0)",
        "net_revenue": "cents",
    }
    return (
        join_previous_month(monthly_spend, ["customer_id"], ["cents", "is_first"])
        .groupBy("event_month")
        .agg(
            *(
                F.expr(f"sum({expr}) / 100 AS {name}")
                for name, expr in movement_exprs.items()
            )
        )
        .filter("net_revenue IS NOT NULL")
    )


def _aggregate_monthly_spend(sales: DataFrame) -> DataFrame:
    """Sum `cents` per customer and month, and add the first purchase month as `cohort_month`."""
    monthly_spend = sales.groupBy("customer_id", event_month()).agg(
        F.sum(cents()).alias("cents")
    )
    first_month = F.min("event_month").over(Window.partitionBy("customer_id"))
    return monthly_spend.withColumn("cohort_month", first_month)


def count_rolling_customers(
    transactions: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute exact daily and rolling distinct customer counts per region for days with sales.

    A customer is counted from each visit until it expires from the window or their next visit
    supersedes it. Running sums of these entry and exit events avoid exploding visits per day.
    """
    visits = transactions.selectExpr(
        "region", "customer_id", "unix_date(event_date) AS day"
    )
    next_visit = F.lead("day").over(
        Window.partitionBy("region", "customer_id").orderBy("day")
    )
    events = [
        "day, 0",
        *(f"least(day + {days}, next_visit), {days}" for days in window_days),
    ]
    daily_counts = (
        visits.distinct()
        .withColumn("next_visit", next_visit)
        .selectExpr(
            "region", f"stack({len(events)}, {', '.join(events)}) AS (day, span_left)"
        )
        .groupBy("region", "day")
        .agg(
            F.expr("count_if(span_left = 0) AS customers_1d"),
            *(
                F.expr(f"count_if(span_left = {days}) AS left_{days}")
                for days in window_days
            ),
        )
    )
    running_window = Window.partitionBy("region").orderBy("day")
    return daily_counts.select(
        "region",
        F.date_from_unix_date("day").alias("event_date"),
        "customers_1d",
        *(
            F.expr(f"sum(customers_1d - left_{days})")
            .over(running_window)
            .alias(f"customers_{days}d")
            for days in window_days
        ),
    ).filter("customers_1d > 0")


def purchase_sessions(sales: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Sessionize each customer's sales, splitting on inactivity longer than `gap_seconds`.

    Sales are pre-aggregated into time buckets of that length, which are then merged into sessions.
    This is safe because two sales in the same bucket always belong to the same session.
    """
    buckets = sales.groupBy(
        "customer_id", period_number("event_time", gap_seconds)
    ).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count("*").alias("transaction_count"),
        F.count_distinct("event_time").alias("checkouts"),
        F.sum("quantity").alias("units_sold"),
        F.sum(cents()).alias("cents"),
    )
    window = Window.partitionBy("customer_id").orderBy("first_time")
    idle_seconds = F.unix_seconds("first_time") - F.unix_seconds(
        F.lag("last_time").over(window)
    )
    return (
        buckets.withColumn("after_break", idle_seconds > gap_seconds)
        .withColumn("session", F.count_if("after_break").over(window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            *(
                F.sum(name).alias(name)
                for name in ("transaction_count", "checkouts", "units_sold")
            ),
            (F.sum("cents") / 100).alias("net_revenue"),
        )
        .drop("session")
    )
