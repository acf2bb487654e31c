"""Customer value metrics: lifetime summary, RFM scores and revenue concentration.

`sales` holds cleaned transactions with finite amounts. IDs are matched exactly and all statuses are
included. A reseller can heavily skew the data, so nothing here sorts a customer's transactions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import cents, sum_amounts
from tillbook.functions.times import sold_before
from tillbook.operators.ordered import (
    nearest_rank,
    order_statistics,
    with_running_values,
)
from tillbook.workspace import checkpoint

# A customer gets the first tier whose limit exceeds higher-ranked customers' revenue percentage.
TIER_LIMITS = {"A": 80, "B": 95}
LAST_TIER = "C"


def build_lifetime_summary(sales: DataFrame) -> DataFrame:
    """Summarize each customer's lifetime purchase activity, spend and top category."""
    # Grouping sets aggregate each customer by day, by product and by category in a single pass.
    dimensions = ("event_date", "product_id", "product_category")
    grouping_sets = [("customer_id", dimension) for dimension in dimensions]
    aggregated = sales.groupingSets(grouping_sets, "customer_id", *dimensions).agg(
        F.count("*").alias("count"),
        F.expr("count_if(status = 'refunded') AS refunds"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum(cents()).alias("cents"),
    )

    def sum_daily_rows(measure: str) -> Column:
        return F.expr(f"sum({measure}) FILTER (WHERE event_date IS NOT NULL)")

    top_category = F.expr(
        "min(struct(-count, product_category)) FILTER (WHERE product_category IS NOT NULL)"
    )
    # The collected list is bounded: each customer has at most one entry per calendar day.
    days = F.sort_array(F.collect_list("event_date"))
    gaps = F.zip_with(
        F.slice(days, 2, F.size(days)), days, lambda cur, prev: F.datediff(cur, prev)
    )
    return aggregated.groupBy("customer_id").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        sum_daily_rows("count").alias("transaction_count"),
        sum_daily_rows("refunds").alias("refunded_count"),
        F.count("event_date").alias("active_days"),
        F.count("product_id").alias("distinct_products"),
        (sum_daily_rows("cents") / 100).alias("net_revenue"),
        top_category["product_category"].alias("top_category"),
        F.array_max(gaps).alias("longest_gap_days"),
    )


def compute_rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value before `as_of`.

    A score is 1 + floor(5 * the fraction of customers who rank strictly lower). That equals 1 plus
    the number of quintile boundaries the customer exceeds, so scoring needs only twelve values.
    """
    customers = checkpoint(
        sales.filter(sold_before(as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("event_date")).alias("recency_days"),
            F.count_distinct("event_time").alias("frequency"),
            sum_amounts().alias("monetary"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintile_ranks = {
        f"p{percent}": nearest_rank(percent) for percent in (20, 40, 60, 80)
    }
    scores = dict.fromkeys(metrics, F.lit(1))
    for quintiles in order_statistics(
        unpivoted, ["score"], "merit", quintile_ranks
    ).collect():
        exceeds_boundary = [
            metrics[quintiles.score] > quintiles[name] for name in quintile_ranks
        ]
        scores[quintiles.score] += sum(flag.cast("int") for flag in exceeds_boundary)
    return customers.withColumns(scores)


def compute_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank all customers by net revenue, adding their cumulative share and ABC tier."""
    customers = (
        sales.groupBy("customer_id")
        .agg(F.sum(cents()).alias("cents"))
        .selectExpr("*", "-cents AS best_first", "1 AS customers")
    )
    ranked = with_running_values(
        customers, [], ["best_first", "customer_id"], summed=["customers", "cents"]
    )
    tier_exprs = (
        F.when(F.expr(f"(running_cents - cents) * 100 < total_cents * {percent}"), tier)
        for tier, percent in TIER_LIMITS.items()
    )
    return ranked.select(
        "customer_id",
        (F.col("cents") / 100).alias("net_revenue"),
        F.col("running_customers").alias("revenue_rank"),
        F.try_divide("running_cents", "total_cents").alias("cumulative_share"),
        F.coalesce(*tier_exprs, F.lit(LAST_TIER)).alias("tier"),
    )
