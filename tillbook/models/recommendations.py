"""Product recommendations based on customer preference clusters.

Customers are clustered by expectation-maximization: each cluster (`taste`) has its own product
distribution, and each customer is assigned to the cluster that maximizes the likelihood of their
purchases. Customers are then recommended their cluster's most popular products. Each iteration is
linear in the number of purchases, with no customer-product cross join or per-customer self-join.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.logistic import BacktestResult
from tillbook.operators.joins import lookup_materialized, prepare_lookup
from tillbook.operators.ordered import number_in_order, with_running_values
from tillbook.workspace import checkpoint

logger = logging.getLogger(__name__)

# Smooth each cluster's product distribution with this many pseudo-purchases that follow the global
# distribution, so that small clusters stay close to overall popularity.
PRIOR_PURCHASES = 2000


def recommend_products(
    transactions: DataFrame,
    cutoff: date,
    count: int = 10,
    tastes: int = 32,
    passes: int = 5,
) -> BacktestResult:
    """Recommend the top `count` unpurchased products to each customer seen before `cutoff`.

    The metric is the number of recommendations purchased on or after the cutoff. The baseline
    recommends the products with the most buyers to every customer.
    """
    before_cutoff = F.col("event_date") < cutoff
    # Range partitioning lets a customer's rows aggregate locally but still splits large customers.
    purchases = checkpoint(
        transactions.filter("product_id IS NOT NULL")
        .groupBy("customer_id", "product_id")
        .agg(
            F.count_if(before_cutoff).alias("times"),
            F.bool_or(~before_cutoff).alias("bought_later"),
        )
        .repartitionByRange("customer_id", "product_id")
    )
    history = purchases.filter("times > 0").drop("bought_later")
    customers, log_shares = _fit_preference_clusters(history, tastes, passes)
    scores = log_shares.select(
        "product_id", F.posexplode("log_shares").alias("taste", "appeal")
    )
    recommendations = checkpoint(
        _top_unpurchased_products(history, customers, scores, count)
    )

    popularity = history.groupBy("product_id", F.lit(0).alias("taste")).agg(
        F.count("*").alias("appeal")
    )
    single_cluster = customers.withColumn("taste", F.lit(0))
    baseline_recommendations = _top_unpurchased_products(
        history, single_cluster, popularity, count
    )
    hits, baseline_hits = (
        df.join(purchases.filter("bought_later"), ["customer_id", "product_id"]).count()
        for df in (recommendations, baseline_recommendations)
    )
    logger.info("recommendations: %d hits, popularity baseline %d", hits, baseline_hits)
    return BacktestResult(recommendations, hits, baseline_hits)


def _fit_preference_clusters(
    history: DataFrame, tastes: int, passes: int
) -> tuple[DataFrame, DataFrame]:
    """Return customer cluster assignments and per-cluster product log shares by buyer count."""
    customers = history.groupBy("customer_id").agg(F.count("*").alias("owned"))
    customers = checkpoint(
        customers.selectExpr("*", f"pmod(hash(customer_id), {tastes}) AS taste")
    )
    join_clusters = prepare_lookup(history, customers, ["customer_id"])
    join_log_shares = None
    for _ in range(passes):
        log_shares = _compute_product_log_shares(
            join_clusters(customers), tastes, weight="times"
        )
        join_log_shares = join_log_shares or prepare_lookup(
            history, log_shares, ["product_id"]
        )
        customers = checkpoint(_assign_clusters(join_log_shares(log_shares), tastes))
    return customers, _compute_product_log_shares(
        join_clusters(customers), tastes, weight="1"
    )


def _compute_product_log_shares(
    purchases: DataFrame, tastes: int, weight: str
) -> DataFrame:
    """Compute `log_shares`, the log of each product's smoothed share of purchases per cluster."""
    sum_exprs = ", ".join(f"sum(if(taste = {i}, {weight}, 0))" for i in range(tastes))
    counts = checkpoint(
        purchases.groupBy("product_id").agg(
            F.expr(f"array({sum_exprs}) AS by_taste"),
            F.expr(f"sum({weight}) AS bought"),
        )
    )
    totals = counts.selectExpr(
        *(f"nvl(sum(by_taste[{i}]), 0)" for i in range(tastes))
    ).first()
    prior = f"bought * {PRIOR_PURCHASES / max(sum(totals), 1)!r}D"
    sizes = ", ".join(f"{total + PRIOR_PURCHASES}D" for total in totals)
    log_shares = (
        f"zip_with(by_taste, array({sizes}), (own, size) -> ln((own + {prior}) / size))"
    )
    return counts.selectExpr("product_id", f"{log_shares} AS log_shares")


def _assign_clusters(purchases: DataFrame, tastes: int) -> DataFrame:
    """Return each customer's product count (`owned`) and most likely cluster (`taste`)."""
    log_likelihoods = ", ".join(f"sum(times * log_shares[{i}])" for i in range(tastes))
    best_cluster = "int(array_position(fits, array_max(fits)) - 1)"
    return (
        purchases.groupBy("customer_id")
        .agg(F.count("*").alias("owned"), F.expr(f"array({log_likelihoods}) AS fits"))
        .selectExpr("customer_id", "owned", f"{best_cluster} AS taste")
    )


def _top_unpurchased_products(
    history: DataFrame, customers: DataFrame, scores: DataFrame, count: int
) -> DataFrame:
    """Return the top-scoring products in each customer's cluster that they have not purchased.

    For a customer who has purchased n products, the cluster's top n + `count` ranks contain enough
    new ones, so lower-ranked purchases can be ignored.
    """
    candidates = scores.selectExpr("taste", "-appeal AS best_first", "product_id")
    ranks = number_in_order(
        candidates, ["taste"], ["best_first", "product_id"], "place"
    )
    ranks = checkpoint(ranks.drop("best_first"))
    purchases = lookup_materialized(history, customers, ["customer_id"])
    ranked_purchases = lookup_materialized(purchases, ranks, ["taste", "product_id"])
    excluded = ranked_purchases.filter(F.col("place") <= F.col("owned") + count)
    recommendations = lookup_materialized(
        _first_available_ranks(customers, excluded, count), ranks, ["taste", "place"]
    )
    return recommendations.select("customer_id", "recommendation_rank", "product_id")


def _first_available_ranks(
    customers: DataFrame, excluded: DataFrame, count: int
) -> DataFrame:
    """Find each customer's first `count` available ranks from the gaps between excluded ranks."""
    sentinels = customers.selectExpr(
        "customer_id", "taste", "0L AS place", "0 AS taken"
    )
    bounds = sentinels.unionByName(
        excluded.selectExpr("customer_id", "taste", "place", "1 AS taken")
    )
    ranks = F.sequence(F.expr("int(place - running_taken) + 1"), F.lit(count))
    return (
        with_running_values(
            bounds, ["customer_id"], ["place"], summed=["taken"], followed=["place"]
        )
        .filter(F.expr("place - running_taken") < count)
        .withColumn("recommendation_rank", F.explode(ranks))
        .withColumn("place", F.expr("recommendation_rank + running_taken"))
        .filter("next_place IS NULL OR place < next_place")
    )
