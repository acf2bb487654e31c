"""Checkout metrics and basket analysis. A checkout is one customer's purchases in one second."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import cents
from tillbook.functions.times import event_month
from tillbook.operators.baskets import MAX_ARRAY_SIZE, Baskets
from tillbook.operators.graph import connected_components
from tillbook.operators.itemsets import frequent_itemsets
from tillbook.operators.joins import with_group_totals
from tillbook.operators.pairs import item_pairs
from tillbook.workspace import checkpoint

MIN_CHECKOUTS = 3


def checkout_metrics(sales: DataFrame) -> DataFrame:
    """Compute the count, mean size and mean value of checkouts per month and region.

    A checkout that spans several regions is counted in each, using only that region's lines.
    """
    checkouts = sales.groupBy(event_month(), "region", "customer_id", "event_time").agg(
        F.count("*").alias("lines"), F.sum(cents()).alias("cents")
    )
    return checkouts.groupBy("event_month", "region").agg(
        F.count("*").alias("checkouts"),
        F.expr("sum(lines) / count(*) AS mean_lines"),
        F.expr("count_if(lines > 1) / count(*) AS multi_line_share"),
        F.expr("sum(cents) / 100 AS net_revenue"),
        F.expr("sum(cents) / 100 / count(*) AS mean_value"),
    )


def build_checkout_baskets(
    transactions: DataFrame, list_limit: int = MAX_ARRAY_SIZE
) -> Baskets:
    """Build one basket of product ids per checkout, keyed by `customer_id` and `event_time`."""
    line_items = transactions.filter("product_id IS NOT NULL")
    items = line_items.selectExpr(
        "struct(customer_id, event_time) AS basket", "product_id AS item"
    )
    return Baskets(items, list_limit)


def find_product_pairs(
    checkouts: Baskets, min_checkouts: int = MIN_CHECKOUTS
) -> DataFrame:
    """Find product pairs that co-occur in checkouts and compute their `lift`."""
    observed = F.col("together") * float(checkouts.count())
    expected = F.col("checkouts_a").cast("double") * F.col("checkouts_b")
    return _count_product_pairs(checkouts, min_checkouts).withColumn(
        "lift", observed / expected
    )


def find_frequent_itemsets(
    checkouts: Baskets,
    min_support: Fraction = Fraction(1, 10_000),
    min_checkouts: int = MIN_CHECKOUTS,
) -> DataFrame:
    """Find all itemsets of two or more products that meet `min_support` and `min_checkouts`."""
    checkout_count = checkouts.count()
    min_count = max(min_checkouts, math.ceil(min_support * checkout_count))
    return frequent_itemsets(checkouts, min_count).select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("checkouts"),
        F.try_divide("baskets", F.lit(checkout_count)).alias("support"),
    )


def product_groups(
    checkouts: Baskets, min_percent: int = 2, min_checkouts: int = MIN_CHECKOUTS
) -> DataFrame:
    """Group products into connected components, each identified by its lowest product id.

    Two products have an edge if they share at least `min_checkouts` checkouts and the Jaccard
    similarity of their checkouts is at least `min_percent` percent.
    """
    union_size = F.expr("checkouts_a + checkouts_b - together")
    similar_pairs = _count_product_pairs(checkouts, min_checkouts).filter(
        F.col("together") * 100 >= union_size * min_percent
    )
    edges = checkpoint(
        similar_pairs.selectExpr("product_a AS node_a", "product_b AS node_b")
    )
    endpoints = edges.select(F.explode(F.array("node_a", "node_b")).alias("node"))
    connected_nodes = (
        endpoints.groupBy("node").count().join(connected_components(edges), "node")
    )
    nodes = checkouts.item_counts().selectExpr("item AS node")
    products = nodes.join(connected_nodes, "node", "left").selectExpr(
        "node AS product_id",
        "nvl(component, node) AS group_id",
        "nvl(count, 0) AS links",
    )
    with_group_size = with_group_totals(
        products, ["group_id"], F.count("*").alias("group_size")
    )
    return with_group_size.select("product_id", "group_id", "group_size", "links")


def _count_product_pairs(checkouts: Baskets, min_checkouts: int) -> DataFrame:
    return item_pairs(checkouts, lambda count: F.lit(min_checkouts)).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS together",
        "baskets_a AS checkouts_a",
        "baskets_b AS checkouts_b",
    )
