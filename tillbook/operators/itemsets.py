"""Frequent itemset mining by pattern growth: only itemsets known to be frequent are extended."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.baskets import Baskets
from tillbook.operators.joins import lookup
from tillbook.operators.pairs import item_pairs
from tillbook.workspace import checkpoint


def frequent_itemsets(baskets: Baskets, min_count: int) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least `min_count` baskets.

    Returns `items`, sorted in ascending order, and the support count as `baskets`.
    """
    pairs = item_pairs(baskets, lambda count: F.lit(min_count))
    itemsets = checkpoint(
        pairs.selectExpr(
            "array(item_a) AS prefix", "item_b AS item", "shared AS baskets"
        )
    )

    item_lists = baskets.bundles
    if baskets.overflow is not None:
        item_lists = item_lists.unionByName(
            _collect_frequent_pair_items(baskets.overflow, itemsets)
        )
    projections = _extend_prefixes(
        item_lists.filter("size(items) > 2").selectExpr(
            "slice(items, 1, 0) AS prefix", "items AS tail", "baskets"
        )
    )

    itemsets_by_size = [itemsets]
    while not itemsets.isEmpty():
        projections = _extend_prefixes(_keep_frequent_extensions(projections, itemsets))
        projections = checkpoint(_sum_basket_counts(projections, "prefix", "tail"))
        candidates = projections.withColumn("item", F.explode("tail"))
        itemsets = checkpoint(
            _sum_basket_counts(candidates, "prefix", "item").filter(
                f"baskets >= {min_count}"
            )
        )
        itemsets_by_size.append(itemsets)
    all_itemsets = reduce(DataFrame.unionByName, itemsets_by_size)
    return all_itemsets.select(
        F.array_append("prefix", F.col("item")).alias("items"), "baskets"
    )


def _collect_frequent_pair_items(
    basket_items: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Collect each large basket into an array, keeping only items that occur in a frequent pair.

    Regardless of basket size, the array length is bounded by the total number of basket-item rows
    divided by the minimum support count.
    """
    pair_items = pairs.select(
        F.explode(F.array_append("prefix", F.col("item"))).alias("item")
    )
    return (
        lookup(basket_items, pair_items.distinct(), ["item"], "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .selectExpr("items", "1L AS baskets")
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item except the last; later items form the new tail."""
    candidates = F.expr("slice(tail, 1, size(tail) - 1)")
    return (
        projections.filter("size(tail) > 1")
        .select("*", F.posexplode(candidates).alias("index", "item"))
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(tail, index + 2, size(tail)) AS tail",
            "baskets",
        )
    )


def _keep_frequent_extensions(projections: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Prune each tail to the items that form a frequent itemset with its prefix."""
    extensions = itemsets.groupBy("prefix").agg(
        F.collect_list("item").alias("frequent")
    )
    return lookup(
        projections.filter("size(tail) > 1"), extensions, ["prefix"]
    ).selectExpr(
        "prefix", "sort_array(array_intersect(frequent, tail)) AS tail", "baskets"
    )


def _sum_basket_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))
