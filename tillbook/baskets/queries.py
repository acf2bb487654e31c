"""Basket analysis queries over a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.baskets import checkouts, flows
from tillbook.operators.baskets import Baskets
from tillbook.sources.tables import read_finite_sales, read_valid_transactions


def checkout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count, mean size and mean value of checkouts per month and region."""
    return checkouts.checkout_metrics(read_finite_sales(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find product pairs that co-occur in checkouts and compute their lift."""
    return checkouts.find_product_pairs(_load_checkouts(spark, tables_dir))


def frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find frequent itemsets in checkouts as candidates for product bundles."""
    return checkouts.find_frequent_itemsets(_load_checkouts(spark, tables_dir))


def product_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return checkouts.product_groups(_load_checkouts(spark, tables_dir))


def product_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score products by PageRank over transitions between customers' consecutive checkouts."""
    return flows.compute_product_pagerank(_load_checkouts(spark, tables_dir))


def _load_checkouts(spark: SparkSession, tables_dir: str) -> Baskets:
    return checkouts.build_checkout_baskets(read_valid_transactions(spark, tables_dir))
