"""Product transition graph, with edges between products in a customer's consecutive checkouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.baskets import Baskets
from tillbook.operators.graph import page_rank
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.ordered import with_running_values
from tillbook.workspace import checkpoint, get_target_parallelism


def compute_product_pagerank(checkouts: Baskets) -> DataFrame:
    """Compute each product's PageRank and weighted in-degree in the transition graph."""
    edges = checkpoint(build_purchase_edges(checkouts))
    products = checkpoint(checkouts.item_counts().select("item"))
    scores = page_rank(products, edges).toDF("product_id", "score")
    in_weights = (
        edges.groupBy("target").agg(F.sum("weight")).toDF("product_id", "in_weight")
    )
    ranked = scores.join(in_weights, "product_id", "left")
    return ranked.selectExpr("product_id", "nvl(in_weight, 0) AS in_weight", "score")


def build_purchase_edges(checkouts: Baskets) -> DataFrame:
    """Build edges weighted by how often a checkout with `source` is followed by one with `target`.

    Each checkout is paired only with the same customer's next checkout, not their full history.
    """
    baskets = checkouts.lists.select("basket.*", "items")
    transitions = with_running_values(
        baskets, ["customer_id"], ["event_time"], followed=["event_time", "items"]
    )
    transitions = transitions.filter("next_event_time IS NOT NULL")
    if checkouts.overflow is not None:
        transitions = _expand_large_checkouts(checkpoint(transitions), checkouts)
    return (
        transitions.withColumn("source", F.explode("items"))
        .withColumn("target", F.explode("next_items"))
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def _expand_large_checkouts(transitions: DataFrame, checkouts: Baskets) -> DataFrame:
    """Split transitions involving an oversized checkout into transitions between product chunks."""
    num_chunks = F.ceil(F.count("*") / checkouts.list_limit).alias("lanes")
    chunk_counts = broadcast_if_small(
        checkouts.overflow.groupBy("basket").agg(num_chunks)
    )
    chunks = broadcast_if_small(
        checkouts.overflow.join(chunk_counts, "basket")
        .selectExpr("basket.*", "item", "pmod(xxhash64(item), lanes) AS lane")
        .groupBy("customer_id", "event_time", "lane")
        .agg(F.collect_list("item").alias("part"))
        .drop("lane")
    )
    next_chunks = chunks.toDF("customer_id", "next_event_time", "next_part")
    both_within_limit = F.expr("size(items) > 0 AND size(next_items) > 0")
    expanded = (
        transitions.filter(~both_within_limit)
        .join(chunks, ["customer_id", "event_time"], "left")
        .join(next_chunks, ["customer_id", "next_event_time"], "left")
        .selectExpr(
            "nvl(part, items) AS items", "nvl(next_part, next_items) AS next_items"
        )
        .repartition(get_target_parallelism(transitions.sparkSession))
    )
    return (
        transitions.filter(both_within_limit)
        .select("items", "next_items")
        .unionByName(expanded)
    )
