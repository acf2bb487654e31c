"""An exact overlap join that finds item pairs co-occurring in enough baskets.

A self-join is quadratic in basket size, so candidate pairs are generated from baskets of bounded
size and then looked up in the large baskets. Large baskets generate candidates only for items that
could reach their threshold through large baskets alone, and that join is salted to distribute the
work across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.baskets import Baskets
from tillbook.operators.joins import hint_by_size, lookup, lookup_materialized
from tillbook.workspace import checkpoint, get_target_parallelism


def item_pairs(baskets: Baskets, min_overlap: Callable[[Column], Column]) -> DataFrame:
    """Find item pairs that share at least `min_overlap(basket count of the rarer item)` baskets.

    Returns `item_a` < `item_b`, their basket counts as `baskets_a` and `baskets_b`, and their
    co-occurrence count as `shared`.
    """
    counts = checkpoint(baskets.item_counts())
    pairs = _count_pairs_in_arrays(baskets.bundles)
    if baskets.overflow is not None:
        candidates = checkpoint(pairs)
        overflow = checkpoint(
            lookup_materialized(
                _deduplicate_baskets(baskets.overflow), counts, ["item"]
            )
        )
        overflow_pairs = _count_pairs_in_large_baskets(
            overflow, candidates, min_overlap, baskets.list_limit
        )
        pairs = _sum_pair_counts(candidates.unionByName(overflow_pairs))
    counts = hint_by_size(counts)
    return (
        pairs.join(counts.toDF("item_a", "baskets_a"), "item_a")
        .join(counts.toDF("item_b", "baskets_b"), "item_b")
        .filter(F.col("shared") >= min_overlap(F.least("baskets_a", "baskets_b")))
        .select("item_a", "item_b", "baskets_a", "baskets_b", "shared")
    )


def _count_pairs_in_arrays(item_lists: DataFrame) -> DataFrame:
    return _sum_pair_counts(
        item_lists.filter("size(items) > 1")
        .selectExpr(
            "items", "baskets AS shared", "posexplode(items) AS (index, item_a)"
        )
        .withColumn("item_b", F.explode(F.expr("slice(items, index + 2, size(items))")))
    )


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Keep one basket per distinct set of items, with its `size` and occurrence count (`weight`).

    Baskets are compared by a 128-bit hash, which avoids collecting their items into arrays.
    """
    basket_hashes = basket_items.groupBy("basket").agg(
        F.count("*").alias("size"),
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half)
            for half in ("high", "low")
        ),
    )
    unique_baskets = basket_hashes.groupBy("size", "high", "low").agg(
        F.min("basket").alias("basket"), F.count("*").alias("weight")
    )
    return lookup(basket_items, unique_baskets.drop("high", "low"), ["basket"])


def _count_pairs_in_large_baskets(
    df: DataFrame,
    candidates: DataFrame,
    min_overlap: Callable[[Column], Column],
    bucket_size: int,
) -> DataFrame:
    """Return large baskets' co-occurrence counts for every pair that could reach its threshold.

    The rarer item in each pair determines the threshold and is used as the probe side.
    """
    totals = df.groupBy("item").agg(F.sum("weight").alias("large_baskets"))
    probes = lookup(df, totals, ["item"])
    meets_threshold = F.col("large_baskets") >= min_overlap(F.col("baskets"))
    other_items = df.selectExpr(
        "basket", "size", "item AS other", "baskets AS other_baskets"
    )

    num_buckets = F.ceil(F.col("size") / bucket_size)
    num_partitions = get_target_parallelism(df.sparkSession)
    salted_keys = ["basket", "size", "lane"]
    generated_pairs = (
        probes.filter(meets_threshold)
        .withColumn("lane", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .repartition(num_partitions, *salted_keys)
        .join(
            other_items.withColumn("lane", F.pmod(F.xxhash64("other"), num_buckets)),
            salted_keys,
        )
    )

    symmetric = candidates.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, other)"
    )
    matched_pairs = (
        probes.filter(~meets_threshold)
        .join(symmetric, "item")
        .join(other_items, ["basket", "size", "other"])
    )
    return (
        matched_pairs.unionByName(generated_pairs.drop("lane"))
        .filter("baskets < other_baskets OR (baskets = other_baskets AND item < other)")
        .selectExpr(
            "least(item, other) AS item_a",
            "greatest(item, other) AS item_b",
            "weight AS shared",
        )
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("shared").alias("shared"))
