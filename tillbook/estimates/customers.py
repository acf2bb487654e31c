"""Approximate distinct customer counts that shuffle HyperLogLog (HLL) sketches instead of IDs.

IDs are hashed before sketching because the sketches ignore empty strings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_materialized
from tillbook.operators.ordered import number_in_order
from tillbook.operators.summary import select_measures, metric_exprs
from tillbook.schema import SUMMARY_KEYS
from tillbook.workspace import checkpoint

# Sketches have 2**14 registers: at most 16 KiB each, for a standard error of 0.8%.
SKETCH_BITS = 14

SKETCH_SCHEMA = "event_date date, region string, customers binary"


def approximate_summary(transactions: DataFrame) -> DataFrame:
    """Build the daily summary in a single shuffle. Only `approx_unique_customers` is estimated."""
    customer_count = F.least(F.hll_sketch_estimate(_customer_sketch()), F.count("*"))
    summary = (
        select_measures(transactions)
        .groupBy(*SUMMARY_KEYS)
        .agg(*metric_exprs(customer_count))
    )
    return summary.withColumnRenamed("unique_customers", "approx_unique_customers")


def write_sketches(transactions: DataFrame, path: str) -> None:
    """Overwrite `path` with one mergeable customer sketch per day and region."""
    sketch = _customer_sketch().alias("customers")
    transactions.groupBy("event_date", "region").agg(sketch).write.parquet(
        path, mode="overwrite"
    )


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the sketches written by `write_sketches`."""
    return spark.read.schema(SKETCH_SCHEMA).parquet(path)


def estimate_customers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time distinct customers per region from daily sketches."""
    periods_expr = (
        "stack(3, 'week', trunc(event_date, 'week'), 'month', trunc(event_date, 'month'),"
        " 'all', NULL) AS (period_kind, period_start)"
    )
    return (
        sketches.selectExpr(periods_expr, "region", "customers")
        .groupBy("period_kind", "period_start", "region")
        .agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def estimate_category_overlap(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate customer union and intersection sizes per pair of catalog categories with sales.

    Customers are pre-aggregated into one sketch per category, so each output row costs a single
    union of two sketches.
    """
    categories = catalog.selectExpr("product_id", "product_category AS category")
    sketches = (
        lookup_materialized(transactions, categories, ["product_id"])
        .groupBy("category")
        .agg(_customer_sketch().alias("customers"))
    )
    numbered = checkpoint(number_in_order(sketches, [], ["category"], "number"))
    sketches_b = (
        numbered.toDF("category_b", "customers_b", "number_b")
        .filter("number_b > 1")
        .withColumn("number_a", F.expr("explode(sequence(1, number_b - 1))"))
    )
    sketches_a = numbered.toDF("category_a", "customers_a", "number_a")
    pairs = sketches_b.join(sketches_a, "number_a")
    union_size = F.hll_sketch_estimate(F.hll_union("customers_a", "customers_b"))
    intersection_size = (
        F.hll_sketch_estimate("customers_a")
        + F.hll_sketch_estimate("customers_b")
        - union_size
    )
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("approx_either"),
        F.greatest(F.least(intersection_size, union_size), F.lit(0)).alias(
            "approx_both"
        ),
    )


def _customer_sketch() -> Column:
    return F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS)
