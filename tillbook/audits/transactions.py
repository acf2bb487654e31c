"""Transaction audits: duplicate charges, price outliers, implausible timestamps and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.times import DAY, HOUR, MINUTE, event_month, seconds_since_event
from tillbook.operators.joins import join_null_safe, lookup
from tillbook.operators.ordered import nearest_rank, order_statistics
from tillbook.operators.selection import top_n_per_key
from tillbook.workspace import checkpoint

# Charges that match on these columns are treated as the same purchase.
PURCHASE_KEY = ("customer_id", "product_id", "quantity", "unit_price", "discount_pct")


def double_charges(sales: DataFrame, within_seconds: int = MINUTE) -> DataFrame:
    """Find charges that duplicate a recent purchase with a different transaction id.

    The original is the latest matching charge in the preceding `within_seconds`, with ties broken
    by lowest id. Charges in the same second belong to one checkout and do not match each other.
    """
    charges = sales.filter("product_id IS NOT NULL").selectExpr(
        "transaction_id", *PURCHASE_KEY, "unix_seconds(event_time) AS second"
    )
    charges = checkpoint(_find_duplicate_candidates(charges, within_seconds).distinct())
    # A charge excludes only its own id, so the two lowest ids per purchase and second suffice.
    candidates = top_n_per_key(
        charges, [*PURCHASE_KEY, "second"], ["transaction_id"], 2, "rank"
    )
    preceding_charges = _find_preceding_charges(candidates, within_seconds)
    original = F.expr(
        "array_min(filter(forerunners, earlier -> earlier.id != transaction_id))"
    )
    return (
        lookup(charges, preceding_charges, [*PURCHASE_KEY, "second"])
        .withColumn("original", original)
        .filter("original IS NOT NULL")
        .selectExpr(
            "transaction_id",
            *PURCHASE_KEY,
            "timestamp_seconds(second) AS event_time",
            "original.id AS original_transaction_id",
            "int(second + original.negated_second) AS seconds_apart",
        )
    )


def _assign_time_buckets(charges: DataFrame, within_seconds: int) -> DataFrame:
    """Assign charges to time buckets (`stretch`) to bound partition size for hot purchase keys.

    A charge near the end of its bucket is replicated into the next, with `at_home` set to false.
    """
    bucket_seconds = max(HOUR, within_seconds)
    own_bucket = F.floor(F.col("second") / bucket_seconds)
    last_bucket = F.floor((F.col("second") + within_seconds) / bucket_seconds)
    bucketed = charges.withColumn(
        "stretch", F.explode(F.sequence(own_bucket, last_bucket))
    )
    return bucketed.withColumn("at_home", F.col("stretch") == own_bucket)


def _find_duplicate_candidates(charges: DataFrame, within_seconds: int) -> DataFrame:
    """Prefilter to charges whose purchase key occurs at multiple distinct seconds in a bucket.

    The result is usually small and includes every duplicate and its original. Hashes are shuffled
    instead of full keys; a collision only adds extra candidates.
    """
    bucketed = _assign_time_buckets(charges, within_seconds)
    bucketed = bucketed.withColumn("digest", F.xxhash64(*PURCHASE_KEY, "stretch"))
    hashes = bucketed.groupBy("digest").agg(
        (F.min("second") < F.max("second")).alias("repeated")
    )
    repeated_hashes = hashes.filter("repeated").select("digest")
    return lookup(bucketed, repeated_hashes, ["digest"], "left_semi").select(
        *charges.columns
    )


def _find_preceding_charges(candidates: DataFrame, within_seconds: int) -> DataFrame:
    """Collect candidates in the lookback window per purchase and second, omitting empty windows."""
    lookback_window = (
        Window.partitionBy(*PURCHASE_KEY, "stretch")
        .orderBy("second")
        .rangeBetween(-within_seconds, -1)
    )
    candidate = F.expr("struct(-second AS negated_second, transaction_id AS id)")
    return (
        _assign_time_buckets(candidates, within_seconds)
        .withColumn("forerunners", F.collect_list(candidate).over(lookback_window))
        .filter("at_home AND rank = 1 AND size(forerunners) > 0")
        .select(*PURCHASE_KEY, "second", "forerunners")
    )


def price_outliers(
    sales: DataFrame, factor: float = 4, min_rows: int = 10
) -> DataFrame:
    """Find sales priced more than `factor` times above or below their product's exact median."""
    product_sales = sales.filter("product_id IS NOT NULL")
    medians = (
        order_statistics(
            product_sales,
            ["product_id"],
            "unit_price",
            {"median_price": nearest_rank(50)},
        )
        .filter(F.col("row_count") >= min_rows)
        .select("product_id", "median_price")
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup(product_sales, medians, ["product_id"])
        .select("transaction_id", "product_id", "event_time", price, median)
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )


def find_implausible_timestamps(
    transactions: DataFrame, max_age_days: int = 365
) -> DataFrame:
    """Find sales dated after they were received, or more than `max_age_days` before.

    Records from a till with a wrong clock pass validation, so their revenue goes unnoticed under
    the wrong date. Delivery times have hourly precision, so events may be up to an hour later.
    """
    delay = seconds_since_event("received_at")
    problem = F.when(delay < -HOUR, "after_delivery").when(
        delay > max_age_days * DAY, "too_old"
    )
    columns = ("transaction_id", "country", "event_time", "received_at", "net_amount")
    return transactions.select(*columns, problem.alias("problem")).filter(
        "problem IS NOT NULL"
    )


def draw_stratified_sample(
    population: DataFrame, seed: str, per_stratum: int = 25
) -> DataFrame:
    """Sample transactions per month and region, with weights that scale back to the population.

    Selects the rows with the smallest SHA-256 hashes of `<seed>:<transaction_id>`, so an auditor
    can reproduce the sample with any tool. Ids must be unique in `population`.
    """
    stratum_keys = ["event_month", "region"]
    sample_hash = F.sha2(F.concat(F.lit(f"{seed}:"), "transaction_id"), 256).alias(
        "ticket"
    )
    hashed = population.select(
        "transaction_id",
        event_month(),
        "region",
        "customer_id",
        "net_amount",
        sample_hash,
    )
    stratum_sizes = hashed.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    sampled = top_n_per_key(hashed, stratum_keys, ["ticket"], per_stratum, "draw_no")
    return join_null_safe(sampled, stratum_sizes, stratum_keys).selectExpr(
        "transaction_id",
        *stratum_keys,
        "draw_no",
        "customer_id",
        "net_amount",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
    )
