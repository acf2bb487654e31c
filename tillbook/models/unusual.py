"""Transaction anomaly detection based on the rarity of feature values within a context."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup, with_group_totals
from tillbook.operators.ordered import number_in_order
from tillbook.workspace import checkpoint

# Amounts use log2 buckets, with wider ones per customer because customer histories are short.
# Non-finite amounts share the null bucket.
FEATURES = {
    "amount_band": "if(gross_amount < double('inf'), floor(log2(1 + gross_amount)), NULL)",
    "amount_range": "amount_band div 2",
    "discount_band": "ceil(discount_pct * 10)",
    "hour": "pmod(floor(unix_seconds(event_time) / 3600), 24)",
}

# Maps each signal to its context (grouping) column and the feature scored within that context.
SIGNALS = {
    "amount_for_product": ("product_id", "amount_band"),
    "amount_for_customer": ("customer_id", "amount_range"),
    "discount_for_category": ("product_category", "discount_band"),
    "hour_for_region": ("region", "hour"),
    "country_for_customer": ("customer_id", "country"),
}

# NaN and infinite amounts are always anomalous, so they get a fixed rarity regardless of history.
NON_FINITE_RARITY = math.log(1e6)

# Three signals score the same amount, so take their maximum to avoid double counting.
SCORE_EXPR = (
    "greatest(amount_for_product, amount_for_customer, amount_not_finite)"
    " + discount_for_category + hour_for_region + country_for_customer"
)


def score_transactions(transactions: DataFrame) -> DataFrame:
    """Compute each transaction's anomaly `score`, signal values and top signal (`main_reason`).

    A histogram of each feature is built per context. A signal is the log frequency ratio of the
    context's most common value to the transaction's value, so a typical transaction scores 0.
    """
    output_cols = ["transaction_id", "customer_id", "event_time", "net_amount"]
    input_cols = sorted(
        {col for signal in SIGNALS.values() for col in signal} - set(output_cols)
    )
    features = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    scored = checkpoint(
        transactions.selectExpr("*", *features).select(*output_cols, *input_cols)
    )

    rarities = checkpoint(_find_rare_feature_values(scored))
    # Join on customers first: only their lookup table grows with the input and may need a shuffle.
    for context in sorted({context for context, _ in SIGNALS.values()}):
        scored = _with_signals(scored, rarities, context)

    signals = [*SIGNALS, "amount_not_finite"]
    non_finite_score = F.when(F.isnull("amount_band"), NON_FINITE_RARITY).otherwise(0.0)
    signal_structs = ", ".join(
        f"struct({name} AS value, '{name}' AS name)" for name in signals
    )
    return scored.withColumn("amount_not_finite", non_finite_score).selectExpr(
        *output_cols,
        f"{SCORE_EXPR} AS score",
        f"if(score > 0, greatest({signal_structs}).name, NULL) AS main_reason",
        *signals,
    )


def rank_for_review(scores: DataFrame, rarity_threshold: float = 1000) -> DataFrame:
    """Rank transactions with a positive anomaly score, highest first.

    Typical transactions are kept with a null `review_rank`. Those at least `rarity_threshold` times
    rarer than a typical one are flagged `is_extreme`. Transaction IDs must be unique.
    """
    materialized = checkpoint(scores)
    anomalies = materialized.filter("score > 0").withColumn(
        "worst_first", -F.col("score")
    )
    ranked = number_in_order(
        anomalies, [], ["worst_first", "transaction_id"], "review_rank"
    )
    combined = ranked.unionByName(
        materialized.filter("score = 0"), allowMissingColumns=True
    )
    is_extreme = (F.col("score") >= math.log(rarity_threshold)).alias("is_extreme")
    return combined.select("review_rank", is_extreme, *scores.columns)


def _with_signals(
    transactions: DataFrame, rarities: DataFrame, context: str
) -> DataFrame:
    """Add all signals for a context in one join, using a value-to-rarity map per signal."""
    features = {
        name: feature for name, (key, feature) in SIGNALS.items() if key == context
    }
    entries = "collect_list(struct(array(trait), rarity)) FILTER (WHERE signal = '{}')"
    maps = (
        rarities.filter(F.col("signal").isin(*features))
        .groupBy(F.col("context").alias(context))
        .agg(
            *(
                F.map_from_entries(F.expr(entries.format(name))).alias(name)
                for name in features
            )
        )
    )
    # Feature values can be null but map keys cannot, so each key is wrapped in an array.
    signals = {
        name: F.expr(f"nvl({name}[array(string({c}))], 0)")
        for name, c in features.items()
    }
    return lookup(transactions, maps, [context], "left", nulls_match=True).withColumns(
        signals
    )


def _find_rare_feature_values(transactions: DataFrame) -> DataFrame:
    """Return the `rarity` of each uncommon feature value (`trait`) per `signal` and `context`.

    Each value's count is first increased by two standard errors to avoid false positives from
    sampling noise or contexts with little history.
    """
    stack_args = (
        f"'{name}', {context}, string({col})"
        for name, (context, col) in SIGNALS.items()
    )
    histograms = (
        transactions.selectExpr(
            f"stack({len(SIGNALS)}, {', '.join(stack_args)}) AS (signal, context, trait)"
        )
        .groupBy("signal", "context", "trait")
        .count()
    )
    return (
        with_group_totals(
            histograms, ["signal", "context"], F.max("count").alias("usual")
        )
        .withColumn("rarity", F.expr("ln(usual / (count + 2 * sqrt(count)))"))
        .filter("rarity > 0")
    )
