"""Reference data checks and normalization for the labels of valid records."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import event_month
from tillbook.operators.dates import join_previous_month
from tillbook.operators.joins import (
    broadcast_if_small,
    lookup_materialized,
    with_group_totals,
)
from tillbook.workspace import checkpoint

LABELS = (
    "region",
    "country",
    "product_id",
    "product_category",
    "payment_method",
    "status",
)


def find_label_mismatches(
    transactions: DataFrame, markets: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report countries and products that are missing from the reference data or mislabeled."""
    label_checks = F.array(
        _build_mismatch_struct("country", "region", "unknown_country", "wrong_region"),
        _build_mismatch_struct(
            "product_id", "product_category", "unknown_product", "wrong_category"
        ),
    )
    return (
        _with_reference_labels(transactions, markets, catalog)
        .select("event_date", F.inline(label_checks))
        .filter("(found_label = expected_label) IS NOT TRUE")
        .groupBy("problem", "code", "found_label", "expected_label")
        .agg(
            F.count("*").alias("transaction_count"),
            F.min("event_date").alias("first_event_date"),
            F.max("event_date").alias("last_event_date"),
        )
    )


def conform_labels(
    transactions: DataFrame, markets: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Trim labels, normalize ASCII case, and use the reference region and category if available."""
    to_upper = dict.fromkeys(
        ("region", "country", "product_id"), (ascii_lowercase, ascii_uppercase)
    )
    to_lower = dict.fromkeys(
        ("product_category", "status"), (ascii_uppercase, ascii_lowercase)
    )
    normalized_cols = {
        name: _normalize_label(name, *alphabets)
        for name, alphabets in (to_upper | to_lower).items()
    }
    reference_cols = {
        name: F.coalesce(f"listed_{name}", name)
        for name in ("region", "product_category")
    }
    return (
        _with_reference_labels(
            transactions.withColumns(normalized_cols), markets, catalog
        )
        .withColumns(reference_cols)
        .select(*transactions.columns)
    )


def find_customer_id_variants(transactions: DataFrame) -> DataFrame:
    """Find customer IDs that differ from the canonical ID only in ASCII case or space padding.

    The summary counts each variant as a separate customer. The canonical ID is the most frequent
    variant, with ties going to the one that sorts first.
    """
    normalized_id = _normalize_label(
        "customer_id", ascii_lowercase, ascii_uppercase
    ).alias("tidy_id")
    variants = checkpoint(
        transactions.groupBy("customer_id").count().select("*", normalized_id)
    )
    canonical_ids = variants.groupBy("tidy_id").agg(
        F.expr("min_by(customer_id, struct(-count, customer_id)) AS usual_id"),
        F.max("count").alias("usual_count"),
        F.count("*").alias("spellings"),
    )
    return (
        variants.join(
            broadcast_if_small(canonical_ids.filter("spellings > 1")), "tidy_id"
        )
        .filter("customer_id != usual_id")
        .selectExpr(
            "customer_id", "count AS transaction_count", "usual_id", "usual_count"
        )
    )


def compute_label_drift(
    transactions: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Compute each label's month-over-month distribution drift as total variation distance."""
    counts = (
        transactions.select(event_month(), *labels)
        .unpivot("event_month", list(labels), "column_name", "value")
        .groupBy("column_name", "event_month", "value")
        .count()
    )
    group_keys = ["column_name", "event_month"]
    shares = with_group_totals(counts, group_keys, F.sum("count").alias("month_count"))
    shares = shares.withColumn("share", F.expr("count / month_count"))
    return (
        join_previous_month(shares, ["column_name", "value"], ["share"])
        .groupBy(*group_keys)
        .agg(
            F.expr(
                "least(sum(abs(nvl(share, 0) - nvl(previous_share, 0))) / 2, 1) AS distance"
            ),
            F.expr("count_if(previous_share IS NULL) AS new_values"),
            F.expr("count_if(share IS NULL) AS vanished_values"),
            F.expr("count(share) > 0 AND count(previous_share) > 0 AS comparable"),
        )
        .filter("comparable")
        .drop("comparable")
    )


def _with_reference_labels(
    df: DataFrame, markets: DataFrame, catalog: DataFrame
) -> DataFrame:
    regions = markets.selectExpr("country", "region AS listed_region")
    categories = catalog.selectExpr(
        "product_id", "product_category AS listed_product_category"
    )
    with_region = lookup_materialized(df, regions, ["country"], "left")
    return lookup_materialized(with_region, categories, ["product_id"], "left")


def _build_mismatch_struct(
    key_col: str, label_col: str, unknown_reason: str, mismatch_reason: str
) -> Column:
    return F.expr(
        f"struct(if(listed_{label_col} IS NULL, '{unknown_reason}', '{mismatch_reason}') AS problem,"
        f" {key_col} AS code, {label_col} AS found_label, listed_{label_col} AS expected_label)"
    )


def _normalize_label(label_col: str, from_chars: str, to_chars: str) -> Column:
    trimmed = F.trim(label_col)
    return F.when(trimmed != "", F.translate(trimmed, from_chars, to_chars))
