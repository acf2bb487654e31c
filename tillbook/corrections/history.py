"""Transaction version history and the impact of corrections on the daily summary."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.corrections.entries import (
    ENTRY_ORDER,
    corrections_to_entries,
    correction_rejection_reason,
    get_latest_record_entries,
    get_latest_corrections,
    records_to_entries,
)
from tillbook.functions.money import sum_amounts
from tillbook.operators.cleaning import enrich, filter_finite_amounts
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import with_running_values
from tillbook.operators.selection import max_row_per_key
from tillbook.schema import CLEAN_COLUMNS, FIELDS, SUMMARY_KEYS
from tillbook.workspace import checkpoint

_AUDITED_COLUMNS = (
    "customer_id",
    "event_date",
    "country",
    "status",
    "quantity",
    "net_amount",
)


def build_version_history(transactions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with the validity interval of each transaction version.

    A void closes the previous version without creating a new one.
    """
    columns = ("transaction_id", *ENTRY_ORDER, "voided", *_AUDITED_COLUMNS)
    changes = corrections_to_entries(corrections).select(*columns).distinct()
    corrected_ids = changes.selectExpr("transaction_id", "true AS corrected").distinct()
    records = get_latest_record_entries(transactions).select(*columns)
    records = checkpoint(records.join(corrected_ids, "transaction_id", "left"))

    # Most transactions are never corrected, so they can skip the sort.
    uncorrected = records.filter("corrected IS NULL").withColumn("version_no", F.lit(1))
    entries = records.filter("corrected").select(*columns).unionByName(changes)
    ordered = with_running_values(
        entries.withColumn("versions", F.expr("int(NOT voided)")),
        ["transaction_id"],
        ENTRY_ORDER,
        summed=["versions"],
        followed=["effective_at"],
    )
    versions = ordered.filter("NOT voided").withColumn(
        "version_no", F.expr("int(running_versions)")
    )
    return versions.unionByName(uncorrected, allowMissingColumns=True).selectExpr(
        "transaction_id",
        "version_no",
        "correction_id",
        "effective_at AS valid_from",
        "next_effective_at AS valid_to",
        "next_effective_at IS NULL AS is_current",
        *_AUDITED_COLUMNS,
    )


def transactions_as_of(
    transactions: DataFrame, corrections: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot from records and corrections effective before `as_of`."""
    entries = records_to_entries(transactions).unionByName(
        corrections_to_entries(corrections)
    )
    prior_entries = entries.filter(F.col("effective_at") < as_of).select(
        *FIELDS, *ENTRY_ORDER, "voided"
    )
    latest = max_row_per_key(prior_entries, ["transaction_id"], ENTRY_ORDER)
    return enrich(latest.filter("NOT voided")).select(*CLEAN_COLUMNS)


def classify_corrections(transactions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Report the outcome of each distinct correction, since merges silently skip invalid ones.

    For an invalid correction, `outcome` is the rejection reason. For a valid one it is "in_force",
    or "later_correction" or "later_delivery" depending on what superseded it.
    """
    entries = records_to_entries(transactions).unionByName(
        corrections_to_entries(corrections)
    )
    transaction_states = entries.groupBy("transaction_id").agg(
        F.max_by("correction_id", F.struct(*ENTRY_ORDER)).alias("in_force"),
        F.count("correction_id").alias("corrections"),
    )
    outcome = (
        F.when(F.col("in_force").isNull(), "later_delivery")
        .when(F.col("in_force") == F.col("correction_id"), "in_force")
        .otherwise("later_correction")
    )
    columns = ("correction_id", "corrected_at", "change_type", "transaction_id")
    validated = checkpoint(
        corrections.select(
            *columns, correction_rejection_reason().alias("outcome")
        ).distinct()
    )
    corrected = transaction_states.filter("corrections > 0")
    valid_corrections = lookup(
        validated.filter("outcome IS NULL"), corrected, ["transaction_id"]
    )
    return validated.filter("outcome IS NOT NULL").union(
        valid_corrections.select(*columns, outcome)
    )


def compute_summary_changes(
    transactions: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the summary groups whose count, units or net revenue are changed by corrections."""
    joined = _pack_entries(get_latest_record_entries(transactions), "delivered").join(
        _pack_entries(get_latest_corrections(corrections), "corrected"),
        "transaction_id",
        "full",
    )
    is_superseded = F.expr(
        "corrected IS NOT NULL AND (delivered IS NULL OR corrected > delivered)"
    )
    entries = (
        joined.withColumn("overruled", is_superseded)
        .selectExpr(
            "inline(array("
            "struct(delivered AS entry, true AS before, NOT overruled AS after),"
            " struct(corrected AS entry, false AS before, overruled AS after)))"
        )
        .select("entry.*", "before", "after")
        .filter("NOT voided")
    )
    metrics = {
        "count": F.count_if,
        "units": lambda condition: F.sum(
            F.when(condition, F.col("quantity")).otherwise(0)
        ),
        "net": lambda condition: sum_amounts(where=condition),
    }
    aggregates = {
        f"{name}_{snapshot}": agg_fn(F.col(snapshot))
        for name, agg_fn in metrics.items()
        for snapshot in ("before", "after")
    }
    return (
        filter_finite_amounts(entries)
        .groupBy(*SUMMARY_KEYS)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .filter(" OR ".join(f"{name}_before != {name}_after" for name in metrics))
        .select(*SUMMARY_KEYS, _change_kind().alias("change_kind"), *aggregates)
    )


def _pack_entries(entries: DataFrame, column_name: str) -> DataFrame:
    """Pack each entry into a struct that sorts by `ENTRY_ORDER`."""
    measures = ("quantity", "gross_amount", "net_amount")
    entry = F.struct(*ENTRY_ORDER, "voided", *SUMMARY_KEYS, *measures)
    return entries.select("transaction_id", entry.alias(column_name))


def _change_kind() -> Column:
    is_added = F.col("count_before") == 0
    is_removed = F.col("count_after") == 0
    return F.when(is_added, "added").when(is_removed, "removed").otherwise("changed")
