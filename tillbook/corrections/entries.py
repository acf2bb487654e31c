"""Change log entries for a transaction: its delivered record and its corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.rules import VALIDATION_RULES, first_violation
from tillbook.operators.cleaning import enrich
from tillbook.operators.selection import max_row_per_key
from tillbook.schema import CLEAN_COLUMNS, CLEAN_TYPES, FIELDS

ENTRY_TYPES = CLEAN_TYPES | {
    "correction_id": "bigint",
    "effective_at": "timestamp",
    "voided": "boolean",
}

# The order in which entries take effect. A delivered record has a null `correction_id`, so it
# sorts before any correction with the same timestamp.
ENTRY_ORDER = ("effective_at", "correction_id")


def latest_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate to the last received valid record per id, breaking ties by greatest field values."""
    records = transactions.select(*FIELDS, "received_at")
    latest = max_row_per_key(records, ["transaction_id"], ["received_at"])
    return enrich(latest).select(*CLEAN_COLUMNS, "received_at")


def get_latest_record_entries(transactions: DataFrame) -> DataFrame:
    """Return the latest record per transaction id as an entry effective at `received_at`."""
    return records_to_entries(latest_transactions(transactions))


def records_to_entries(transactions: DataFrame) -> DataFrame:
    """Convert every cleaned record to an entry, without deduplicating by id."""
    return transactions.selectExpr(
        *CLEAN_COLUMNS,
        "CAST(NULL AS bigint) AS correction_id",
        "received_at AS effective_at",
        "false AS voided",
    )


def correction_rejection_reason() -> Column:
    """Return the rejection reason, or null for a valid restatement or a void with a transaction id."""
    change_type = F.col("change_type")
    return (
        F.when(
            change_type == "restate",
            first_violation([rule for rule in VALIDATION_RULES if rule != "malformed"]),
        )
        .when(
            change_type == "void",
            F.when(F.col("transaction_id").isNull(), "missing_required"),
        )
        .otherwise("unknown_type")
    )


def corrections_to_entries(corrections: DataFrame) -> DataFrame:
    """Convert valid corrections to entries effective at `corrected_at`."""
    return enrich(
        corrections.filter(correction_rejection_reason().isNull())
    ).selectExpr(
        *CLEAN_COLUMNS,
        "correction_id",
        "corrected_at AS effective_at",
        "change_type = 'void' AS voided",
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction entry for each transaction."""
    return max_row_per_key(
        corrections_to_entries(corrections), ["transaction_id"], ENTRY_ORDER
    )
