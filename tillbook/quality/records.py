"""Record-level data quality checks: rule violations, column profiles, ID gaps and duplicates."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import is_finite
from tillbook.functions.rules import (
    DATE_PATTERN,
    VALIDATION_RULES,
    TIME_PATTERN,
    passes_rules,
    violates_rule,
)
from tillbook.functions.times import utc_date
from tillbook.operators.cleaning import amount_columns
from tillbook.schema import CLEAN_COLUMNS, FIELD_TYPES, FIELDS

_SERIAL_DIGITS = 10

# Timestamp formats that can be parsed unambiguously.
_RECOVERABLE_TIMESTAMP_PATTERN = (
    rf"^{DATE_PATTERN}[T ]{TIME_PATTERN}(?:\.\d{{1,9}})?(?:Z|[+-]\d\d:[0-5]\d)?\z"
)


def count_rule_violations(records: DataFrame) -> DataFrame:
    """Count, per delivery date and rule, the records that fail it and those that fail only it."""
    # Six pass/fail flags give at most 64 combinations per day, so aggregate before unpivoting.
    combination_counts = records.groupBy(
        utc_date("received_at").alias("received_date"),
        *(violates_rule(rule).cast("int").alias(rule) for rule in VALIDATION_RULES),
    ).count()
    return (
        combination_counts.withColumn("faults", F.expr(" + ".join(VALIDATION_RULES)))
        .unpivot(
            ["received_date", "count", "faults"],
            list(VALIDATION_RULES),
            "rule_name",
            "broken",
        )
        .groupBy("received_date", "rule_name")
        .agg(
            F.sum("count").alias("records"),
            F.expr("sum(count * broken) AS failed"),
            F.expr("sum(if(faults = 1, count * broken, 0)) AS failed_alone"),
        )
        .withColumn("failure_rate", F.expr("failed / records"))
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Return one row per feed field with its null, exact distinct, range and padding statistics."""
    unpivoted = records.select(
        F.inline(F.array(*(_build_profile_struct(name, name) for name in FIELDS)))
    )
    # Zero-count placeholders ensure that every field gets a row even when the input is empty.
    placeholders = F.inline(
        F.array(*(_build_profile_struct(name, "NULL") for name in FIELDS))
    )
    value_counts = (
        unpivoted.groupBy("column_name", "is_text", "text", "number")
        .count()
        .unionByName(
            records.sparkSession.range(1).select(placeholders, F.lit(0).alias("count"))
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_text, text = F.col("is_text"), F.col("text")
    is_null = F.expr("text IS NULL AND number IS NULL")
    is_padded = text.startswith(" ") | text.endswith(" ")
    finite_number = F.when(is_finite("number"), F.col("number"))
    profile = value_counts.groupBy("column_name", "is_text").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.length(text)).alias("max_length"),
        F.when(is_text, count_rows_where(is_padded)).alias("padded_count"),
        F.min(finite_number).alias("min_value"),
        F.max(finite_number).alias("max_value"),
        F.when(~is_text, count_rows_where(~is_finite("number"))).alias(
            "non_finite_count"
        ),
    )
    return profile.drop("is_text")


def _build_profile_struct(field: str, value_expr: str) -> Column:
    is_text = FIELD_TYPES[field] == "string"
    text_expr, number_expr = (value_expr, "NULL") if is_text else ("NULL", value_expr)
    return F.expr(
        f"struct('{field}' AS column_name, {is_text} AS is_text,"
        f" string({text_expr}) AS text, double({number_expr}) AS number)"
    )


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Find IDs shared by multiple valid records, flagging those whose records differ in a field."""
    versions = transactions.groupBy(*FIELDS).agg(
        F.count("*").alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    id_stats = versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        (F.count("*") > 1).alias("conflicting"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )
    return id_stats.filter("copies > 1")


def find_id_gaps(records: DataFrame) -> DataFrame:
    """Find the ranges of missing serial numbers between the lowest and highest received.

    Gaps are detected within blocks of 100,000 numbers and then between blocks. There are at most
    100,000 blocks, so no window partition has more than 100,000 rows to sort.
    """
    records_with_serial = records.filter(
        F.col("transaction_id").rlike(rf"^T\d{{{_SERIAL_DIGITS}}}\z")
    )
    serials = records_with_serial.selectExpr(
        "try_cast(substr(transaction_id, 2) AS bigint) AS low"
    ).distinct()
    id_ranges = serials.withColumn("high", F.col("low"))
    gaps = []
    for block_size in (10 ** (_SERIAL_DIGITS // 2), 10**_SERIAL_DIGITS):
        id_ranges = id_ranges.withColumn("block", F.expr(f"low div {block_size}"))
        previous_high = F.lag("high").over(Window.partitionBy("block").orderBy("low"))
        gaps.append(
            id_ranges.select(previous_high + 1, F.col("low") - 1).toDF(
                "gap_start", "gap_end"
            )
        )
        id_ranges = id_ranges.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        reduce(DataFrame.unionByName, gaps)
        .withColumn("missing_count", F.expr("gap_end - gap_start + 1"))
        .filter("missing_count > 0")
    )


def recover_timestamps(records: DataFrame) -> DataFrame:
    """Recover and clean records rejected only for a nonstandard but unambiguous timestamp format.

    Accepts space padding, a space in place of `T`, fractional seconds and a zone offset, and never
    guesses a format. Fractional seconds are truncated, and timestamps without a zone are UTC.
    """
    other_rules = [rule for rule in VALIDATION_RULES if rule != "bad_timestamp"]
    trimmed_ts = F.trim("event_ts")
    zone_offset = F.coalesce(
        F.regexp_substr(trimmed_ts, F.lit(r"[+-]\d\d:\d\d\z")), F.lit("Z")
    )
    # try_cast returns null for invalid dates and offsets beyond 18 hours.
    event_time = F.concat(F.substring(trimmed_ts, 1, 19), zone_offset).try_cast(
        "timestamp_ltz"
    )
    return (
        records.filter(
            passes_rules(*other_rules)
            & violates_rule("bad_timestamp")
            & trimmed_ts.rlike(_RECOVERABLE_TIMESTAMP_PATTERN)
        )
        .withColumn("event_time", event_time)
        .filter("event_time IS NOT NULL")
        .withColumns({"event_date": utc_date("event_time")} | amount_columns())
        .select(*CLEAN_COLUMNS)
    )
