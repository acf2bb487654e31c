"""Deterministic sample feed for smoke-testing a cluster. Each record depends only on its ID."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schema import FIELD_TYPES
from tillbook.sources.csv_feed import write_transactions

logger = logging.getLogger(__name__)

DEFAULT_ROW_COUNT = 100_000
MAX_ROWS_PER_TASK = 5_000_000

# The values that sample records cycle through.
MARKETS = (
    ("NA", "US"),
    ("NA", "CA"),
    ("EMEA", "DE"),
    ("EMEA", "FR"),
    ("EMEA", "GB"),
    ("APAC", "JP"),
    ("APAC", "SG"),
    ("LATAM", "BR"),
)
PRODUCTS = (
    ("sku-1001", "hardware", 129.99),
    ("sku-1002", "hardware", 79.50),
    ("sku-2001", "software", 249.00),
    ("sku-2002", "software", 399.00),
    ("sku-3001", "services", 150.00),
    ("sku-3002", "services", 95.00),
)
PAYMENT_METHODS = ("card", "invoice", "wire", "wallet")
STATUSES = ("completed", "completed", "completed", "refunded")
CUSTOMER_COUNT = 5000
FIRST_SALE_TIME = datetime(2026, 5, 1)
SALE_INTERVAL_MINUTES = 11

# Later records fall after the year 9999, which the feed's timestamp format can't represent.
LAST_VALID_RECORD = (datetime.max - FIRST_SALE_TIME) // timedelta(
    minutes=SALE_INTERVAL_MINUTES
) + 1

# The Gregorian calendar repeats itself every 400 years.
_CYCLE_YEARS = 400
_CYCLE_MINUTES = 146_097 * 24 * 60


def generate_transactions(
    spark: SparkSession, row_count: int = DEFAULT_ROW_COUNT
) -> DataFrame:
    """Generate the first `row_count` sample records, cast to the CSV reader's column types."""
    records = generate_sample_records(_record_numbers(spark, row_count))
    return records.select(
        *(F.col(name).cast(dtype) for name, dtype in FIELD_TYPES.items())
    )


def write_sample(
    spark: SparkSession, path: str, row_count: int = DEFAULT_ROW_COUNT
) -> int:
    """Overwrite `path` with sample CSV files (with headers) and return the record count."""
    write_transactions(generate_sample_records(_record_numbers(spark, row_count)), path)
    logger.info("%d sample records written", row_count)
    return row_count


def generate_sample_records(ids_df: DataFrame) -> DataFrame:
    """Generate one sample record per `id`, with prices and discounts as decimals of scale 2."""
    n = F.col("id")
    regions, countries = zip(*MARKETS)
    product_ids, categories, base_prices = zip(*PRODUCTS)
    return ids_df.select(
        _format_padded_id("tx-", n, 6).alias("transaction_id"),
        _format_padded_id("cust-", n % CUSTOMER_COUNT + 1, 5).alias("customer_id"),
        _format_timestamp((n - 1) * SALE_INTERVAL_MINUTES).alias("event_ts"),
        _cycle(regions, n - 1).alias("region"),
        _cycle(countries, n - 1).alias("country"),
        _cycle(product_ids, n).alias("product_id"),
        _cycle(categories, n).alias("product_category"),
        (n % 5 + 1).alias("quantity"),
        (_cycle(base_prices, n) + (n % 19 - 9))
        .cast("decimal(5, 2)")
        .alias("unit_price"),
        (n % 6 / 100).cast("decimal(3, 2)").alias("discount_pct"),
        _cycle(PAYMENT_METHODS, n).alias("payment_method"),
        _cycle(STATUSES, n).alias("status"),
    )


def validate_row_count(row_count: int) -> int:
    """Return `row_count` if it is a positive integer, and raise `ValueError` otherwise."""
    if isinstance(row_count, bool) or not isinstance(row_count, int) or row_count < 1:
        raise ValueError(
            f"the row count must be a positive whole number, not {row_count!r}"
        )
    return row_count


def _record_numbers(spark: SparkSession, row_count: int) -> DataFrame:
    if validate_row_count(row_count) > LAST_VALID_RECORD:
        logger.warning(
            "records beyond number %d will fail validation", LAST_VALID_RECORD
        )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // MAX_ROWS_PER_TASK
    )
    return spark.range(1, row_count + 1, numPartitions=num_partitions)


def _cycle(values: Sequence, index: Column) -> Column:
    return F.get(F.lit(list(values)), (index % len(values)).cast("int"))


def _format_padded_id(prefix: str, number: Column, width: int) -> Column:
    digits = number.cast("string")
    padded = F.when(number < 10**width, F.lpad(digits, width, "0")).otherwise(digits)
    return F.concat(F.lit(prefix), padded)


def _format_timestamp(minutes: Column) -> Column:
    """Format `FIRST_SALE_TIME` plus `minutes` as ISO 8601, with signed expanded years past 9999."""
    cycle_offset = minutes % _CYCLE_MINUTES
    start_ts = F.lit(FIRST_SALE_TIME.isoformat()).cast("timestamp_ntz")
    ts = start_ts + cycle_offset * F.expr("INTERVAL 1 MINUTE")
    # Casting `timestamp_ntz` to string avoids the DST adjustments that `date_format` would apply.
    formatted = F.overlay(ts.cast("string"), F.lit("T"), 11)
    # Add full 400-year cycles to the year only, so results can exceed Spark's timestamp range.
    year = (
        F.year(ts)
        + ((minutes - cycle_offset) / _CYCLE_MINUTES).cast("bigint") * _CYCLE_YEARS
    )
    year_adjusted = F.concat_ws(
        "", F.when(year > 9999, "+"), year, F.substring(formatted, 5, 15)
    )
    return F.when(minutes < _CYCLE_MINUTES, formatted).otherwise(year_adjusted)
