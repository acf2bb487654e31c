"""Schemas for the transaction feed and the daily summary."""


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column name to data type."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


# The twelve fields of a feed record, in file order.
FIELD_TYPES = {
    "transaction_id": "string",
    "customer_id": "string",
    "event_ts": "string",
    "region": "string",
    "country": "string",
    "product_id": "string",
    "product_category": "string",
    "quantity": "int",
    "unit_price": "double",
    "discount_pct": "double",
    "payment_method": "string",
    "status": "string",
}
FIELDS = tuple(FIELD_TYPES)
HEADER = ",".join(FIELDS)

# Parsed records have an extra column that holds the raw line if it was malformed.
CORRUPT_RECORD = "_corrupt_record"
RECORD_TYPES = FIELD_TYPES | {CORRUPT_RECORD: "string"}

# Valid records have four additional derived columns.
CLEAN_TYPES = FIELD_TYPES | {
    "event_time": "timestamp",
    "event_date": "date",
    "gross_amount": "double",
    "net_amount": "double",
}
CLEAN_COLUMNS = tuple(CLEAN_TYPES)

# The daily summary has five grouping keys and five metrics.
SUMMARY_KEY_TYPES = {
    "event_date": "date",
    "region": "string",
    "country": "string",
    "product_category": "string",
    "status": "string",
}
SUMMARY_TYPES = SUMMARY_KEY_TYPES | {
    "transaction_count": "bigint",
    "unique_customers": "bigint",
    "units_sold": "bigint",
    "gross_revenue": "double",
    "net_revenue": "double",
}
SUMMARY_KEYS = tuple(SUMMARY_KEY_TYPES)
SUMMARY_METRICS = tuple(name for name in SUMMARY_TYPES if name not in SUMMARY_KEYS)
