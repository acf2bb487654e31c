"""The six validation rules that a feed record must pass."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Maps each rule name, in reporting order, to the SQL predicate that a valid record must satisfy.
# A predicate that evaluates to null counts as a violation. Spark orders NaN above all numbers,
# so a NaN price passes and a NaN discount fails. Timestamps are validated with a regex and a cast,
# which, unlike a datetime format, are independent of the session time zone and parser policy.
VALIDATION_RULES = {
    "malformed": "_corrupt_record IS NULL",
    "missing_required": (
        "transaction_id IS NOT NULL AND customer_id IS NOT NULL AND event_ts IS NOT NULL"
    ),
    "bad_quantity": "quantity > 0",
    "bad_price": "unit_price >= 0",
    "bad_discount": "discount_pct >= 0 AND discount_pct <= 1",
    "bad_timestamp": (
        rf"event_ts IS NULL OR (event_ts RLIKE r'^{DATE_PATTERN}T{TIME_PATTERN}\z'"
        " AND try_cast(event_ts AS date) IS NOT NULL)"
    ),
}


def passes_rules(*rules: str) -> Column:
    """Build a filter for records that pass all given rules. It may be null, so don't negate it."""
    return F.expr(" AND ".join(f"({VALIDATION_RULES[rule]})" for rule in rules))


def is_valid() -> Column:
    """Build a filter for records that pass every rule. It supports predicate pushdown."""
    return passes_rules(*VALIDATION_RULES)


def violates_rule(rule: str) -> Column:
    """Check whether a record violates the given rule. The result is never null."""
    return F.expr(f"({VALIDATION_RULES[rule]}) IS NOT TRUE")


def first_violation(rules: Iterable[str] = tuple(VALIDATION_RULES)) -> Column:
    """Return the name of the first rule in `rules` that a record violates, or null if all pass."""
    return F.coalesce(*(F.when(violates_rule(rule), rule) for rule in rules))
