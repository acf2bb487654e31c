"""Tests for validation rules, derived columns and monetary totals."""

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import (
    assert_same_rows,
    make_cleaned_df,
    make_df,
    make_record,
    to_tuples,
)
from tillbook import summarize_transactions
from tillbook.functions.money import round_to_cents
from tillbook.functions.rules import first_violation

# Each case overrides one field of a valid record: (column, value, expected violation or None).
VALIDATION_CASES = [
    ("_corrupt_record", "a,b", "malformed"),
    ("transaction_id", None, "missing_required"),
    ("customer_id", None, "missing_required"),
    ("customer_id", " ", None),
    ("event_ts", None, "missing_required"),
    ("region", None, None),
    ("status", "anything", None),
    ("quantity", 0, "bad_quantity"),
    ("quantity", None, "bad_quantity"),
    ("quantity", 2**31 - 1, None),
    ("unit_price", -0.01, "bad_price"),
    ("unit_price", None, "bad_price"),
    ("unit_price", -math.inf, "bad_price"),
    ("unit_price", 0.0, None),
    ("unit_price", math.nan, None),
    ("unit_price", math.inf, None),
    ("discount_pct", -0.01, "bad_discount"),
    ("discount_pct", 1.01, "bad_discount"),
    ("discount_pct", math.nan, "bad_discount"),
    ("discount_pct", None, "bad_discount"),
    ("discount_pct", 1.0, None),
    ("event_ts", "2024-02-29T23:59:59", None),
    ("event_ts", "2023-02-29T00:00:00", "bad_timestamp"),
    ("event_ts", "2024-05-01T24:00:00", "bad_timestamp"),
    ("event_ts", "2024-05-01T23:59:60", "bad_timestamp"),
    ("event_ts", "2024-05-01T00:00:00Z", "bad_timestamp"),
    ("event_ts", "2024-05-01T00:00:00.123", "bad_timestamp"),
    ("event_ts", "2024-05-01T00:00:00\n", "bad_timestamp"),
    ("event_ts", " 2024-05-01T00:00:00", "bad_timestamp"),
    ("event_ts", "2024-05-01 00:00:00", "bad_timestamp"),
    ("event_ts", "2024-05-01T00:00:0Z", "bad_timestamp"),
    ("event_ts", "+024-05-01T00:00:00", "bad_timestamp"),
    ("event_ts", "2024-5-1T0:0:0", "bad_timestamp"),
    ("event_ts", "2024-05-01", "bad_timestamp"),
    ("event_ts", "", "bad_timestamp"),
]


def half_up(number):
    return float(Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_validation_rules_at_boundary_values(spark):
    rows = [
        make_record(product_id=str(n), **{case[0]: case[1]})
        for n, case in enumerate(VALIDATION_CASES)
    ]
    violations = dict(
        to_tuples(make_df(spark, rows).select("product_id", first_violation()))
    )
    assert [
        (*case[:2], violations[str(n)]) for n, case in enumerate(VALIDATION_CASES)
    ] == VALIDATION_CASES
    valid_ids = {row.product_id for row in make_cleaned_df(spark, rows).collect()}
    assert valid_ids == {
        case_id for case_id, violation in violations.items() if violation is None
    }


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_timestamps_parse_as_utc_even_in_session_dst_gap(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    rows = [
        make_record(event_ts="2024-03-10T02:30:00"),
        make_record(event_ts="1969-12-31T23:59:59"),
    ]
    assert to_tuples(
        make_cleaned_df(spark, rows).select("event_time", "event_date")
    ) == [
        (datetime(2024, 3, 10, 2, 30), date(2024, 3, 10)),
        (datetime(1969, 12, 31, 23, 59, 59), date(1969, 12, 31)),
    ]


def test_net_amounts_use_decimal_half_up_rounding(spark):
    rng = random.Random(0)
    cases = [(1, 1.005, 0.0), (1, 2.675, 0.0), (3, 5.0, 1.0)]
    cases += [
        (
            rng.randint(1, 9),
            rng.randrange(100_000) / 1000,
            rng.choice([0, 0.05, 0.125, 0.5]),
        )
        for _ in range(3000)
    ]
    rows = [
        make_record(quantity=qty, unit_price=price, discount_pct=discount)
        for qty, price, discount in cases
    ]
    expected = [
        (qty * price, half_up(qty * price * (1 - discount)))
        for qty, price, discount in cases
    ]
    assert (
        to_tuples(make_cleaned_df(spark, rows).select("gross_amount", "net_amount"))
        == expected
    )


def test_rounding_matches_decimal_near_half_cents_across_magnitudes(spark):
    rng = random.Random(2)
    midpoints = [
        (rng.randrange(10**digits) + 0.5) / 100
        for digits in range(17)
        for _ in range(200)
    ]
    amounts = [
        midpoint + offset
        for midpoint in midpoints
        for offset in (0, -9e-6, 9e-6, -1.1e-5, 1.1e-5)
    ]
    amounts += [
        math.nextafter(midpoint, toward)
        for midpoint in midpoints
        for toward in (0, math.inf)
    ]
    amounts += [-amount for amount in amounts]
    df = make_df(spark, zip(amounts), "amount double")
    assert to_tuples(df.select(round_to_cents(df.amount))) == [
        (half_up(n),) for n in amounts
    ]


def test_non_finite_amounts_and_large_quantities_propagate_to_group_totals(spark):
    rows = [make_record(status=status) for status in "abc"] + [
        make_record(status="a", unit_price=math.nan),
        make_record(status="b", unit_price=math.inf),
        make_record(
            status="c", unit_price=math.inf, discount_pct=1.0, quantity=2**31 - 1
        ),
    ]
    summary_df = summarize_transactions(make_cleaned_df(spark, rows))
    assert_same_rows(
        summary_df.select("status", "units_sold", "gross_revenue", "net_revenue"),
        [
            ("a", 2, math.nan, math.nan),
            ("b", 2, math.inf, math.inf),
            ("c", 2**31, math.inf, math.nan),
        ],
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_totals_match_exact_sum_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    prices = {
        str(group): [rng.randrange(2000) / 200 for _ in range(30)]
        for group in range(200)
    }
    prices["lopsided"] = [4e12] + [0.01] * 3000
    rows = [
        make_record(status=group, unit_price=price, customer_id=rng.choice("abc"))
        for group, values in prices.items()
        for price in values
    ]
    summary_df = summarize_transactions(
        make_cleaned_df(spark, rows).repartition(partitions)
    )
    assert_same_rows(
        summary_df.select("status", "gross_revenue", "net_revenue"),
        [
            (
                group,
                half_up(math.fsum(values)),
                half_up(math.fsum(map(half_up, values))),
            )
            for group, values in prices.items()
        ],
    )
