"""Boundary tests for the customer reports, with hand-calculated expected values."""

import math
from datetime import date, datetime

from tests.support import make_sale


def test_session_ends_only_when_gap_exceeds_1800_seconds(expect):
    rows = [
        make_sale(time)
        for time in ("01-10T23:45", "01-10T23:45", "01-11T00:15", "01-11T00:45:01")
    ]
    rows.append(make_sale("01-11T00:30", unit_price=math.nan))
    first_ts = datetime(2024, 1, 10, 23, 45)
    last_ts = datetime(2024, 1, 11, 0, 45, 1)
    expected = [
        ("c1", first_ts, datetime(2024, 1, 11, 0, 15), 3, 2, 3, 30.0),
        ("c1", last_ts, last_ts, 1, 1, 1, 10.0),
    ]
    expect("purchase_sessions", rows, expected)


def test_tier_changes_when_prior_cumulative_share_reaches_80_or_95_percent(expect):
    spending = {"a": 40.0, "B": 40.0, "c": 15.0, "d": 5.0}
    rows = [
        make_sale("01-10", customer_id=customer, unit_price=price)
        for customer, price in spending.items()
    ]
    expected = [
        ("B", 1, 0.4, "A"),
        ("a", 2, 0.8, "A"),
        ("c", 3, 0.95, "B"),
        ("d", 4, 1.0, "C"),
    ]
    columns = "customer_id revenue_rank cumulative_share tier"
    expect("customer_revenue_concentration", rows, expected, columns)


def test_rfm_scores_use_min_rank_for_ties(expect):
    purchases = [
        ("a", "04-01", 1.0),
        ("b", "04-01", 5.0),
        ("c", "04-21", 5.0),
        ("d", "04-21", 5.0),
    ]
    purchases += [
        ("e", "04-30T23:59:59", 4.0),
        ("e", "01-01", 4.0),
        ("a", "05-01", 99.0),
    ]
    rows = [
        make_sale(time, customer_id=customer, unit_price=price)
        for customer, time, price in purchases
    ]
    expected = [
        ("a", 30, 1, 1.0, 1, 1, 1),
        ("b", 30, 1, 5.0, 1, 1, 2),
        ("c", 10, 1, 5.0, 3, 1, 2),
        ("d", 10, 1, 5.0, 3, 1, 2),
        ("e", 1, 2, 8.0, 5, 5, 5),
    ]
    expect("customer_rfm_scores", rows, expected)


def test_lifetime_summary_ignores_null_labels_and_breaks_ties_by_code_point(expect):
    rows = [make_sale("01-01", product_id=None, product_category=None)] * 2
    rows.append(make_sale("01-04", product_category="toys", status="refunded"))
    rows.append(make_sale("03-01", product_category="Wine", status="Refunded"))
    expected = [
        ("c1", datetime(2024, 1, 1), datetime(2024, 3, 1), 4, 1, 3, 1, 40.0, "Wine", 57)
    ]
    expect("customer_lifetime_summary", rows, expected)


def test_cohort_retention_uses_calendar_months(expect):
    rows = [make_sale(day) for day in ("01-31", "02-01", "02-02")]
    rows += [make_sale(day, customer_id="c2") for day in ("01-01", "04-01")]
    monthly_metrics = [(0, 2, 2, 1.0, 20.0), (1, 2, 1, 0.5, 20.0), (3, 2, 1, 0.5, 10.0)]
    expect(
        "cohort_retention",
        rows,
        [(date(2024, 1, 1), *metrics) for metrics in monthly_metrics],
    )


def test_rolling_counts_use_trailing_7_and_30_day_windows(expect):
    counts = {1: (1, 1, 1), 7: (1, 2, 2), 8: (1, 2, 3), 30: (1, 1, 4), 31: (1, 2, 4)}
    rows = [
        make_sale(f"01-{day:02}", customer_id=str(day), region=None) for day in counts
    ] * 2
    expected = [(None, date(2024, 1, day), *values) for day, values in counts.items()]
    expect("rolling_unique_customers", rows, expected)


def test_revenue_movements_are_mutually_exclusive_per_customer_month(expect):
    spending = {
        "up": (1, 1, 3),
        "down": (9, 9, 5),
        "lapsed": (0, 8, 0),
        "back": (7, 0, 16),
    }
    rows = [
        make_sale(f"0{month}-15", customer_id=customer, quantity=units, unit_price=1.0)
        for customer, monthly_units in spending.items()
        for month, units in enumerate(monthly_units, 1)
    ]
    expected = [
        (date(2024, 1, 1), 0.0, 17.0, 0.0, 0.0, 0.0, 0.0, 17.0),
        (date(2024, 2, 1), 17.0, 8.0, 0.0, 0.0, 0.0, 7.0, 18.0),
        (date(2024, 3, 1), 18.0, 0.0, 16.0, 2.0, 4.0, 8.0, 24.0),
    ]
    expect("customer_revenue_movements", rows, expected)
