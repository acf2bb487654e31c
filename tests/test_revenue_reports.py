"""Edge cases for the revenue, product and checkout reports, with hand-computed results."""

import math
from datetime import date

from tests.support import make_record, make_sale

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


def test_monthly_report_excludes_non_finite_groups_from_revenue_only(expect):
    rows = [
        make_sale("01-01"),
        make_sale("01-01", country="CA"),
        make_sale("01-02", unit_price=math.inf),
    ]
    expected = [(JAN, "NA", "completed", 2, 3, 3, 20.0, 20.0, 1)]
    expect("monthly_report_from_summary", [*rows, make_sale("04-01")], expected)


def test_rollup_subtotals_count_distinct_customers_and_differ_from_null_groups(expect):
    rows = [make_record(unit_price=1.005), make_record(unit_price=1.005, country=None)]
    per_country = (1, 1, 1, 1.01, 1.01)
    totals = (2, 1, 2, 2.01, 2.02)
    expected = [
        (0, None, None, None, None, *totals),
        (1, JAN, None, None, None, *totals),
    ]
    expected.append((2, JAN, "NA", None, None, *totals))
    for country in ("US", None):
        expected += [
            (3, JAN, "NA", country, None, *per_country),
            (4, JAN, "NA", country, "hardware", *per_country),
        ]
    expect("revenue_rollup", rows, expected)


def test_revenue_trend_windows_use_calendar_days(expect):
    rows = [
        make_sale("01-31", quantity=7),
        make_sale("02-06", quantity=14),
        make_sale("02-07", quantity=21),
    ]
    expected = [
        ("US", date(2024, 1, 31), 70.0, 10.0, 70.0, 0.0, None),
        ("US", date(2024, 2, 6), 140.0, 30.0, 140.0, 0.0, None),
        ("US", date(2024, 2, 7), 210.0, 50.0, 350.0, 70.0, 3.0),
    ]
    expect("revenue_trend", rows, expected)


def test_unrecognized_payment_methods_count_as_other(expect):
    rows = [
        make_record(payment_method=method)
        for method in ("credit", "voucher", "Credit", None, "cash")
    ]
    expected = [(JAN, "US", 10.0, 0.0, 0.0, 0.0, 0.0, 10.0, 30.0, 50.0)]
    expect("payment_method_mix", rows, expected)


def test_discount_band_upper_bounds_are_inclusive(expect):
    rows = [
        make_record(discount_pct=discount)
        for discount in (0, 0, 0.1, 0.11, 0.25, 0.26, 0.99, 1)
    ]
    expected = [
        ("none", 20.0, 0.0, 0.25),
        ("low", 9.0, 1.0, 0.125),
        ("medium", 16.4, 3.6, 0.25),
        ("deep", 7.5, 12.5, 0.25),
        ("free", 0.0, 10.0, 0.125),
    ]
    expect(
        "discount_bands",
        rows,
        expected,
        "band net_revenue discount_given transaction_share",
    )


def test_percentiles_use_linear_interpolation(expect):
    rows = [make_record(quantity=n) for n in (1, 1, 2, 6)] + [make_record(region=None)]
    expected = [("NA", "hardware", 4, 10.0, 10.0, 15.0, 30.0, 58.8, 60.0)]
    expect("amount_percentiles", rows, [*expected, (None, "hardware", 1, *[10.0] * 6)])


def test_refund_rates_count_only_settled_transactions(expect):
    rows = [
        make_record(status=status)
        for status in ("completed", "refunded", "pending", "Refunded")
    ]
    rows += [make_record(product_id=None)] * 2
    expected = [
        (JAN, "p1", 1, 1, 10.0, 10.0, 0.5, 0.25),
        (JAN, None, 2, 0, 20.0, 0.0, 0.0, 0.25),
    ]
    expect("product_refund_rates", rows, expected)


def test_top_products_breaks_ties_by_lowest_product_id(expect):
    rows = [
        make_record(product_id=product)
        for product in (*"abcdefghijkk", None, None, None)
    ]
    expected = [
        (rank, product, 1 + (product == "k"), 1)
        for rank, product in enumerate("kabcdefghi", 1)
    ]
    expect(
        "top_products",
        rows,
        expected,
        "revenue_rank product_id units_sold unique_customers",
    )


def test_price_volume_bridge_values_current_units_at_prior_prices(expect):
    rows = [
        make_sale("01-10", quantity=2),
        make_sale("02-10", quantity=3, unit_price=12.0),
        make_sale("04-10"),
    ]
    rows += [
        make_sale("01-10", product_id=None, quantity=5),
        make_sale("02-10", product_id="new"),
    ]
    expect(
        "price_volume_bridge", rows, [("hardware", FEB, 70.0, 50.0, 30.0, 10.0, 46.0)]
    )


def test_price_variance_compares_every_catalog_product_to_list_price(expect):
    catalog = [("p1", "x", 10.0), ("unsold", "x", 5.0), ("unpriced", "x", None)]
    rows = [make_record(discount_pct=0.5), make_record(unit_price=9.0, quantity=3)]
    rows += [make_record(product_id="unpriced"), make_record(product_id="unlisted")]
    expected = [
        (*catalog[0], 2, 4, 32.0, 40.0, 1, 0.8),
        (*catalog[1], 0, 0, 0.0, 0.0, 0, None),
        (*catalog[2], 1, 1, 10.0, None, None, None),
    ]
    expect("catalog_price_variance", rows, expected, product_catalog=catalog)


def test_prevailing_price_requires_three_rows_and_weekly_majority(expect):
    weekly_prices = {
        "01-01": [4, 4],
        "01-14": [5, 5, 5, 9, 9],
        "01-15": [5, 5, 5, 6, 6, 6],
    }
    weekly_prices |= {"01-22": [5, 5, 5], "01-29": [6, 6, 6], "02-12": [5, 6]}
    rows = [
        make_sale(day, unit_price=price)
        for day, prices in weekly_prices.items()
        for price in prices
    ]
    expected = [
        ("p1", "US", date(2024, 1, 8), date(2024, 1, 29), 5.0, None, 14, 5),
        ("p1", "US", date(2024, 1, 29), None, 6.0, 5.0, 5, 1),
    ]
    expect("product_price_history", rows, expected)


def test_discount_response_is_estimated_within_products(expect):
    cases = [("a", 0.0, 1), ("a", 0.5, 2), ("b", 0.25, 100), ("b", 0.75, 200)]
    rows = [
        make_record(product_id=product, discount_pct=discount, quantity=n)
        for product, discount, n in cases
    ] * 25
    rows += [make_record(product_category="too few")] * 99
    expect("discount_response", rows, [("hardware", 100, 2, math.log(2) / 0.5)])


def test_heavy_hitter_threshold_is_half_a_percent(expect):
    customer_ids = ["five"] * 5 + ["three"] * 3 + [str(n) for n in range(992)]
    rows = [
        make_record(customer_id=customer, product_id=None) for customer in customer_ids
    ]
    expect("heavy_hitters", rows, [("customer_id", "five", 5, 1000)])


def test_product_association_requires_three_shared_checkouts(expect):
    baskets = {"c1": "abc", "c2": "abc", "c3": "abb", "c4": "d"}
    rows = [
        make_record(customer_id=customer, product_id=item)
        for customer in baskets
        for item in baskets[customer]
    ]
    expect("checkout_metrics", rows, [(JAN, "NA", 4, 2.5, 0.75, 100.0, 25.0)])
    expect("products_bought_together", rows, [("a", "b", 3, 3, 3, 4 / 3)])
    expect("frequent_product_sets", rows, [(["a", "b"], 2, 3, 0.75)])
    groups = [("a", "a", 2, 1), ("b", "a", 2, 1), ("c", "c", 1, 0), ("d", "d", 1, 0)]
    expect("product_groups", rows, groups)
