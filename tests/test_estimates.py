"""Compare estimates with exact results on groups large enough for sketches to be approximate."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    make_cleaned_df,
    make_df,
    make_record,
    to_tuples,
)
from tillbook import summarize_transactions
from tillbook.estimates import customers, distributions


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    records = [make_record(customer_id="", region="lone", product_id=None)]
    for _ in range(120_000):
        customer_num = rng.randrange(70_000)
        day = date(2024, 1, 27) + timedelta(rng.choice([0, 0, 0, 1, 2, 9]))
        records.append(
            make_record(
                customer_id=rng.choice(
                    ["reseller", f"c{customer_num}", f"c{customer_num}"]
                ),
                event_ts=f"{day}T01:00:00",
                region=rng.choice(["NA", "NA", "NA", None]),
                product_id=f"p{int(rng.paretovariate(1))}",
                unit_price=round(rng.expovariate(0.01), 2),
            )
        )
    return records


@pytest.fixture(scope="module")
def transactions(spark, rows):
    return make_cleaned_df(spark, rows).repartition(8).checkpoint()


def is_close(estimate, exact, rel_tol=0.05, abs_tol=2):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_approximate_summary_differs_only_in_unique_customer_counts(transactions):
    approx_df = customers.approximate_summary(transactions)
    exact_df = summarize_transactions(transactions)
    assert_same_rows(
        approx_df.drop("approx_unique_customers"), exact_df.drop("unique_customers")
    )
    exact_counts = {row[:5]: row.unique_customers for row in exact_df.collect()}
    for row in approx_df.collect():
        assert 1 <= row.approx_unique_customers <= row.transaction_count
        assert is_close(row.approx_unique_customers, exact_counts[row[:5]])


def test_stored_sketches_roll_up_to_week_month_and_all_time(
    spark, rows, transactions, tmp_path
):
    days, buyers = defaultdict(set), defaultdict(set)
    for row in rows:
        day = date.fromisoformat(row["event_ts"][:10])
        period_starts = {
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
            "all": None,
        }
        for period in period_starts.items():
            days[*period, row["region"]].add(day)
            buyers[*period, row["region"]].add(row["customer_id"])

    customers.write_sketches(transactions, str(tmp_path))
    estimates = to_tuples(
        customers.estimate_customers_per_period(
            customers.read_sketches(spark, str(tmp_path))
        )
    )
    assert_same_rows(
        [row[:4] for row in estimates], [(*key, len(days[key])) for key in days]
    )
    assert all(is_close(row[4], len(buyers[row[:3]])) for row in estimates)


def test_category_overlaps_cover_every_pair_that_has_customers(
    spark, rows, transactions
):
    category_by_product = {
        "p1": "a",
        "p2": "b",
        "p3": "b",
        "p4": "c",
        "p40": "d",
        "never sold": "e",
    }
    buyers = defaultdict(set)
    for row in rows:
        buyers[category_by_product.get(row["product_id"])].add(row["customer_id"])

    catalog = make_df(spark, category_by_product.items(), "product_catalog")
    pairs = sorted(
        to_tuples(customers.estimate_category_overlap(transactions, catalog))
    )
    assert [pair[:2] for pair in pairs] == list(combinations("abcd", 2))
    for a, b, union_size, intersection_size in pairs:
        tolerance = 0.06 * len(buyers[a] | buyers[b])
        assert 0 <= intersection_size <= union_size
        assert abs(union_size - len(buyers[a] | buyers[b])) <= tolerance
        assert abs(intersection_size - len(buyers[a] & buyers[b])) <= tolerance


def test_estimated_percentiles_are_observed_values_within_rank_tolerance(
    rows, transactions
):
    amounts = defaultdict(list)
    for row in rows:
        amounts[row["event_ts"][:10]].append(row["unit_price"])
    estimates = to_tuples(distributions.estimate_daily_percentiles(transactions))
    assert len(estimates) == len(amounts)
    for day, count, *values in estimates:
        sorted_amounts = sorted(amounts[str(day)])
        assert count == len(sorted_amounts)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = (
                rank for rank, amount in enumerate(sorted_amounts, 1) if amount == value
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_heavy_hitters_are_found_among_many_rare_values(rows, transactions):
    expected = [
        (column, value, count, len(rows))
        for column in ("customer_id", "product_id")
        for value, count in Counter(row[column] for row in rows).items()
        if count * 200 >= len(rows)
    ]
    assert_same_rows(distributions.heavy_hitters(transactions), expected)
