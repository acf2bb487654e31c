"""Tests for the models: holdout accuracy, data leakage, and sparse or edge-case input."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_cleaned_df,
    make_df,
    make_record,
    to_tuples,
)
from tillbook.corrections.entries import latest_transactions
from tillbook.models import queries
from tillbook.models.forecast import forecast_revenue
from tillbook.models.queries import CUTOFF
from tillbook.models.recommendations import recommend_products
from tillbook.models.refunds import predict_refund_risk
from tillbook.models.retention import predict_repeat_purchases
from tillbook.models.segments import segment_customers
from tillbook.models.unusual import rank_for_review, score_transactions
from tillbook.operators import joins
from tillbook.sources.tables import read_valid_transactions

AFTER_CUTOFF = "2024-04-01T00:00:00"


@pytest.fixture(scope="module")
def transactions(spark, data_dir):
    return read_valid_transactions(spark, f"{data_dir}/sf0.01")


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_refund_risk_beats_constant_baseline_without_label_leakage(transactions):
    sales = latest_transactions(transactions)
    result = predict_refund_risk(sales, CUTOFF)
    scored = result.predictions.toPandas()
    assert result.model == pytest.approx(
        log_loss(scored.refunded, scored.refund_probability)
    )
    assert result.model <= 0.97 * result.baseline

    flipped_status = F.when(
        (F.col("event_date") >= CUTOFF) & (F.col("status") == "completed"), "refunded"
    )
    flipped_result = predict_refund_risk(
        sales.withColumn("status", flipped_status.otherwise(F.col("status"))), CUTOFF
    )
    predictions = [
        backtest.predictions.drop("refunded") for backtest in (flipped_result, result)
    ]
    assert_same_rows(*predictions, tolerance=1e-6)


@pytest.mark.parametrize("statuses", [[], ["refunded"], ["refunded", "completed"]])
def test_refund_probability_is_between_0_and_1_with_sparse_data_and_unseen_categories(
    spark, statuses
):
    rows = [
        make_record(status=status, payment_method=status) for status in statuses
    ] + [
        make_record(
            event_ts=AFTER_CUTOFF, product_category=None, payment_method="unseen"
        ),
        make_record(event_ts=AFTER_CUTOFF, status="pending"),
    ]
    (prediction,) = predict_refund_risk(
        make_cleaned_df(spark, rows), CUTOFF
    ).predictions.collect()
    assert 0 < prediction.refund_probability < 1


def test_repeat_purchase_model_beats_constant_baseline_without_data_leakage(
    transactions,
):
    result = predict_repeat_purchases(transactions, CUTOFF)
    scored = result.predictions.toPandas()
    assert result.model == pytest.approx(
        log_loss(scored.bought_again, scored.repeat_probability)
    )
    base_rate = scored.bought_again.mean()
    assert result.baseline == pytest.approx(log_loss(scored.bought_again, base_rate))
    assert result.model <= 0.9 * result.baseline

    history_only_predictions = predict_repeat_purchases(
        transactions.where(F.col("event_date") < CUTOFF), CUTOFF
    ).predictions
    assert_same_rows(
        history_only_predictions.drop("bought_again"),
        result.predictions.drop("bought_again"),
        1e-6,
    )


def test_repeat_purchase_label_uses_30_day_window_from_cutoff(spark):
    purchase_dates = {
        "a": ["03-31", "03-31", "04-30"],
        "b": ["01-01", "03-22", "05-01"],
        "new": ["04-01"],
    }
    rows = [
        make_record(customer_id=customer, event_ts=f"2024-{day}T23:59:59")
        for customer, days in purchase_dates.items()
        for day in days
    ]
    scored = predict_repeat_purchases(make_cleaned_df(spark, rows), CUTOFF).predictions
    assert_same_rows(
        scored.drop("repeat_probability"), [("a", 1, 1, True), ("b", 10, 2, False)]
    )


def test_forecast_beats_flat_baseline(spark, data_dir):
    forecast = queries.revenue_forecast(spark, f"{data_dir}/sf0.1").toPandas()
    assert set(forecast.groupby("region").forecast_date.nunique()) == {28}
    error = (forecast.forecast_revenue - forecast.actual_revenue).abs().sum()
    assert (
        error <= 0.8 * (forecast.baseline_revenue - forecast.actual_revenue).abs().sum()
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    training_dates = [CUTOFF - timedelta(n) for n in range(1, 36)]
    rows = [
        make_record(event_ts=f"{day}T00:00:00", quantity=day.isoweekday())
        for day in training_dates
    ]
    outliers = ("1970-01-01T00:00:00", "2024-03-20T00:00:00", AFTER_CUTOFF)
    rows += [make_record(event_ts=time, quantity=280) for time in outliers]
    markets = make_df(spark, [("US", "NA"), ("CA", "NA"), ("JP", "APAC")], "markets")
    forecast_dates = [CUTOFF + timedelta(n) for n in range(28)]
    assert_same_rows(
        forecast_revenue(make_cleaned_df(spark, rows), markets, CUTOFF),
        [
            ("NA", day, 2800.0 * (day == CUTOFF), 140.0, 10.0 * day.isoweekday())
            for day in forecast_dates
        ]
        + [("APAC", day, 0.0, 0.0, 0.0) for day in forecast_dates],
    )


def test_forecast_weights_full_history_by_half_life(spark):
    # Monday revenue is 50 for forty weeks, then 10 like every other day for the last twenty weeks.
    ages = range(1, 7 * 60)
    rows = [
        make_record(event_ts=f"{CUTOFF - timedelta(age)}T00:00:00", quantity=quantity)
        for age in ages
        for quantity in [5 if age % 7 == 0 and age > 140 else 1]
    ]
    sales = make_cleaned_df(spark, rows)
    markets = make_df(spark, [("US", "NA")], "markets")
    for half_life_days, expected_revenue in ((56, 10), (10_000, 50)):
        (row,) = forecast_revenue(sales, markets, CUTOFF, 1, half_life_days).collect()
        assert row.forecast_revenue == expected_revenue


def test_outage_days_are_estimated_from_same_weekday(spark, data_dir):
    final_counts = (
        read_valid_transactions(spark, f"{data_dir}/sf0.1")
        .groupBy("event_date")
        .count()
    )
    estimates = queries.open_day_estimates(
        spark, f"{data_dir}/sf0.1", date(2024, 1, 18)
    )
    daily_counts = (
        estimates.join(final_counts, "event_date").orderBy("event_date").collect()
    )
    assert [row.stalled for row in daily_counts] == [False] * 39 + [True] * 3
    assert all(
        row.expected_count == pytest.approx(row["count"], rel=0.3)
        for row in daily_counts
    )


def test_open_day_estimates_have_lower_error_than_known_counts(spark, data_dir):
    final_counts = (
        read_valid_transactions(spark, f"{data_dir}/sf0.1")
        .groupBy("event_date")
        .count()
    )
    estimates = queries.open_day_estimates(spark, f"{data_dir}/sf0.1")
    daily_counts = estimates.join(final_counts, "event_date").toPandas()
    error = (daily_counts.expected_count - daily_counts["count"]).abs().sum()
    assert error <= 0.5 * (daily_counts.known_count - daily_counts["count"]).abs().sum()


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(spark, data_dir):
    customers = queries.customer_segments(spark, f"{data_dir}/sf0.01").toPandas()
    features = [
        np.log(customers.transaction_count),
        np.log1p(customers.mean_amount),
        customers.mean_discount,
    ]
    points = np.column_stack(features)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(customers.segment) == set(range(5))

    centroids = np.array(
        [points[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == customers.segment) >= 0.95
    assert ((points - centroids[customers.segment]) ** 2).sum() <= 0.5 * (
        points**2
    ).sum()


def test_identical_customers_share_one_segment(spark):
    segments = segment_customers(
        make_cleaned_df(
            spark, [make_record(customer_id=customer) for customer in "abc"]
        )
    )
    assert_same_rows(segments, [(customer, 1, 10.0, 0.0, 0) for customer in "abc"])


def test_constant_discount_does_not_affect_segments(spark):
    def compute_segments(discount):
        rows = [
            make_record(
                customer_id=str(n),
                unit_price=n % 7 * 9 / (1 - discount),
                discount_pct=discount,
            )
            for n in range(200)
            for _ in range(n % 8 + 1)
        ]
        return segment_customers(make_cleaned_df(spark, rows), starts=1).drop(
            "mean_discount"
        )

    assert_same_rows(compute_segments(0.1), compute_segments(0.0))


def test_customer_with_overflowing_total_gets_separate_segment(spark):
    rows = [
        make_record(customer_id="a"),
        *[make_record(customer_id="b", unit_price=1e308)] * 2,
    ]
    assert (
        segment_customers(make_cleaned_df(spark, rows))
        .select("segment")
        .distinct()
        .count()
        == 2
    )


def test_recommends_ten_unpurchased_products_and_beats_popularity_baseline(
    transactions,
):
    history, holdout = defaultdict(set), set()
    purchases = transactions.select("customer_id", "product_id", "event_date").dropna()
    for customer, product, day in to_tuples(purchases):
        if day < CUTOFF:
            history[customer].add(product)
        else:
            holdout.add((customer, product))
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    result = recommend_products(transactions, CUTOFF)
    recommendations = defaultdict(dict)
    for customer, rank, product in to_tuples(result.predictions):
        recommendations[customer][rank] = product
    assert recommendations.keys() == history.keys()

    hits = baseline_hits = 0
    for customer, purchased in history.items():
        candidates = [
            product for product in popular_products if product not in purchased
        ]
        assert sorted(recommendations[customer]) == list(range(1, 11))
        assert len(set(recommendations[customer].values()) & set(candidates)) == 10
        hits += sum(
            (customer, product) in holdout
            for product in recommendations[customer].values()
        )
        baseline_hits += sum(
            (customer, product) in holdout for product in candidates[:10]
        )
    assert (result.model, result.baseline) == (hits, baseline_hits)
    assert hits > baseline_hits


def test_recommendations_are_unchanged_without_broadcast_joins(
    transactions, monkeypatch
):
    expected = recommend_products(transactions, CUTOFF, tastes=3, passes=1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    actual = recommend_products(transactions, CUTOFF, tastes=3, passes=1)
    assert_same_rows(actual.predictions, expected.predictions)
    assert (actual.model, actual.baseline) == (expected.model, expected.baseline)


def test_recommends_remaining_products_when_few_candidates_exist(spark):
    purchased = {"all": "abc", "most": "ab"}
    rows = [
        make_record(customer_id=customer, product_id=item)
        for customer in purchased
        for item in purchased[customer]
    ]
    rows += [
        make_record(product_id=None),
        make_record(product_id="launched later", event_ts=AFTER_CUTOFF),
    ]
    recommendations = recommend_products(
        make_cleaned_df(spark, rows), CUTOFF
    ).predictions
    assert to_tuples(recommendations) == [("most", 1, "c")]


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    rng = random.Random(0)
    rows = [
        make_record(
            transaction_id=str(n), customer_id=f"c{n % 9}", quantity=rng.randint(1, 3)
        )
        for n in range(900)
    ]
    anomalies = {
        "amount_for_product": {"unit_price": 9000.0},
        "discount_for_category": {"discount_pct": 0.9},
        "hour_for_region": {"event_ts": "2024-01-10T03:00:00"},
        "country_for_customer": {"country": None},
        "amount_not_finite": {
            "unit_price": math.nan,
            "product_id": "new",
            "customer_id": "other",
        },
    }
    rows += [
        make_record(transaction_id=reason, **overrides)
        for reason, overrides in anomalies.items()
    ]
    rows.append(
        make_record(transaction_id="first visit", customer_id="new", country="IS")
    )

    scores = score_transactions(make_cleaned_df(spark, rows))
    ranked = rank_for_review(scores).orderBy(F.asc_nulls_last("review_rank")).collect()
    flagged_count = sum(row.score > 0 for row in ranked)
    expected_ranks = [
        *range(1, flagged_count + 1),
        *[None] * (len(rows) - flagged_count),
    ]
    assert [row.review_rank for row in ranked] == expected_ranks
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert all(
        row.transaction_id == row.main_reason for row in ranked[: len(anomalies)]
    )
    assert all(row.score < 1 for row in ranked[len(anomalies) :])
    assert [row.transaction_id for row in ranked if row.is_extreme] == [
        "amount_not_finite"
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_review_queue_is_populated_at_each_scale_with_non_finite_amounts_first(
    spark, data_dir, scale
):
    rows = queries.unusual_transaction_scores(spark, f"{data_dir}/{scale}").collect()
    assert sum(row.review_rank is not None for row in rows) > 50
    non_finite_ranks = sorted(
        row.review_rank for row in rows if not math.isfinite(row.net_amount)
    )
    assert non_finite_ranks == list(range(1, len(non_finite_ranks) + 1))
