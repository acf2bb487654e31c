"""Predict the probability that a customer will make a repeat purchase."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.logistic import BacktestResult, Classifier, log_loss_backtest
from tillbook.workspace import checkpoint

logger = logging.getLogger(__name__)

# Cap the lookback at 120 days so that features are comparable at the training and scoring cutoffs.
FEATURES = {
    "silence": "least(recency_days, 120) / 60",
    "tenure": "least(tenure_days, 120) / 60",
    "visits_30": "ln(1 + days_in_30)",
    "visits_60": "ln(1 + days_in_60)",
    "visits_120": "ln(1 + days_in_120)",
    "visits_missed": "ln(1 + least(recency_days, 120) * days_in_120 / least(tenure_days, 120))",
}


def predict_repeat_purchases(
    transactions: DataFrame, cutoff: date, horizon_days: int = 30
) -> BacktestResult:
    """Predict the purchase probability within the horizon for each customer seen before `cutoff`.

    The model is trained on features as of one horizon before the cutoff, where labels are known.
    The metric is log loss; the baseline predicts the actual repeat rate for every customer.
    """
    visits = checkpoint(transactions.select("customer_id", "event_date").distinct())
    train_df = _build_customer_features(
        visits, cutoff - timedelta(days=horizon_days), horizon_days
    )
    classifier = Classifier(train_df, list(FEATURES), "bought_again")
    scored = classifier.score(
        _build_customer_features(visits, cutoff, horizon_days), "repeat_probability"
    )
    columns = (
        "customer_id",
        "recency_days",
        "active_days",
        "bought_again",
        "repeat_probability",
    )
    result = log_loss_backtest(
        scored.select(*columns), "bought_again", "repeat_probability"
    )
    logger.info(
        "repeat purchases: log loss %.4f, constant baseline %.4f",
        result.model,
        result.baseline,
    )
    return result


def _build_customer_features(
    visits: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build customer features from visits before `as_of_date`, plus the `bought_again` label."""
    return (
        visits.withColumn("age", F.datediff(F.lit(as_of_date), "event_date"))
        .filter(F.col("age") > -horizon_days)
        .groupBy("customer_id")
        .agg(
            F.expr("min(age) FILTER (WHERE age > 0) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr("count_if(age > 0) AS active_days"),
            *(
                F.expr(f"count_if(age BETWEEN 1 AND {n}) AS days_in_{n}")
                for n in (30, 60, 120)
            ),
            F.expr("bool_or(age <= 0) AS bought_again"),
        )
        .filter("active_days > 0")
        .withColumns({name: F.expr(expr) for name, expr in FEATURES.items()})
    )
