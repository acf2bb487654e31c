"""Predict the probability that a sale will be refunded."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.logistic import BacktestResult, Classifier, log_loss_backtest
from tillbook.workspace import checkpoint

logger = logging.getLogger(__name__)

# The discount is encoded as a linear term plus 5-percentage-point buckets that capture nonlinear
# effects. All features have low cardinality, so the training data reduces to few distinct rows.
FEATURES = {
    "product_category": "product_category",
    "payment_method": "payment_method",
    "discount": "rint(discount_pct * 20) / 20",
    "discount_band": "string(int(rint(discount_pct * 20)))",
}


def predict_refund_risk(sales: DataFrame, cutoff: date) -> BacktestResult:
    """Train on settled sales before `cutoff` and score those on or after it.

    The metric is log loss; the baseline always predicts the training set's refund rate.
    """
    settled_sales = checkpoint(
        sales.filter(F.col("status").isin("completed", "refunded")).selectExpr(
            "transaction_id",
            "event_date",
            "status = 'refunded' AS refunded",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )
    before_cutoff = F.col("event_date") < cutoff
    classifier = Classifier(
        settled_sales.filter(before_cutoff), list(FEATURES), "refunded"
    )
    scored = classifier.score(
        settled_sales.filter(~before_cutoff), "refund_probability"
    )
    result = log_loss_backtest(
        scored.select("transaction_id", "refunded", "refund_probability"),
        "refunded",
        "refund_probability",
        classifier.base_rate,
    )
    logger.info(
        "refund risk: log loss %.4f, constant baseline %.4f",
        result.model,
        result.baseline,
    )
    return result
