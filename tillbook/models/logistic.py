"""Logistic regression training and evaluation, shared by the binary classification models."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.workspace import checkpoint

NUM_HASH_FEATURES = 2**13
MIN_PROBABILITY = 1e-6


class BacktestResult(NamedTuple):
    """A model's predictions, with model and baseline metrics on held-out data."""

    predictions: DataFrame
    model: float
    baseline: float


class Classifier:
    """A logistic regression classifier for a boolean label column.

    String features are hashed, so no category vocabulary is collected, and unseen or null
    categories have no effect. Duplicate training rows are aggregated into one weighted row
    before fitting.
    """

    def __init__(
        self, train_df: DataFrame, features: Sequence[str], label: str
    ) -> None:
        weighted = checkpoint(
            train_df.groupBy(*features, label).agg(F.count("*").alias("weight"))
        )
        total, positives = weighted.selectExpr(
            "nvl(sum(weight), 0)", f"nvl(sum(if({label}, weight, 0)), 0)"
        ).first()
        self.base_rate = positives / total if total else 0.5
        self._hasher = FeatureHasher(
            numFeatures=NUM_HASH_FEATURES,
            inputCols=list(features),
            outputCol="features",
        )
        self._model = None
        if 0 < positives < total:
            # The L2 penalty acts as a fixed prior, so it only matters for rare categories.
            estimator = LogisticRegression(
                weightCol="weight",
                regParam=4 / total,
                standardization=False,
                maxIter=30,
                tol=1e-5,
            )
            labelled = weighted.withColumn("label", F.col(label).cast("double"))
            self._model = estimator.fit(self._hasher.transform(labelled))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a probability strictly between 0 and 1, constant unless training had both classes."""
        scored, prob = df, F.lit(self.base_rate)
        if self._model is not None:
            scored = self._model.transform(self._hasher.transform(df))
            prob = vector_to_array(F.col("probability"))[1]
        clipped = F.least(
            F.greatest(prob, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
        )
        return scored.select(*df.columns, clipped.alias(output_col))


def log_loss_backtest(
    predictions: DataFrame, label_col: str, prob_col: str, prior: float | None = None
) -> BacktestResult:
    """Compute mean log loss for the model and a constant `prior` (default: observed base rate)."""
    checkpointed = checkpoint(predictions)
    model_loss, base_rate = checkpointed.selectExpr(
        f"avg(-ln(if({label_col}, {prob_col}, 1 - {prob_col})))",
        f"avg(int({label_col}))",
    ).first()
    if model_loss is None:
        return BacktestResult(checkpointed, math.nan, math.nan)
    prior = min(
        max(base_rate if prior is None else prior, MIN_PROBABILITY), 1 - MIN_PROBABILITY
    )
    baseline_loss = -base_rate * math.log(prior) - (1 - base_rate) * math.log(1 - prior)
    return BacktestResult(checkpointed, model_loss, baseline_loss)
