"""Customer segmentation by purchase frequency, mean transaction amount and mean discount."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import sum_amounts
from tillbook.workspace import checkpoint

# Cap the mean amount: a sum of finite amounts can overflow to infinity, which k-means rejects.
FEATURES = (
    "ln(transaction_count)",
    "ln(1 + least(mean_amount, 1e308))",
    "mean_discount",
)


def segment_customers(
    sales: DataFrame, num_segments: int = 5, starts: int = 3
) -> DataFrame:
    """Cluster all customers with k-means on three standardized features.

    K-means is sensitive to initialization, so the best of `starts` runs is kept.
    """
    # Avoid floating-point error from averaging when all of a customer's discounts are equal.
    min_pct = F.min("discount_pct")
    max_pct = F.max("discount_pct")
    mean_discount = F.when(min_pct == max_pct, min_pct).otherwise(F.avg("discount_pct"))
    customers = checkpoint(
        sales.groupBy("customer_id").agg(
            F.count("*").alias("transaction_count"),
            (sum_amounts() / F.count("*")).alias("mean_amount"),
            mean_discount.alias("mean_discount"),
        )
    )
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    features_df = customers.withColumn("features", _standardize_features(customers))
    # The default solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments, maxIter=100, tol=0.01, solver="row", predictionCol="segment"
    )
    models = (kmeans.fit(features_df, {kmeans.seed: seed}) for seed in range(starts))
    return min(models, key=_model_selection_key).transform(features_df).drop("features")


def _standardize_features(customers: DataFrame) -> Column:
    # Rounding error can give a constant feature a nonzero standard deviation.
    stats_expr = (
        "array(avg({0}), if(min({0}) < max({0}) * (1 - 1e-12), stddev_pop({0}), 0))"
    )
    stats = customers.selectExpr(*map(stats_expr.format, FEATURES)).first()
    z_scores = (
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(FEATURES, stats)
    )
    return array_to_vector(F.array(*z_scores))


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return model.summary.clusterSizes.count(0), model.summary.trainingCost
