"""Forecast daily revenue per region."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import cents
from tillbook.functions.times import sold_before
from tillbook.workspace import checkpoint

LEVEL_DAYS = 4 * 7
# Longer gaps in a region's sales are treated as closures rather than zero-revenue days.
CLOSED_AFTER_DAYS = 8 * 7
# Seasons between closures with fewer sales days than this are treated as till clock errors.
MIN_SEASON_DAYS = 7


def forecast_revenue(
    sales: DataFrame,
    markets: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    half_life_days: float = 56,
) -> DataFrame:
    """Forecast net revenue per region starting at `cutoff`, with actuals and a flat baseline.

    The forecast is the region's typical revenue for that weekday times its level, the ratio of
    recent to typical revenue. Typical revenue uses the full trading history, exponentially
    weighted by `half_life_days`. Both factors are medians, making them robust to promotions and
    holidays. The baseline is the mean over the last `LEVEL_DAYS` days. Window partitions hold at
    most one row per day.
    """
    day = F.col("event_date")
    end_date = cutoff + timedelta(horizon_days - 1)
    regions = markets.select("region").distinct()
    daily = checkpoint(
        sales.filter(sold_before(end_date + timedelta(1)))
        .groupBy("region", "event_date")
        .agg(F.sum(cents()).alias("cents"))
        .join(regions, "region", "left_semi")
    )
    history = _trading_day_revenue(daily.filter(day < cutoff), cutoff).withColumn(
        "weekday", F.weekday(day)
    )
    weekday_medians = _weighted_median_revenue(history, half_life_days)

    is_recent = day.between(cutoff - timedelta(LEVEL_DAYS), cutoff - timedelta(1))
    levels = (
        history.filter(is_recent)
        .join(weekday_medians, ["region", "weekday"])
        .groupBy("region")
        .agg(F.expr("median(try_divide(revenue, usual)) AS level"))
    )
    baselines = (
        daily.filter(is_recent)
        .groupBy("region")
        .agg(F.sum("cents").alias("latest_cents"))
    )
    return (
        regions.withColumn(
            "event_date", F.explode(F.sequence(F.lit(cutoff), F.lit(end_date)))
        )
        .withColumn("weekday", F.weekday(day))
        .join(daily, ["region", "event_date"], "left")
        .join(weekday_medians, ["region", "weekday"], "left")
        .join(levels, "region", "left")
        .join(baselines, "region", "left")
        .selectExpr(
            "region",
            "event_date AS forecast_date",
            "nvl(cents, 0) / 100 AS actual_revenue",
            f"nvl(latest_cents, 0) / 100 / {LEVEL_DAYS} AS baseline_revenue",
            "nvl(usual * level, 0) AS forecast_revenue",
        )
    )


def _trading_day_revenue(daily: DataFrame, cutoff: date) -> DataFrame:
    """Return `revenue` for every day a region was open, zero-filling days with no sales."""
    day = F.col("event_date")
    date_window = Window.partitionBy("region").orderBy("event_date")
    is_closure = F.col("gap") > CLOSED_AFTER_DAYS
    reverse_date_window = Window.partitionBy("region").orderBy(day.desc())
    next_sale_date = F.coalesce(F.lead(day).over(date_window), F.lit(cutoff))
    seasons = (
        daily.withColumn("gap", F.datediff(next_sale_date, day))
        .withColumn("seasons_ago", F.count_if(is_closure).over(reverse_date_window))
        .withColumn(
            "days", F.count("*").over(Window.partitionBy("region", "seasons_ago"))
        )
        .filter(f"seasons_ago = 0 OR days >= {MIN_SEASON_DAYS}")
    )
    day_offsets = F.sequence(
        F.lit(0), F.when(is_closure, 0).otherwise(F.col("gap") - 1)
    )
    return seasons.withColumn("days_on", F.explode(day_offsets)).selectExpr(
        "region",
        "date_add(event_date, days_on) AS event_date",
        "if(days_on = 0, cents / 100, 0) AS revenue",
    )


def _weighted_median_revenue(history: DataFrame, half_life_days: float) -> DataFrame:
    """Return the recency-weighted median revenue per region and weekday."""
    weekday_window = Window.partitionBy("region", "weekday")
    age_days = F.datediff(F.max("event_date").over(weekday_window), "event_date")
    cumulative_weight = F.sum("weight").over(
        weekday_window.orderBy("revenue", "event_date")
    )
    return (
        history.withColumn("weight", F.pow(0.5, age_days / half_life_days))
        .withColumn(
            "past_half", cumulative_weight * 2 >= F.sum("weight").over(weekday_window)
        )
        .groupBy("region", "weekday")
        .agg(F.expr("min(revenue) FILTER (WHERE past_half) AS usual"))
    )
