"""Audits for late-arriving data, feed outages and daily volume anomalies."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import cents
from tillbook.functions.times import (
    HOUR,
    LATE_AFTER,
    period_number,
    seconds_since_event,
)
from tillbook.operators.ordered import nearest_rank, with_running_values
from tillbook.workspace import checkpoint

HOURS_PER_WEEK = 7 * 24


def summarize_late_arrivals(sales: DataFrame) -> DataFrame:
    """Return late-arrival counts, revenue and the exact p95 delay for each event date."""
    delays = sales.groupBy(
        "event_date", seconds_since_event("received_at").alias("delay")
    ).agg(F.count("*").alias("count"), F.sum(cents()).alias("cents"))
    reaches_p95 = F.col("running_count") >= nearest_rank(95)(F.col("total_count"))
    return (
        with_running_values(delays, ["event_date"], ["delay"], summed=["count"])
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("transaction_count"),
            F.expr(f"sum(if(delay > {LATE_AFTER}, count, 0)) AS late_count"),
            F.expr("sum(cents) / 100 AS net_revenue"),
            F.expr(
                f"sum(if(delay > {LATE_AFTER}, cents, 0)) / 100 AS late_net_revenue"
            ),
            F.min(F.when(reaches_p95, F.col("delay"))).alias("p95_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def detect_outages(
    records: DataFrame,
    as_of: datetime,
    min_hours: int = 6,
    min_missing: int = 30,
    threshold_percent: int = 10,
) -> DataFrame:
    """Return periods before `as_of` with volume below `threshold_percent` of the baseline.

    Each clock hour's baseline is the mean for that hour of the week. The shortfall below the
    threshold accumulates until later arrivals offset it (Page's CUSUM), so a few isolated records
    don't end an outage. A period is reported if it lasts at least `min_hours` and at least
    `min_missing` records were expected, which excludes normal low-traffic hours.

    `backlog` is the record count in the hour the feed resumes. Both `backlog` and `resumed_at` are
    null for an ongoing outage. The window functions process only one row per calendar hour.
    """
    end_hour = int(as_of.timestamp()) // HOUR
    records_before_cutoff = records.filter(
        F.col("received_at") < F.timestamp_seconds(F.lit(end_hour * HOUR))
    )
    hour = period_number("received_at", HOUR).alias("hour")
    hourly_counts = checkpoint(records_before_cutoff.groupBy(hour).count())
    start_hour, num_weeks = hourly_counts.selectExpr(
        f"nvl(min(hour), {end_hour})",
        f"count(DISTINCT ({end_hour - 1} - hour) div {HOURS_PER_WEEK})",
    ).first()
    calendar = records.sparkSession.range(start_hour, end_hour, numPartitions=1).toDF(
        "hour"
    )

    # Scale volumes to integers so the cumulative sums are exact.
    running_window = Window.orderBy("hour")
    episode_window = Window.partitionBy("low")
    hour_of_week_window = Window.partitionBy(F.pmod("hour", HOURS_PER_WEEK))
    cusum = F.sum(
        F.col("usual") * threshold_percent - F.col("count") * 100 * num_weeks
    ).over(running_window)
    min_shortfall = min_missing * threshold_percent * num_weeks
    episodes = (
        calendar.join(hourly_counts, "hour", "left")
        .fillna(0)
        .withColumn("usual", F.sum("count").over(hour_of_week_window))
        .withColumns(
            {"balance": cusum, "next_count": F.lead("count").over(running_window)}
        )
        .withColumn("earlier", F.sum("count").over(running_window) - F.col("count"))
        .withColumn(
            "low", F.min(F.struct("balance", -F.col("hour"))).over(running_window)
        )
        .withColumn("shortfall", F.expr("balance - low.balance"))
        .filter("shortfall > 0")
        .withColumn(
            "worst",
            F.max(F.struct("shortfall", "hour", "next_count")).over(episode_window),
        )
        .groupBy("low", "worst")
        .agg(
            F.min("hour").alias("first"),
            F.min("earlier").alias("earlier"),
            F.expr("sum(usual) FILTER (WHERE hour <= worst.hour) AS usual"),
            F.expr("sum(count) FILTER (WHERE hour <= worst.hour) AS records"),
            F.expr(
                f"max(shortfall) FILTER (WHERE hour = {end_hour - 1}) AS still_short"
            ),
        )
        .withColumn(
            "lasts",
            F.expr(f"(worst.shortfall - still_short < {min_shortfall}) IS TRUE"),
        )
    )
    # Gaps before the feed has ramped up are not outages.
    outages = episodes.filter(
        f"worst.shortfall >= {min_shortfall} AND earlier >= {min_missing}"
    )
    return outages.selectExpr(
        f"timestamp_seconds(first * {HOUR}) AS silent_from",
        f"if(lasts, NULL, timestamp_seconds((worst.hour + 1) * {HOUR})) AS resumed_at",
        f"if(lasts, {end_hour}, worst.hour + 1) - first AS silent_hours",
        f"try_divide(usual, {num_weeks}) AS expected_records",
        "records",
        "if(lasts, NULL, worst.next_count) AS backlog",
    ).filter(F.col("silent_hours") >= min_hours)


def detect_volume_anomalies(
    transactions: DataFrame,
    lookback_weeks: int = 4,
    factor: float = 2,
    min_expected: float = 5,
) -> DataFrame:
    """Return days when a country's count is `factor` times above or below its recent weekday mean.

    A day is evaluated if the country had sales on the same weekday in each of the previous
    `lookback_weeks` weeks and any country had sales on the day itself. A country that stops
    reporting therefore appears as a drop.
    """
    daily_counts = checkpoint(transactions.groupBy("country", "event_date").count())
    counts_with_baseline = (
        daily_counts.withColumn(
            "weeks_on", F.explode(F.lit(list(range(lookback_weeks + 1))))
        )
        .groupBy("country", F.expr("date_add(event_date, 7 * weeks_on) AS event_date"))
        .agg(
            F.expr("sum(if(weeks_on = 0, count, 0)) AS transaction_count"),
            F.expr("avg(count) FILTER (WHERE weeks_on > 0) AS expected_count"),
            F.expr("count_if(weeks_on > 0) AS weeks_seen"),
        )
    )
    actual = F.col("transaction_count")
    expected = F.col("expected_count")
    is_spike = actual >= expected * factor
    is_drop = actual * factor <= expected
    direction = F.when(is_spike, "spike").when(is_drop, "drop")
    return (
        counts_with_baseline.filter(
            (F.col("weeks_seen") == lookback_weeks) & (expected >= min_expected)
        )
        .join(daily_counts.select("event_date").distinct(), "event_date", "left_semi")
        .select("country", "event_date", actual, expected, direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )
