"""Estimate final totals for recent days, accounting for late-arriving records."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import cents
from tillbook.functions.times import sold_before, utc_date
from tillbook.workspace import checkpoint

# A day is stalled if it has at most this fraction of the records expected so far.
STALLED_COMPLETENESS_THRESHOLD = 0.1


def estimate_incomplete_days(
    sales: DataFrame, as_of: date, open_days: int = 42, training_days: int = 56
) -> DataFrame:
    """Estimate final sales for each of the `open_days` before `as_of` from expected completeness.

    Uses only records received before `as_of`. The `training_days` preceding the open days are
    treated as closed and used to estimate the fraction of a day's records received by each age.
    The median fraction is used so past outages don't skew the estimate. A day with almost no
    records is flagged `stalled` and falls back to the median for its weekday. Returns one row per
    open day; estimates are null if there are no closed days.
    """
    event_date = F.col("event_date")
    received = utc_date("received_at")
    arrivals = checkpoint(
        sales.filter(
            sold_before(as_of)
            & ~sold_before(as_of - timedelta(open_days + training_days))
        )
        .filter(received < as_of)
        .groupBy(
            event_date,
            F.greatest(F.datediff(received, event_date), F.lit(0)).alias("delay"),
        )
        .agg(F.count("*").alias("count"), F.sum(cents()).alias("cents"))
        .withColumn("age", F.datediff(F.lit(as_of), event_date))
    )
    is_closed = F.col("age") > open_days
    completeness_curve = (
        arrivals.filter(is_closed)
        .withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(open_days))))
        .groupBy("age", "event_date")
        .agg(F.expr("sum(if(delay < age, count, 0)) / sum(count) AS share"))
        .groupBy("age")
        .agg(F.median("share").alias("completeness"))
    )
    observed_totals = arrivals.groupBy("age").agg(
        F.sum("count").alias("count"), F.expr("sum(cents) / 100 AS revenue")
    )
    weekday = F.expr("age % 7 AS weekday")
    medians = observed_totals.filter(is_closed).groupBy(weekday)
    medians = medians.agg(
        *(F.median(name).alias(f"usual_{name}") for name in ("count", "revenue"))
    )
    return (
        sales.sparkSession.range(1, open_days + 1, numPartitions=1)
        .selectExpr("int(id) AS age")
        .select("age", weekday, F.date_sub(F.lit(as_of), "age").alias("event_date"))
        .join(observed_totals, "age", "left")
        .join(completeness_curve, "age", "left")
        .join(medians, "weekday", "left")
        .selectExpr(
            "event_date",
            "nvl(count, 0) AS known_count",
            "nvl(revenue, 0) AS known_revenue",
            "completeness",
            f"(known_count <= {STALLED_COMPLETENESS_THRESHOLD}D * completeness * usual_count) IS TRUE AS stalled",
            *(
                f"if(stalled, usual_{name}, try_divide(known_{name}, completeness)) expected_{name}"
                for name in ("count", "revenue")
            ),
        )
    )
