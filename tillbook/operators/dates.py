"""Date-based DataFrame operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_previous_month(
    monthly: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return each measure `m` per `event_month`, with the prior month's value as `previous_m`.

    `monthly` must have one row per key and month. The result has a row wherever either month has
    one, with nulls for the missing month. Equivalent to a full outer self-join, in a single scan.
    """
    exploded = monthly.withColumn("months_on", F.explode(F.lit([0, 1])))
    month = F.add_months("event_month", "months_on").alias("event_month")
    return exploded.groupBy(*keys, month).agg(
        *(
            F.max(F.when(F.col("months_on") == offset, F.col(name))).alias(
                prefix + name
            )
            for offset, prefix in enumerate(("", "previous_"))
            for name in measures
        )
    )


def build_date_filter(df: DataFrame, column: str = "event_date") -> Column:
    """Build an IN predicate from the distinct dates in a column of `df`.

    Dates have low cardinality, so they are safe to collect. A list of literals is pushed down to
    the file scan, which skips data for other dates that a join would have to read.
    """
    dates = df.select(column).distinct().selectExpr(f"string({column})").collect()
    date_literals = ", ".join(f"DATE '{day}'" for (day,) in sorted(dates))
    return F.expr(f"{column} IN ({date_literals})") if dates else F.lit(False)
