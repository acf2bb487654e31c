"""Month-end close. Closed months are immutable; late-arriving data is booked in a later close."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.corrections.entries import (
    ENTRY_ORDER,
    corrections_to_entries,
    records_to_entries,
)
from tillbook.functions.money import cents
from tillbook.functions.times import event_month, utc_date
from tillbook.operators.cleaning import (
    clean_transactions,
    enrich,
    filter_finite_amounts,
)
from tillbook.operators.selection import max_row_per_key
from tillbook.schema import FIELDS
from tillbook.sources.generations import GenerationStore

CLOSE_DAY = 6

ENTRY_TYPES = {
    "closing_month": "date",
    "event_month": "date",
    "region": "string",
    "status": "string",
    "is_adjustment": "boolean",
    "transaction_count": "bigint",
    "units_sold": "bigint",
    "net_revenue": "double",
    "count_change": "bigint",
    "units_change": "bigint",
    "net_change": "double",
}
_GROUP_KEYS = ("event_month", "region", "status")
_MEASURES = ("transaction_count", "units_sold", "cents")


class Books:
    """Stores month-end close entries. The cutoff is the start of `close_day` in the next month."""

    def __init__(
        self, spark: SparkSession, path: str, close_day: int = CLOSE_DAY
    ) -> None:
        if not 1 <= close_day <= 28:
            raise ValueError(f"not every month has a day {close_day}")
        self._spark, self._close_day = spark, close_day
        self._store = GenerationStore(spark, path, ENTRY_TYPES, "closing_month")

    def close(
        self, records: DataFrame, corrections: DataFrame, last_month: date
    ) -> None:
        """Atomically close all open months up to and including `last_month`.

        Each close books the groups whose totals changed since the previous close, using only the
        records received and corrections made before its cutoff.
        """
        last_month = last_month.replace(day=1)
        closed_through = max(
            (gen.partition for gen in self._store.current()), default=None
        )
        if closed_through and closed_through >= last_month.isoformat():
            return
        previous_close = F.lit(closed_through).cast("date")
        first_close = F.add_months(previous_close, 1)
        last_close = F.lit(last_month)

        entries = records_to_entries(clean_transactions(records))
        intervals = self._spans(
            entries.unionByName(corrections_to_entries(corrections)),
            first_close,
            last_close,
        )
        opening_balances = max_row_per_key(
            self.read(), _GROUP_KEYS, ["closing_month"]
        ).withColumns(
            {
                "cents": cents("net_revenue"),
                "enters": previous_close,
                "leaves": first_close,
            }
        )
        changes = _changes(
            intervals.unionByName(opening_balances.select(*intervals.columns)),
            last_close,
        )
        # A marker row with null group keys records the last closed month, even with no entries.
        marker = self._spark.range(1, numPartitions=1).select(
            last_close.alias("closing_month")
        )
        new_entries = changes.filter(~F.col("closing_month").eqNullSafe(previous_close))
        staged = self._store.stage(
            new_entries.unionByName(marker, allowMissingColumns=True), "close"
        )
        self._store.commit(staged)

    def read(self) -> DataFrame:
        """Return the updated totals and deltas for each close and changed group."""
        return self._store.read().filter("event_month IS NOT NULL")

    def _spans(
        self, entries: DataFrame, first_close: Column, last_close: Column
    ) -> DataFrame:
        """Aggregate measures by group and validity interval: closing months `[enters, leaves)`."""
        next_close = F.trunc(
            F.date_sub(utc_date("effective_at"), self._close_day - 1), "month"
        )
        effective_close = F.greatest(next_close, first_close).alias("known")
        entries_with_close = entries.select(
            *FIELDS, *ENTRY_ORDER, "voided", effective_close
        )
        # Only the latest entry per ID before each close applies, so each window partition has at
        # most one row per month.
        latest_entries = max_row_per_key(
            entries_with_close.filter(F.col("known") <= last_close),
            ["transaction_id", "known"],
            ENTRY_ORDER,
        )
        valid_to = F.lead("known").over(
            Window.partitionBy("transaction_id").orderBy("known")
        )
        return (
            filter_finite_amounts(
                enrich(
                    latest_entries.withColumn("leaves", valid_to).filter("NOT voided")
                )
            )
            .select("*", event_month())
            .withColumn("enters", F.greatest("known", "event_month"))
            .filter(
                (F.col("enters") <= last_close)
                & F.expr("leaves IS NULL OR enters < leaves")
            )
            .groupBy(*_GROUP_KEYS, "enters", "leaves")
            .agg(
                F.count("*").alias("transaction_count"),
                F.sum("quantity").alias("units_sold"),
                F.sum(cents()).alias("cents"),
            )
        )


def _changes(intervals: DataFrame, last_close: Column) -> DataFrame:
    """Compute totals and deltas for the groups that changed at each close.

    Totals are recomputed for each close so that a very large amount cannot carry a rounding error
    forward after it is reversed.
    """
    closing_months = F.sequence(
        "enters", F.least("leaves", last_close), F.expr("INTERVAL 1 MONTH")
    )
    sum_exprs = (
        f"sum(if(closing_month <=> leaves, 0, {name})) AS {name}" for name in _MEASURES
    )
    window = Window.partitionBy(*_GROUP_KEYS).orderBy("closing_month")
    count_delta, units_delta, cents_delta = (
        F.col(name) - F.lag(name, 1, 0).over(window) for name in _MEASURES
    )
    return (
        intervals.withColumn("closing_month", F.explode(closing_months))
        .groupBy("closing_month", *_GROUP_KEYS)
        .agg(*map(F.expr, sum_exprs))
        .withColumns(
            {
                "count_change": count_delta,
                "units_change": units_delta,
                "net_change": cents_delta / 100,
            }
        )
        .filter("count_change != 0 OR units_change != 0 OR net_change != 0")
        .selectExpr(
            "*", "event_month < closing_month is_adjustment", "cents / 100 net_revenue"
        )
    )
