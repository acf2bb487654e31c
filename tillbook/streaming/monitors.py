"""Event-time streaming metrics: sliding-window revenue and checkout velocity alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import sum_amounts
from tillbook.functions.times import MINUTE, is_late_arrival
from tillbook.operators.cleaning import clean_transactions, filter_finite_amounts
from tillbook.sources.keyed_table import KeyedTable
from tillbook.streaming.runner import StreamJob


class SlidingRevenue(StreamJob):
    """Aggregates sales per region over one-hour windows that slide every 15 minutes.

    Lateness is based on each record's own arrival time, so one record can never cause another to
    be dropped.
    """

    TYPES = {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "region": "string",
        "transaction_count": "bigint",
        "units_sold": "bigint",
        "net_revenue": "double",
    }

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start upserting window totals from a stream of raw records."""
        on_time = filter_finite_amounts(clean_transactions(records)).filter(
            ~is_late_arrival()
        )
        windows = on_time.groupBy(
            F.window("event_time", "1 hour", "15 minutes"), "region"
        ).agg(F.count("*"), F.sum("quantity"), sum_amounts())
        totals = windows.select("window.*", "*").drop("window").toDF(*self.TYPES)
        return self._launch_upserts(totals, self._table())

    def read(self) -> DataFrame:
        """Return the totals for every window with sales, including the most recent."""
        return self._table().read()

    def _table(self) -> KeyedTable:
        keys = ["window_start", "region"]
        return KeyedTable(self.spark, f"{self.folder}/windows", self.TYPES, keys)


class VelocityAlerts(StreamJob):
    """Flags customers with many checkouts in a 10-minute tumbling window.

    Window state is a bitmap with one bit per second, so its size is fixed and duplicates have no
    effect.
    """

    WINDOW_MINUTES = 10
    TYPES = {
        "customer_id": "string",
        "window_start": "timestamp",
        "checkouts": "bigint",
        "first_time": "timestamp",
        "last_time": "timestamp",
    }

    def start(self, records: DataFrame, min_checkouts: int = 5) -> StreamingQuery:
        """Start upserting alerts from a stream of raw records."""
        offset = f"pmod(unix_seconds(event_time), {self.WINDOW_MINUTES * MINUTE})"
        events = clean_transactions(records).selectExpr(
            "customer_id",
            "event_time",
            f"timestamp_seconds(unix_seconds(event_time) - {offset}) AS window_start",
            f"{offset} div {MINUTE} AS minute",
            f"shiftleft(1L, int({offset} % {MINUTE})) AS second_bit",
        )
        bit_count_exprs = (
            f"bit_count(bit_or(if(minute = {minute}, second_bit, 0)))"
            for minute in range(self.WINDOW_MINUTES)
        )
        windows = events.groupBy("customer_id", "window_start").agg(
            F.expr(f"bigint({' + '.join(bit_count_exprs)}) AS checkouts"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        alerts = windows.filter(F.col("checkouts") >= min_checkouts)
        return self._launch_upserts(alerts, self._table())

    def read(self) -> DataFrame:
        """Return all alerts raised so far, with their latest metrics."""
        return self._table().read()

    def _table(self) -> KeyedTable:
        keys = ["customer_id", "window_start"]
        return KeyedTable(self.spark, f"{self.folder}/alerts", self.TYPES, keys)
