"""Check that hot keys are spread across tasks, using shuffle read metrics from Spark's event log.

Broadcast joins are disabled to simulate tables whose aggregates are too large to broadcast.
"""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.event_log import collect_tasks_by_step
from tests.support import (
    archive,
    make_correction,
    make_csv_line,
    make_record,
    utc,
    write_tables,
)
from tillbook.catalog import discover_queries
from tillbook.models.recommendations import recommend_products
from tillbook.operators import graph, joins
from tillbook.sources.tables import read_valid_transactions

HOT_KEY_ROWS = 12_000
PARTITIONS = 32

# Queries that sort, group or join on a key that is skewed in the tables below.
SKEW_SENSITIVE_QUERIES = (
    "amount_percentiles",
    "audit_sample",
    "correction_outcomes",
    "customer_lifetime_summary",
    "double_charges",
    "duplicate_id_report",
    "erase_expired_customers",
    "late_arrival_report",
    "month_end_close",
    "price_outliers",
    "products_bought_together",
    "purchase_sessions",
    "resent_file_overlap",
    "revenue_rollup",
    "stream_corrected_summary",
    "stream_drop_resent_records",
    "stream_refund_matches",
    "summarize_transactions",
    "transaction_version_history",
    "unusual_transaction_scores",
)


def write_skewed_tables(folder):
    """Write synthetic tables skewed by duplicates and single-day hot transaction and customer IDs."""
    rng = random.Random(0)

    def make_random_sale(span_seconds, **fields):
        event_time = utc("2024-01-10") + timedelta(seconds=rng.randrange(span_seconds))
        price = rng.randrange(10**6) / 100
        return make_record(
            event_ts=f"{event_time:%Y-%m-%dT%H:%M:%S}", unit_price=price, **fields
        )

    records = []
    for n in range(HOT_KEY_ROWS):
        unskewed_sale = make_random_sale(
            10**7, transaction_id=str(n), customer_id=str(n), product_id=f"p{n % 99}"
        )
        records += [
            make_record(),
            make_random_sale(86_400, transaction_id="UNKNOWN"),
            unskewed_sale,
        ]
        records.append(
            make_random_sale(86_400, transaction_id=f"bulk{n}", customer_id="reseller")
        )
    refunds = [
        make_correction(n, "2024-02-01", status="refunded") for n in range(HOT_KEY_ROWS)
    ]
    refunds.append(
        make_correction(
            HOT_KEY_ROWS, "2024-02-01", transaction_id="UNKNOWN", status="refunded"
        )
    )
    lines = [make_csv_line()] * HOT_KEY_ROWS + [
        make_csv_line(quantity=n) for n in range(HOT_KEY_ROWS)
    ]
    return write_tables(
        folder,
        raw_transactions=records,
        transaction_corrections=refunds,
        landing_lines=archive({"large.csv": lines, "small.csv": lines[:2]}),
    )


def plain_window(spark, tables_dir):
    """Rank over a window partitioned by the skewed key, as a baseline that must show skew."""
    rank_expr = "rank() OVER (PARTITION BY transaction_id ORDER BY event_time)"
    return read_valid_transactions(spark, tables_dir).selectExpr(rank_expr)


def ranking_around_a_hub(spark):
    """Run PageRank on a star graph, where one node has an edge to every other node."""
    edges = spark.range(HOT_KEY_ROWS).selectExpr(
        "-1L AS source", "id AS target", "1 AS weight"
    )
    graph.page_rank(spark.range(-1, HOT_KEY_ROWS), edges, tolerance=0.1)


def recommending_beside_a_bestseller(spark):
    """Run the recommender on data where every customer bought one hot product and one other."""
    purchases = spark.range(HOT_KEY_ROWS).selectExpr(
        "string(id) AS customer_id",
        "explode(array('bestseller', string(id % 99))) AS product_id",
        "DATE '2024-01-10' AS event_date",
    )
    recommend_products(purchases, date(2024, 2, 1), count=1, tastes=2, passes=1)


# Iterative jobs that each generate their own skewed input.
ITERATIVE_SCENARIOS = (ranking_around_a_hub, recommending_beside_a_bestseller)


def exposed_queries(spark, folder):
    joins.BROADCAST_ROWS = 0
    # The star graph has two edges per node and should also be spread across `PARTITIONS` tasks.
    graph.LINKS_PER_LANE, graph.EDGES_PER_TASK = (
        HOT_KEY_ROWS // PARTITIONS,
        2 * HOT_KEY_ROWS // PARTITIONS,
    )
    tables_dir = write_skewed_tables(folder / "tables")
    for query in (
        plain_window,
        *(discover_queries()[name] for name in SKEW_SENSITIVE_QUERIES),
    ):
        query(spark, tables_dir).write.format("noop").mode("overwrite").save()
        yield query.__name__
    for scenario in ITERATIVE_SCENARIOS:
        scenario(spark)
        yield scenario.__name__


@pytest.fixture(scope="module")
def excess_rows(tmp_path_factory):
    """Return, per query, the most shuffle rows any task read above an even split of its stage."""
    spark_conf = {
        "spark.sql.shuffle.partitions": PARTITIONS,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    tasks_by_step = collect_tasks_by_step(
        exposed_queries, tmp_path_factory.mktemp("skew"), spark_conf
    )
    excess_by_query = {}
    for name, tasks in tasks_by_step.items():
        reads_by_stage = defaultdict(list)
        for task in tasks:
            records_read = task["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            reads_by_stage[task["Stage ID"]].append(records_read)
        excess_by_query[name] = max(
            max(reads) - sum(reads) / PARTITIONS for reads in reads_by_stage.values()
        )
    return excess_by_query


def test_metric_detects_skew_in_plain_window(excess_rows):
    assert excess_rows["plain_window"] > HOT_KEY_ROWS / 2


@pytest.mark.parametrize(
    "name",
    [*SKEW_SENSITIVE_QUERIES, *(scenario.__name__ for scenario in ITERATIVE_SCENARIOS)],
)
def test_hot_key_is_distributed_across_tasks(excess_rows, name):
    assert excess_rows[name] < HOT_KEY_ROWS / 2
