"""A small batch must cost what it changes, not what the history holds."""

import pytest
from pyspark.sql import functions as F

from tests.event_log import collect_tasks_by_step
from tests.support import make_correction, make_record, write_parquet
from tillbook.sources.tables import stream_table, read_valid_transactions
from tillbook.streaming.refunds import RefundMatcher
from tillbook.streaming.summaries import CorrectedSummary

SALES_PER_DAY = 1500
SHORT, LONG = 45, 450


def write_history(spark, tables_dir, days):
    """Made-up sales, numbered back in time from 10 January 2024."""
    fields = {
        name: F.lit(value) for name, value in make_record().items() if value is not None
    }
    fields["transaction_id"] = F.format_string("T%010d", "id")
    fields["customer_id"] = F.expr("string(id % 5000)")
    day = f"date_sub(DATE '2024-01-10', int(id div {SALES_PER_DAY}))"
    fields["event_ts"] = F.expr(f"concat({day}, 'T12:00:00')")
    sales = spark.range(days * SALES_PER_DAY).withColumns(fields).drop("id")
    sales.write.parquet(f"{tables_dir}/raw_transactions.parquet")


def run_streaming_job(spark, tables_dir, job_type):
    def stream(name):
        return stream_table(spark, tables_dir, name, files_per_batch=100)

    is_summary = job_type is CorrectedSummary
    sales = (
        read_valid_transactions(spark, tables_dir)
        if is_summary
        else stream("raw_transactions")
    )
    job = job_type(spark, f"{tables_dir}/{job_type.__name__}")
    job.start(sales, stream("transaction_corrections")).awaitTermination()


def small_batches(spark, folder):
    for days in (SHORT, LONG):
        tables_dir = folder / str(days)
        corrections = tables_dir / "transaction_corrections.parquet"
        corrections.mkdir(parents=True)
        write_history(spark, tables_dir, days)
        for job_type in (CorrectedSummary, RefundMatcher):
            run_streaming_job(spark, tables_dir, job_type)
        yield "history", days

        ids = ("T0000000007", "T0000030000")
        refunds = [
            make_correction(n, "2024-01-12", transaction_id=name, status="refunded")
            for n, name in enumerate(ids)
        ]
        write_parquet(corrections / "new.parquet", refunds, "transaction_corrections")
        sales = tables_dir / "raw_transactions.parquet"
        write_parquet(
            sales / "new.parquet",
            [make_record(transaction_id="new")],
            "raw_transactions",
        )
        for job_type in (CorrectedSummary, RefundMatcher):
            run_streaming_job(spark, tables_dir, job_type)
            yield job_type.__name__, days


@pytest.fixture(scope="module")
def rows_read(tmp_path_factory):
    settings = {"spark.sql.shuffle.partitions": 4}
    steps = collect_tasks_by_step(
        small_batches, tmp_path_factory.mktemp("cost"), settings
    )
    return {
        step: sum(
            task["Task Metrics"]["Input Metrics"]["Records Read"] for task in tasks
        )
        for step, tasks in steps.items()
    }


@pytest.mark.parametrize("job", ["CorrectedSummary", "RefundMatcher"])
def test_ten_times_the_history_leaves_a_batch_about_as_cheap(rows_read, job):
    assert 0 < rows_read[job, LONG] < 2 * rows_read[job, SHORT]
    assert rows_read[job, LONG] < LONG * SALES_PER_DAY / 5
