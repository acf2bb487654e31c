"""Check that the summary scales to larger inputs by increasing task count, not task size."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.event_log import collect_tasks_by_step
from tests.support import assert_same_table, to_tuples
from tillbook import (
    clean_transactions,
    read_transactions,
    summarize_transactions,
    workspace,
    write_sample,
)
from tillbook.operators.summary import summarize
from tillbook.plans.daily_summary import summarize_and_count
from tillbook.schema import SUMMARY_KEYS

SHORT, LONG = 10_000, 60_000


def growing_feeds(spark, folder):
    workspace.BYTES_PER_TASK, workspace.SMALL_INPUT_BYTES = 2**16, 0
    for row_count in (SHORT, LONG):
        write_sample(spark, f"{folder}/{row_count}", row_count)
        records = read_transactions(spark, f"{folder}/{row_count}")
        yield "feed", row_count
        assert summarize_and_count(records)[1] == (row_count, row_count)
        yield "job", row_count
        summarize(clean_transactions(records)).write.format("noop").mode(
            "overwrite"
        ).save()
        yield "operator", row_count


def rows_read(task):
    metrics = task["Task Metrics"]
    shuffle_rows = metrics["Shuffle Read Metrics"]["Total Records Read"]
    return metrics["Input Metrics"]["Records Read"] + shuffle_rows


@pytest.fixture(scope="module")
def most_rows(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    tasks_by_step = collect_tasks_by_step(
        growing_feeds, tmp_path_factory.mktemp("tasks"), spark_conf
    )
    return {step: max(map(rows_read, tasks)) for step, tasks in tasks_by_step.items()}


@pytest.fixture
def transactions(spark, tmp_path):
    write_sample(spark, str(tmp_path), 2000)
    return clean_transactions(read_transactions(spark, str(tmp_path)))


@pytest.mark.parametrize("step", ["job", "operator"])
def test_max_task_size_stays_bounded_as_input_grows(most_rows, step):
    assert 0 < most_rows[step, LONG] < 1.5 * most_rows[step, SHORT]


def test_task_size_does_not_affect_rows_or_order(transactions, monkeypatch):
    expected = summarize_transactions(transactions)
    monkeypatch.setattr(workspace, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(workspace, "BYTES_PER_TASK", 2**13)
    assert to_tuples(summarize_transactions(transactions)) == to_tuples(expected)
    units_summary = summarize(transactions, ["units_sold"])
    assert_same_table(units_summary, expected.select(*SUMMARY_KEYS, "units_sold"))


def test_session_config_is_preserved_on_success_and_failure(
    spark, transactions, monkeypatch
):
    monkeypatch.setattr(workspace, "SMALL_INPUT_BYTES", 0)
    original_conf = spark.conf.getAll
    summarize(transactions)
    assert spark.conf.getAll == original_conf

    failing_expr = F.when(F.col("quantity") > 1, F.raise_error("stopped")).otherwise(
        "c1"
    )
    with pytest.raises(PySparkException, match="stopped"):
        summarize(transactions.withColumn("customer_id", failing_expr))
    assert spark.conf.getAll == original_conf
