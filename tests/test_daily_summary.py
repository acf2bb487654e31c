"""Tests for the daily summary job, backfills, reconciliation and incremental loads."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    make_cleaned_df,
    make_csv_line,
    make_df,
    make_record,
    to_tuples,
)
from tillbook import (
    clean_transactions,
    publish_summary,
    read_summary,
    read_transactions,
    run_daily_summary,
    summarize_transactions,
)
from tillbook.plans import incremental
from tillbook.plans.backfill import backfill_dates
from tillbook.plans.reconcile import find_stale_dates
from tillbook.schema import HEADER

# Synthetic feed: eight valid records, then fifteen with one deliberate defect each.
EDGE_FEED = """\
e01,c1,2026-05-01T00:00:00,NA,US,p1,hardware,2,10.00,0.10,card,completed
e02,c1,2026-05-01T23:59:59,NA,US,p1,hardware,1,0.00,0.00,card,completed
e03,c2,2026-05-01T12:00:00,NA,US,p1,hardware,3,5.00,1.00,card,completed
e01,c1,2026-05-01T00:00:00,NA,US,p1,hardware,2,10.00,0.10,card,completed
e05,c3,2026-05-01T12:00:00,NA,US,p1,hardware,1,7.50,0.00,card,refunded
e06,c3,2026-05-02T00:00:00,,,,,1,4.00,0.25,,
e07,c4,2026-05-02T01:00:00,EMEA,DE,p2,software,1,1.005,0.00,wire,completed
e08,c5,2026-05-02T02:00:00,EMEA,DE,p2,software,1,1.005,0.00,wire,completed
,c1,2026-05-01T00:00:00,NA,US,p1,hardware,1,1.00,0.00,card,completed
e10,"",2026-05-01T00:00:00,NA,US,p1,hardware,1,1.00,0.00,card,completed
e11,c1,,NA,US,p1,hardware,1,1.00,0.00,card,completed
e12,c1,2026-05-01T00:00:00,NA,US,p1,hardware,0,1.00,0.00,card,completed
e13,c1,2026-05-01T00:00:00,NA,US,p1,hardware,,1.00,0.00,card,completed
e14,c1,2026-05-01T00:00:00,NA,US,p1,hardware,1,-0.01,0.00,card,completed
e15,c1,2026-05-01T00:00:00,NA,US,p1,hardware,1,,0.00,card,completed
e16,c1,2026-05-01T00:00:00,NA,US,p1,hardware,1,1.00,-0.01,card,completed
e17,c1,2026-05-01T00:00:00,NA,US,p1,hardware,1,1.00,1.01,card,completed
e18,c1,2026-05-01T00:00:00,NA,US,p1,hardware,1,1.00,,card,completed
e19,c1,2026-02-30T00:00:00,NA,US,p1,hardware,1,1.00,0.00,card,completed
e20,c1,2026-05-01 00:00:00,NA,US,p1,hardware,1,1.00,0.00,card,completed
e21,c1,2026-05-01T00:00:00,NA,US,p1,hardware,2.0,1.00,0.00,card,completed
e22,c1,2026-05-01T00:00:00,NA,US,p1,hardware,1,1.00,0.00,card
e23,c1,2026-05-01T00:00:00,NA,US,p1,hardware,1,1.00,0.00,card,completed,extra
""".splitlines()
EDGE_SUMMARY = [
    (date(2026, 5, 1), "NA", "US", "hardware", "completed", 4, 2, 8, 55.0, 36.0),
    (date(2026, 5, 1), "NA", "US", "hardware", "refunded", 1, 1, 1, 7.5, 7.5),
    (date(2026, 5, 2), None, None, None, None, 1, 1, 1, 4.0, 3.0),
    (date(2026, 5, 2), "EMEA", "DE", "software", "completed", 2, 2, 2, 2.01, 2.02),
]


def run_summary_on_lines(spark, base_dir, lines):
    (base_dir / "feed.csv").write_text("\n".join([HEADER, *lines]))
    return run_daily_summary(spark, str(base_dir / "feed.csv"), str(base_dir / "out"))


def make_record_on_day(day, **overrides):
    return make_record(event_ts=f"2024-01-{day:02d}T23:59:59", **overrides)


def list_partition_files(table_dir, day):
    return sorted(table_dir.glob(f"event_date=2024-01-{day:02d}/*.parquet"))


def counts_by_day(summary):
    rows = summary.collect()
    return {
        row.event_date.day: (row.transaction_count, row.unique_customers)
        for row in rows
    }


def test_summary_is_sorted_with_nulls_first(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("\n".join([HEADER, *reversed(EDGE_FEED)]))
    transactions = clean_transactions(read_transactions(spark, str(tmp_path)))
    assert to_tuples(summarize_transactions(transactions)) == EDGE_SUMMARY


def test_job_returns_counts_and_writes_sorted_gzip_files_partitioned_by_date(
    spark, tmp_path
):
    assert run_summary_on_lines(spark, tmp_path, EDGE_FEED) == (23, 8)
    assert_same_rows(read_summary(spark, str(tmp_path / "out")), EDGE_SUMMARY)

    files = [
        pq.ParquetFile(path)
        for path in sorted(tmp_path.glob("out/event_date=*/*.parquet"))
    ]
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "GZIP"
    }
    stored_rows = [row for file in files for row in to_tuples(file.read())]
    assert stored_rows == [row[1:] for row in EDGE_SUMMARY]


def test_rerun_removes_output_of_previous_and_interrupted_runs(
    spark, configure, tmp_path
):
    run_summary_on_lines(spark, tmp_path, EDGE_FEED)
    for stale_dir in (
        "_temporary/0/task_1/event_date=2020-01-01",
        "event_date=2024-01-10",
    ):
        (tmp_path / "out" / stale_dir).mkdir(parents=True)
        (tmp_path / "out" / stale_dir / "half-written.parquet").write_text("PAR1")

    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    run_summary_on_lines(spark, tmp_path, [make_csv_line()])
    assert [path.name for path in tmp_path.glob("out/*/")] == ["event_date=2024-01-10"]
    assert counts_by_day(read_summary(spark, str(tmp_path / "out"))) == {10: (1, 1)}


@pytest.mark.parametrize("lines", [[], EDGE_FEED[8:]])
def test_job_publishes_empty_summary_without_valid_records(spark, tmp_path, lines):
    run_summary_on_lines(spark, tmp_path, EDGE_FEED)
    assert run_summary_on_lines(spark, tmp_path, lines) == (len(lines), 0)
    assert read_summary(spark, str(tmp_path / "out")).collect() == []


def test_backfill_overwrites_adds_and_clears_only_partitions_in_range(spark, tmp_path):
    initial_df = make_cleaned_df(
        spark, [make_record_on_day(day) for day in (1, 2, 3, 5)]
    )
    publish_summary(summarize_transactions(initial_df), str(tmp_path))
    out_of_range_files = list_partition_files(tmp_path, 1) + list_partition_files(
        tmp_path, 5
    )

    records = make_df(spark, [make_record_on_day(day) for day in (1, 1, 2, 2, 4, 6)])
    for _ in range(2):
        backfill_dates(records, str(tmp_path), date(2024, 1, 2), date(2024, 1, 4))
        published_counts = counts_by_day(read_summary(spark, str(tmp_path)))
        assert published_counts == {1: (1, 1), 2: (2, 1), 4: (1, 1), 5: (1, 1)}
    assert (
        list_partition_files(tmp_path, 1) + list_partition_files(tmp_path, 5)
        == out_of_range_files
    )


def test_backfill_rejects_reversed_date_range(spark, tmp_path):
    with pytest.raises(ValueError, match="holds no date"):
        backfill_dates(
            make_df(spark, []), str(tmp_path), date(2024, 1, 2), date(2024, 1, 1)
        )


def test_finds_stale_dates_with_changed_missing_extra_or_duplicate_groups(spark):
    unchanged = make_record_on_day(1, region=None, unit_price=math.nan)
    published_df = summarize_transactions(
        make_cleaned_df(
            spark,
            [
                unchanged,
                make_record_on_day(2),
                make_record_on_day(4),
                make_record_on_day(5),
            ],
        )
    )
    published_df = published_df.union(published_df.filter("day(event_date) = 5"))
    transactions = make_cleaned_df(
        spark,
        [
            unchanged,
            make_record_on_day(2, unit_price=10.01),
            make_record_on_day(3),
            make_record_on_day(5),
        ],
    )
    counts = {2: (1, 1), 3: (0, 1), 4: (1, 0), 5: (2, 1)}
    assert_same_rows(
        find_stale_dates(published_df, transactions),
        [(date(2024, 1, day), 1, *counts[day]) for day in counts],
    )


def test_incremental_load_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    summary = incremental.IncrementalSummary(spark, str(tmp_path))
    assert summary.load(
        make_df(spark, [make_record_on_day(1), make_record_on_day(2)]), date(2024, 1, 3)
    )
    unaffected_files = list_partition_files(tmp_path / "summary", 1)

    late_df = make_df(
        spark,
        [
            make_record_on_day(2),
            make_record_on_day(2, customer_id="c2"),
            make_record_on_day(1, quantity=0),
        ],
    )
    assert summary.load(late_df, date(2024, 1, 4))
    assert not summary.load(late_df, date(2024, 1, 4))

    assert counts_by_day(summary.read()) == {1: (1, 1), 2: (3, 2)}
    assert sorted(row.last_delivery.day for row in summary.read().collect()) == [3, 4]
    assert list_partition_files(tmp_path / "summary", 1) == unaffected_files


@pytest.mark.parametrize("published_first", [False, True])
def test_retrying_interrupted_load_does_not_double_count(
    spark, tmp_path, monkeypatch, published_first
):
    summary = incremental.IncrementalSummary(spark, str(tmp_path))
    summary.load(make_df(spark, [make_record_on_day(1)]), date(2024, 1, 2))
    original_replace_dates = incremental.replace_dates

    def failing_replace_dates(df, path):
        if published_first:
            original_replace_dates(df, path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "replace_dates", failing_replace_dates)
        summary.load(make_df(spark, [make_record_on_day(1)]), date(2024, 1, 3))

    restarted = incremental.IncrementalSummary(spark, str(tmp_path))
    assert restarted.load(make_df(spark, [make_record_on_day(1)]), date(2024, 1, 3))
    assert counts_by_day(restarted.read()) == {1: (2, 1)}
