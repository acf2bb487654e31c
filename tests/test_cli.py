"""End-to-end CLI tests, from argument parsing to output files."""

from pathlib import Path

import pytest

from tests.support import (
    archive,
    make_correction,
    make_csv_line,
    make_record,
    utc,
    write_parquet,
    write_tables,
)
from tillbook import read_summary, read_transactions
from tillbook.catalog import discover_queries
from tillbook.cli import build_parser, main
from tillbook.commands import STREAMS
from tillbook.corrections.ledger import Ledger
from tillbook.streaming.summaries import LandingSummary


@pytest.fixture
def feed(spark, tmp_path, capsys):
    main(["generate", f"{tmp_path}/feed", "300"])
    assert "300 records written" in capsys.readouterr().out
    return f"{tmp_path}/feed"


def count_transactions(summary_df):
    return sum(row.transaction_count for row in summary_df.collect())


def test_generate_and_summarize_share_default_feed_path():
    generate_args, summarize_args = (
        build_parser().parse_args([name]) for name in ("generate", "summarize")
    )
    assert (generate_args.feed, generate_args.rows) == (summarize_args.feed, 100_000)
    assert summarize_args.master is None


@pytest.mark.parametrize("rows", ["0", "-5", "1.5", "many"])
def test_invalid_row_count_exits_with_error(tmp_path, rows):
    with pytest.raises(SystemExit) as exc_info:
        main(["generate", str(tmp_path), rows])
    assert exc_info.value.code != 0


def test_summarize_reports_record_counts(spark, feed, tmp_path, capsys):
    main(["summarize", feed, f"{tmp_path}/out"])
    assert "300 valid records" in capsys.readouterr().out
    assert count_transactions(read_summary(spark, f"{tmp_path}/out")) == 300


def test_backfill_accepts_date_range(spark, feed, tmp_path):
    main(["backfill", feed, f"{tmp_path}/out", "2026-05-01", "2026-05-01"])
    assert count_transactions(read_summary(spark, f"{tmp_path}/out")) == 131


def test_reconcile_fails_until_missing_dates_are_backfilled(feed, tmp_path, capsys):
    main(["backfill", feed, f"{tmp_path}/out", "2026-05-01", "2026-05-02"])
    with pytest.raises(SystemExit, match="1 dates need a backfill"):
        main(["reconcile", feed, f"{tmp_path}/out"])
    assert (
        "2026-05-03: 24 stale groups, 0 of 38 transactions" in capsys.readouterr().out
    )

    main(["backfill", feed, f"{tmp_path}/out", "2026-05-03", "2026-05-03"])
    main(["reconcile", feed, f"{tmp_path}/out"])


def test_report_filters_published_summary_by_date_range(spark, feed, tmp_path):
    main(["summarize", feed, f"{tmp_path}/out"])
    main(
        ["report", f"{tmp_path}/out", f"{tmp_path}/report", "2026-05-01", "2026-05-01"]
    )
    assert count_transactions(spark.read.parquet(f"{tmp_path}/report")) == 131


def test_rejects_output_path_overlapping_input(spark, feed, tmp_path):
    for command in ("summarize", "export"):
        for output_path in (f"file:{feed}/", str(tmp_path), f"{feed}/summary"):
            with pytest.raises(ValueError, match="overlaps the input"):
                main([command, feed, output_path])
    main(["export", feed, f"{feed}-copy"])
    assert read_transactions(spark, feed).count() == 300


def test_quarantine_reports_quarantined_line_count(spark, tmp_path, capsys):
    lines = archive({"a.csv": ["header", make_csv_line(), make_csv_line(quantity=0)]})
    main(
        ["quarantine", write_tables(tmp_path, landing_lines=lines), f"{tmp_path}/held"]
    )
    assert "1 lines held" in capsys.readouterr().out


@pytest.mark.parametrize("job", STREAMS)
def test_stream_persists_output_for_each_job(spark, tmp_path, job):
    tables = {
        "raw_transactions": [
            make_record(event_ts=f"2024-01-10T12:00:0{n}") for n in range(5)
        ],
        "transaction_corrections": [
            make_correction(1, "2024-02-01", status="refunded")
        ],
    }
    for name, rows in tables.items():
        write_parquet(tmp_path / f"{name}.parquet" / "first.parquet", rows, name)
    main(["stream", str(tmp_path), f"{tmp_path}/job", job])
    job_type, _ = STREAMS[job]
    assert job_type(spark, f"{tmp_path}/job").read().count() > 0


def test_export_copies_valid_records(spark, feed, tmp_path):
    main(["export", feed, f"{tmp_path}/out"])
    assert read_transactions(spark, f"{tmp_path}/out").count() == 300


def test_sample_job_logs_record_counts(spark, tmp_path, caplog):
    tables_dir = write_tables(tmp_path / "tables", raw_transactions=[make_record()] * 7)
    main(["query", "sample_summary_job", tables_dir, f"{tmp_path}/out"])
    assert "7 records read, 7 of them valid" in caplog.messages


def test_refresh_loads_each_intraday_delivery_once(spark, feed, tmp_path, capsys):
    for delivery_time in ("2026-05-04", "2026-05-04T13:00", "2026-05-04T15:00+02:00"):
        main(["refresh", feed, f"{tmp_path}/out", delivery_time])
    assert capsys.readouterr().out.endswith("was loaded before\n")
    assert count_transactions(read_summary(spark, f"{tmp_path}/out/summary")) == 600


def test_watch_processes_existing_landing_files(spark, feed, tmp_path):
    main(["watch", feed, f"{tmp_path}/out"])
    assert count_transactions(LandingSummary(spark, f"{tmp_path}/out").read()) == 300


def test_merge_creates_ledger_and_applies_corrections(spark, tmp_path):
    corrections = [make_correction(1, "2024-02-01", quantity=7)]
    tables_dir = write_tables(
        tmp_path, raw_transactions=[make_record()], transaction_corrections=corrections
    )
    main(["merge", tables_dir, f"{tmp_path}/ledger"])
    assert Ledger(spark, f"{tmp_path}/ledger").transactions().first().quantity == 7

    deliveries = [
        make_record(quantity=8, received_at=utc("2024-01-20")),
        make_record(transaction_id="new", quantity=2, received_at=utc("2024-01-20")),
        make_record(transaction_id="skipped"),
    ]
    write_tables(tmp_path, raw_transactions=deliveries)
    main(["merge", tables_dir, f"{tmp_path}/ledger", "--received-from", "2024-01-20"])
    current_rows = Ledger(spark, f"{tmp_path}/ledger").transactions().collect()
    assert sorted(row.quantity for row in current_rows) == [2, 7]


def test_restored_files_can_be_summarized(spark, tmp_path, capsys):
    tables_dir = write_tables(
        tmp_path, landing_lines=archive({"a.csv": ["header", make_csv_line(), "a,b"]})
    )
    main(["restore", tables_dir, f"{tmp_path}/files"])
    main(["summarize", f"{tmp_path}/files", f"{tmp_path}/out"])
    assert "2 records read" in capsys.readouterr().out


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []


def test_named_queries_are_listed_and_accept_parameters(spark, tmp_path, capsys):
    main(["list"])
    assert "customer_rfm_scores: Each customer's scores" in capsys.readouterr().out

    tables_dir = write_tables(tmp_path, raw_transactions=[make_record()])
    command = ["query", "customer_rfm_scores", tables_dir, f"{tmp_path}/out"]
    with pytest.raises(SystemExit, match="no parameter 'today'"):
        main([*command, "today=2024-01-13"])
    main([*command, "as_of=2024-01-13"])
    assert spark.read.parquet(f"{tmp_path}/out").first().recency_days == 3
