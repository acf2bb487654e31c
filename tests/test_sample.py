"""Tests for the deterministic sample feed."""

import numpy as np
import pytest

from tests.support import assert_same_table, make_df
from tillbook import (
    clean_transactions,
    generate_transactions,
    read_transactions,
    write_sample,
)
from tillbook.plans.daily_summary import summarize_and_count
from tillbook.schema import FIELDS, HEADER
from tillbook.sources.sample import LAST_VALID_RECORD, generate_sample_records


def test_default_sample_matches_expected_lines_and_totals(spark, tmp_path):
    feed_dir = tmp_path / "new" / "feed"
    assert write_sample(spark, str(feed_dir)) == 100_000

    files = [file.read_text().splitlines() for file in sorted(feed_dir.glob("*.csv"))]
    assert {lines[0] for lines in files} == {HEADER}
    assert files[0][1] == (
        "tx-000001,cust-00002,2026-05-01T00:00:00,NA,US,"
        "sku-1002,hardware,2,71.50,0.01,invoice,completed"
    )
    assert files[-1][-1] == (
        "tx-100000,cust-00001,2028-06-02T21:09:00,LATAM,BR,"
        "sku-3001,services,1,144.00,0.04,card,completed"
    )

    summary, counts = summarize_and_count(read_transactions(spark, str(feed_dir)))
    assert counts == (100_000, 100_000)
    totals = summary.selectExpr(
        "count(*)",
        "count(DISTINCT event_date)",
        "sum(unique_customers)",
        "sum(units_sold)",
        "round(sum(gross_revenue), 2)",
        "round(sum(net_revenue), 2)",
    )
    assert totals.first() == (
        18_336,
        764,
        100_000,
        300_000,
        55_125_873.03,
        53_701_123.72,
    )


def test_generated_records_match_csv_after_overwrite(spark, tmp_path):
    write_sample(spark, str(tmp_path), 900)
    write_sample(spark, str(tmp_path), 500)
    csv_records = read_transactions(spark, str(tmp_path)).select(*FIELDS)
    assert_same_table(generate_transactions(spark, 500), csv_records)


def test_timestamps_continue_past_last_valid_record(spark):
    records = generate_sample_records(
        spark.range(LAST_VALID_RECORD, LAST_VALID_RECORD + 2)
    )
    assert records.select("transaction_id", "event_ts").collect() == [
        ("tx-381249557", "9999-12-31T23:56:00"),
        ("tx-381249558", "+10000-01-01T00:07:00"),
    ]
    assert clean_transactions(records).select("transaction_id").collect() == [
        ("tx-381249557",)
    ]


def test_timestamps_are_correct_for_small_and_large_ids(spark):
    ids = [19_125_426, 19_125_427, *(7**power for power in range(17))]
    expected = np.datetime64("2026-05-01T00:00:00") + (
        np.array(ids) - 1
    ) * np.timedelta64(11, "m")
    records = generate_sample_records(
        make_df(spark, [(n,) for n in ids], "id bigint")
    ).collect()
    assert [row.event_ts.lstrip("+") for row in records] == list(map(str, expected))


@pytest.mark.parametrize("row_count", [0, -1, 2.5, "7", True])
def test_invalid_row_count_raises_before_writing(spark, tmp_path, row_count):
    with pytest.raises(ValueError, match="whole number"):
        write_sample(spark, str(tmp_path / "feed"), row_count)
    assert not (tmp_path / "feed").exists()
