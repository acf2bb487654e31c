"""Recovery and idempotency tests for month-end close, the star schema, compaction and erasure."""

import math
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    make_cleaned_df,
    make_correction,
    make_df,
    make_record,
    utc,
)
from tillbook.schema import CLEAN_COLUMNS
from tillbook.sources import generations
from tillbook.sources.generations import GenerationStore
from tillbook.sources.tables import read_valid_transactions
from tillbook.warehouse import compaction, queries
from tillbook.warehouse.closing import Books
from tillbook.warehouse.compaction import TransactionStore
from tillbook.warehouse.erasure import RecordArchive
from tillbook.warehouse.mart import SalesMart

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))


def make_received_record(day, **overrides):
    return make_record(received_at=utc(f"2024-{day}"), **overrides)


def list_data_files(folder):
    return {
        file
        for file in folder.rglob("*.parquet")
        if "data" in file.relative_to(folder).parts
    }


def lose_all_but_one_row(rows, *_):
    return rows.selectExpr("*", "1 AS number").limit(1)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that runs a job and interrupts it just before its nth commit."""

    def run_until_commit(commit_number, job, *job_args):
        original_commit = GenerationStore.commit
        call_counter = iter(range(1, 100))

        def commit_or_interrupt(store, *args, **kwargs):
            if next(call_counter) == commit_number:
                raise InterruptedError
            original_commit(store, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(GenerationStore, "commit", commit_or_interrupt)
            job(*job_args)

    return run_until_commit


def test_closed_months_are_immutable_and_late_data_becomes_adjustments(
    spark, tmp_path, stop_at_commit
):
    rows = [
        make_received_record("02-05T23:59:59", transaction_id="in time"),
        make_received_record("02-06", transaction_id="late", quantity=2),
        make_received_record(
            "01-11", transaction_id="ahead", event_ts="2024-02-01T00:00:00", region=None
        ),
        make_received_record("01-11", transaction_id="unpriced", unit_price=math.nan),
    ]
    correction_rows = [
        make_correction(1, "2024-03-10", "void", transaction_id="ahead"),
        make_correction(
            2, "2024-03-10", transaction_id="late", status="refunded", unit_price=1.005
        ),
    ]
    records = make_df(spark, rows)
    corrections = make_df(spark, correction_rows, "transaction_corrections")
    books = Books(spark, str(tmp_path))
    stop_at_commit(1, books.close, records, corrections, FEB)
    books.close(records, corrections, FEB)
    closed_month_files = list_data_files(tmp_path)
    for last_month in (APR, APR, JAN):
        books.close(records, corrections, last_month)

    assert closed_month_files < list_data_files(tmp_path)
    assert_same_rows(
        books.read(),
        [
            (JAN, JAN, "NA", "completed", False, 1, 1, 10.0, 1, 1, 10.0),
            (FEB, JAN, "NA", "completed", True, 2, 3, 30.0, 1, 2, 20.0),
            (FEB, FEB, None, "completed", False, 1, 1, 10.0, 1, 1, 10.0),
            (MAR, JAN, "NA", "completed", True, 1, 1, 10.0, -1, -2, -20.0),
            (MAR, JAN, "NA", "refunded", True, 1, 1, 1.01, 1, 1, 1.01),
            (MAR, FEB, None, "completed", True, 0, 0, 0.0, -1, -1, -10.0),
        ],
    )


def test_surrogate_keys_follow_arrival_order_and_are_stable_across_retries(
    spark, tmp_path, stop_at_commit
):
    catalog = make_df(spark, [("p1", "listed", 1.0)], "product_catalog")
    markets = make_df(spark, [("US", "AMER")], "markets")
    january_rows = [make_record(customer_id=customer) for customer in ("m", "Z", "m")]
    january_rows.append(make_record(customer_id="A", quantity=0))
    february_rows = [
        make_received_record("02-01", customer_id="B", product_id=None, country="AQ")
    ]

    mart = SalesMart(spark, str(tmp_path))
    assert mart.load(make_df(spark, january_rows), catalog, markets) == [JAN]
    inputs = (make_df(spark, january_rows + february_rows), catalog, markets)
    stop_at_commit(2, mart.load, *inputs)
    assert [mart.load(*inputs) for _ in range(2)] == [[FEB], []]

    shared_dims = (1, "p1", "listed", 1, "US", "AMER")
    facts = mart.read()
    expected = [(2, "m", *shared_dims), (1, "Z", *shared_dims), (2, "m", *shared_dims)]
    expected.append((3, "B", 0, None, None, 2, "AQ", None))
    assert_same_rows(facts.select(facts.columns[2:10]), expected)
    with pytest.raises(RuntimeError, match="market_key 9 has 0 rows"):
        mart.check_keys(
            spark.sql("SELECT 1L customer_key, 0L product_key, 9L market_key")
        )


def test_compaction_minimizes_file_count_and_clusters_by_customer(spark, data_dir):
    compacted = queries.compact_transaction_store(
        spark, f"{data_dir}/sf0.001", max_rows=100
    )
    original = read_valid_transactions(spark, f"{data_dir}/sf0.001")
    assert_same_rows(compacted.select(*CLEAN_COLUMNS), original.select(*CLEAN_COLUMNS))

    files_by_month = defaultdict(lambda: defaultdict(list))
    for row in compacted.collect():
        assert row.event_month == row.event_date.replace(day=1)
        files_by_month[row.event_month][row.file_no].append(row.customer_id)
    assert len(compacted.inputFiles()) == sum(map(len, files_by_month.values()))
    for files in files_by_month.values():
        ids_per_file = [files[file_no] for file_no in range(1, len(files) + 1)]
        assert all(0 < len(ids) <= 100 for ids in ids_per_file)
        assert len(ids_per_file) == math.ceil(sum(map(len, ids_per_file)) / 100)
        assert all(
            max(ids) <= min(next_ids) for ids, next_ids in pairwise(ids_per_file)
        )


def test_compaction_rewrites_only_changed_months_without_data_loss(
    spark, tmp_path, stop_at_commit, monkeypatch
):
    store = TransactionStore(spark, str(tmp_path))
    store.add(
        make_cleaned_df(
            spark,
            [
                make_received_record(f"01-{11 + n}", customer_id="abbbc"[n])
                for n in range(5)
            ],
        )
    )
    stop_at_commit(2, store.compact, 2)
    assert store.compact(2) == ({"2024-01-01": (5, 3)}, [])
    january_files = list_data_files(tmp_path / "rows")
    assert len(january_files) == 3 and store.compact(2) == ({}, [])

    store.add(
        make_cleaned_df(
            spark, [make_record(customer_id="c", event_ts="2024-02-01T00:00:00")] * 2
        )
    )
    assert store.of_customer("c").count() == 3
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="number of rows"
    ):
        patch.setattr(compaction, "number_in_order", lose_all_but_one_row)
        store.compact(2)
    assert store.compact(2).files == {"2024-02-01": (1, 1)}
    assert january_files < list_data_files(tmp_path / "rows")
    assert_same_rows(store.of_customer("b").select("file_no"), [(1,), (2,), (2,)])
    assert store.read().count() == 7


@pytest.fixture
def archive(spark, tmp_path):
    # The malformed line is synthetic.
    rows = [
        make_record(customer_id=" gone"),
        make_record(customer_id="GONE ", _corrupt_record="gone,x"),
    ]
    rows += [make_record(customer_id=customer) for customer in ("back", "é", " ", None)]
    rows.append(make_received_record("02-01", customer_id="É"))
    correction_rows = [make_correction(1, "2024-01-31T23:59:59", customer_id="Gone")]
    correction_rows.append(make_correction(2, "2024-02-01", customer_id="BACK"))
    record_archive = RecordArchive(spark, str(tmp_path))
    record_archive.open(
        make_df(spark, rows), make_df(spark, correction_rows, "transaction_corrections")
    )
    return record_archive


def test_expired_customers_are_erased_from_all_data_files(
    archive, tmp_path, stop_at_commit
):
    february_files = {
        file for file in list_data_files(tmp_path) if "month=2024-02-01" in file.parts
    }
    stop_at_commit(1, archive.erase_expired, utc("2024-02-01"))
    assert archive.erase_expired(utc("2024-02-01")) == (2, 4, [])
    files = list_data_files(tmp_path)
    assert archive.erase_expired(utc("2024-02-01")) == (0, 0, [])
    assert february_files < files == list_data_files(tmp_path)

    assert (
        "gone"
        not in str([pq.ParquetFile(file).read().to_pylist() for file in files]).lower()
    )
    assert_same_rows(
        archive.read().select("customer_id", "_corrupt_record"),
        [
            (customer, None)
            for customer in ("back", "BACK", "É", " ", None, *["ERASED"] * 3)
        ]
        + [("ERASED", "ERASED")],
    )


def test_erasure_reports_but_does_not_delete_folders_from_previous_runs(
    archive, tmp_path, monkeypatch
):
    monkeypatch.setattr(generations, "_made_in_this_run", set())
    files_before = list_data_files(tmp_path)
    (stale_dir,) = archive.erase_expired(utc("2024-02-01")).leftovers
    assert "month=2024-01-01/generation=delivery-" in stale_dir
    assert files_before < list_data_files(tmp_path)
    assert archive.read().count() == 9
