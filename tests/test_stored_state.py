"""Tests for state persisted between runs: batch tables, keyed tables, ledger and quarantine."""

from types import SimpleNamespace

import pytest

from tests.support import (
    archive,
    assert_same_rows,
    make_cleaned_df,
    make_correction,
    make_csv_line,
    make_df,
    make_record,
)
from tillbook.corrections.ledger import Ledger
from tillbook.quality.files import quarantine
from tillbook.schema import HEADER
from tillbook.sources.batches import BatchTable
from tillbook.sources.keyed_table import KeyedTable
from tillbook.workspace import (
    create_scratch_folder,
    shared_folder,
    get_target_parallelism,
)


def simulate_partial_write(batch_dir):
    batch_dir.mkdir(parents=True)
    (batch_dir / "part-0.parquet").write_text("PAR1")


def test_batch_table_ignores_partial_writes_and_duplicate_batches(spark, tmp_path):
    batches = BatchTable(spark, str(tmp_path), {"id": "bigint"})
    assert batches.read().collect() == []
    batches.append(spark.range(1), 9)
    simulate_partial_write(tmp_path / "batch=10")
    assert_same_rows(batches.read(), [(0, 9)])

    batches.append(spark.range(5, 6), 10)
    batches.append(spark.range(7, 8), 10)
    assert batches.completed() == [9, 10]
    assert_same_rows(batches.read(), [(0, 9), (5, 10)])


@pytest.mark.parametrize("changes_per_snapshot", [2, 20])
def test_keyed_table_applies_upserts_and_deletes_in_order(
    spark, tmp_path, changes_per_snapshot
):
    schema = {"key": "string", "value": "int"}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], changes_per_snapshot)
    table.create(
        make_df(
            spark, [("a", 0), ("b", 0), ("c", 0), (None, 0)], "key string, value int"
        )
    )
    change_batches = [
        [("a", 1, False), ("b", None, True), ("d", 1, False)],
        [(None, 2, False), ("d", None, True)],
        [("b", 3, False), ("a", None, True)],
    ]
    for version, changes in enumerate(change_batches, 1):
        table.upsert(
            make_df(spark, changes, "key string, value int, deleted boolean"), version
        )

    assert table.version() == 3
    assert_same_rows(table.read(), [("b", 3), ("c", 0), (None, 2)])
    assert_same_rows(table.read(1), [("a", 1), ("c", 0), ("d", 1), (None, 0)])
    lookup_keys = make_df(spark, [("a",), ("b",), (None,), ("unknown",)], "key string")
    assert_same_rows(table.lookup(lookup_keys, 3), [("b", 3), (None, 2)])
    assert_same_rows(table.lookup(lookup_keys, 1), [("a", 1), (None, 0)])
    assert (tmp_path / "snapshots" / "batch=2").exists() == (changes_per_snapshot == 2)


CORRECTIONS = [
    make_correction(1, "2024-01-10T12:59:59", transaction_id="too early", quantity=2),
    make_correction(2, "2024-01-10T13:00:00", transaction_id="same time", quantity=3),
    make_correction(9, "2024-01-11", transaction_id="voided", quantity=4),
    make_correction(4, "2024-01-12", "void", transaction_id="voided"),
    make_correction(5, "2024-01-12", "void", transaction_id="revived"),
    make_correction(6, "2024-01-12", transaction_id="revived", quantity=5),
    make_correction(7, "2024-01-13", transaction_id="revived", quantity=0),
    make_correction(8, "2024-01-13", "review", transaction_id="revived"),
    make_correction(3, "2024-01-01", transaction_id="new", quantity=6),
]


@pytest.mark.parametrize(
    "merges",
    [
        [CORRECTIONS, CORRECTIONS],
        [CORRECTIONS[5:], CORRECTIONS[3:5], [], CORRECTIONS[:3] * 2],
    ],
)
def test_ledger_is_unaffected_by_order_batching_replays_and_partial_writes(
    spark, tmp_path, merges
):
    ids = ("too early", "same time", "voided", "revived")
    transactions = make_cleaned_df(
        spark, [make_record(transaction_id=transaction_id) for transaction_id in ids]
    )
    simulate_partial_write(tmp_path / "changes" / "batch=2")
    for corrections in merges:
        ledger = Ledger(spark, str(tmp_path))
        ledger.open(transactions)
        ledger.merge(make_df(spark, corrections, "transaction_corrections"))
    assert_same_rows(
        ledger.transactions().select("transaction_id", "quantity", "correction_id"),
        [("too early", 1, None), ("same time", 3, 2), ("revived", 5, 6), ("new", 6, 3)],
    )


def test_quarantine_is_idempotent(spark, tmp_path):
    invalid_line = make_csv_line(quantity=0, unit_price=-1)
    lines = make_df(
        spark,
        archive({"a.csv": [HEADER, invalid_line, make_csv_line(), invalid_line]}),
        "landing_lines",
    )
    quarantine(lines, str(tmp_path))
    expected = [
        ("a.csv", line_number, invalid_line, "bad_quantity") for line_number in (2, 4)
    ]
    assert_same_rows(quarantine(lines, str(tmp_path)), expected)

    new_lines = make_df(spark, archive({"b.csv": [HEADER, "a,b"]}), "landing_lines")
    expected.append(("b.csv", 2, "a,b", "malformed"))
    assert_same_rows(quarantine(new_lines, str(tmp_path)), expected)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert first.startswith(shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    # Stub a session running on a cluster.
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(("executors", "width"), [("0", 200), ("500", 2000)])
def test_target_parallelism_uses_full_capacity_during_cluster_startup(executors, width):
    # Stub a session that has no executors yet.
    context = SimpleNamespace(master="yarn", defaultParallelism=2)
    spark_conf = {"spark.sql.shuffle.partitions": "200", "spark.executor.cores": "4"}
    spark_conf["spark.dynamicAllocation.maxExecutors"] = executors
    assert (
        get_target_parallelism(SimpleNamespace(conf=spark_conf, sparkContext=context))
        == width
    )
