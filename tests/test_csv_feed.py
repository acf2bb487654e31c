"""Tests for reading and writing the CSV feed. All lines, including corrupt ones, are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import archive, assert_same_rows, make_csv_line, make_df, make_record
from tillbook import read_transactions, run_daily_summary, write_transactions
from tillbook.quality.files import recover_records
from tillbook.schema import CORRUPT_RECORD, FIELDS, HEADER
from tillbook.sources.landing import parse_landed_records, restore_files

MALFORMED = [
    make_csv_line() + ",extra",
    make_csv_line().rpartition(",")[0],
    make_csv_line(quantity="2.0"),
    make_csv_line(quantity=" 2"),
    make_csv_line(quantity=2**31),
    make_csv_line(unit_price="$3"),
    make_csv_line(discount_pct="5%"),
    HEADER,
    "# end of export",
]


def read_lines(spark, input_dir, lines, line_end="\n"):
    (input_dir / "feed.csv").write_bytes(line_end.join(lines).encode())
    return read_transactions(spark, str(input_dir))


def test_malformed_records_keep_raw_line_and_parsable_fields(spark, tmp_path):
    rows = read_lines(spark, tmp_path, [HEADER, *MALFORMED]).collect()
    assert [row[CORRUPT_RECORD] for row in rows] == MALFORMED
    assert (rows[2].quantity, rows[2].unit_price, rows[2].status) == (
        None,
        10.0,
        "completed",
    )


@pytest.mark.parametrize("columns", [[], ["status"], ["transaction_id", "quantity"]])
def test_corrupt_record_detection_is_unaffected_by_column_pruning(
    spark, tmp_path, columns
):
    records = read_lines(spark, tmp_path, [HEADER, make_csv_line(), *MALFORMED])
    corrupt_df = records.filter(F.col(CORRUPT_RECORD).isNotNull()).select(*columns)
    assert corrupt_df.count() == len(corrupt_df.collect()) == len(MALFORMED)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_skips_blank_lines_and_first_non_blank_line(spark, tmp_path, line_end):
    lines = [
        "",
        "  ",
        make_csv_line(quantity=1),
        "",
        make_csv_line(quantity=2),
        " ",
        "",
    ]
    rows = read_lines(spark, tmp_path, lines, line_end).collect()
    assert [(row.quantity, row.status) for row in rows] == [(2, "completed")]


def test_reads_very_wide_lines(spark, tmp_path):
    commas = "," * 2_000_000
    wide_lines = [
        make_csv_line(quantity=2, country='"a,b"') + commas,
        make_csv_line(quantity=3) * 5000,
        commas,
    ]
    wide_lines.append(make_csv_line(quantity=4, status=f'"open,"{commas}"'))
    lines = [
        HEADER + commas,
        *wide_lines,
        make_csv_line(quantity=5, status=f'"{commas}"'),
    ]
    archived_df = parse_landed_records(
        make_df(spark, archive({"feed.csv": lines}), "landing_lines")
    )
    (tmp_path / "feed").mkdir()
    for records in (read_lines(spark, tmp_path / "feed", lines), archived_df):
        actual = {row.quantity: row[CORRUPT_RECORD] for row in records.collect()}
        assert actual == dict(zip((2, 3, None, 4, 5), (*wide_lines, None)))
    assert run_daily_summary(spark, f"{tmp_path}/feed", f"{tmp_path}/summary") == (5, 1)


def test_file_split_across_partitions_skips_only_header(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    records = read_lines(
        spark, tmp_path, [HEADER, *(make_csv_line(quantity=n) for n in range(300))]
    )
    assert_same_rows(records.select("quantity"), [(n,) for n in range(300)])


def test_parses_fields_without_normalization(spark, tmp_path):
    line = '"",  ,null,NA,"Korea, South","a\\", x ,+3, 1e2,NaN,,"say ""hi"""'
    expected = (
        None,
        "  ",
        "null",
        "NA",
        "Korea, South",
        "a\\",
        " x ",
        3,
        100.0,
        math.nan,
    )
    records = read_lines(spark, tmp_path, [HEADER, line])
    assert_same_rows(records, [(*expected, None, 'say "hi"', None)])


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        " a ",
        " ",
        "a,b",
        '"',
        '""',
        'a"b',
        '"a",',
        "\\",
        '\\"',
        "#a",
        "NA",
        "null",
    ]
    texts += ["\t", None, "é😀", "x" * 20_000]
    prices = [0.1 + 0.2, 1e-7, 1e21, 5e-324, math.nan, math.inf, -math.inf, None]
    rows = [
        make_record(transaction_id=text, country=text, status=text) for text in texts
    ]
    records = make_df(spark, rows + [make_record(unit_price=price) for price in prices])
    write_transactions(records.repartition(3), str(tmp_path))

    assert_same_rows(
        read_transactions(spark, str(tmp_path)), records.drop("received_at")
    )
    headers = [
        file.read_text("utf-8").splitlines()[0] for file in tmp_path.glob("*.csv")
    ]
    assert headers == [HEADER] * 3


def test_restored_files_match_originals(spark, tmp_path):
    files = {
        "a.csv": ["", HEADER, *(make_csv_line(quantity=n) for n in range(500)), "  "],
        "b é/..csv": [make_csv_line(), *MALFORMED],
    }
    lines = make_df(spark, archive(files), "landing_lines").repartition(5)
    restore_files(lines, str(tmp_path / "files"))
    restored = [
        file.read_text("utf-8").splitlines() for file in tmp_path.glob("files/*/part-*")
    ]
    assert sorted(restored) == sorted(files.values())


@pytest.mark.parametrize("lines_per_piece", [1, 4, 1000])
def test_files_and_archived_lines_yield_the_same_records(
    spark, tmp_path, lines_per_piece
):
    files = {
        "late header.csv": [""] * 5
        + [HEADER, make_csv_line(), "\t", *MALFORMED, *[""] * 5, make_csv_line()],
        "no header.csv": [make_csv_line(quantity=n) for n in range(6)],
        "blank.csv": [" "],
    }
    lines = make_df(spark, archive(files), "landing_lines")
    restore_files(lines, str(tmp_path / "files"), lines_per_piece)
    restored_df = read_transactions(spark, str(tmp_path / "files"))
    assert restored_df.count() == len(MALFORMED) + 2 + 5
    assert_same_rows(
        restored_df, parse_landed_records(lines).select(*FIELDS, CORRUPT_RECORD)
    )


def test_recovers_records_from_headerless_and_semicolon_delimited_files(spark):
    def with_semicolons(*lines):
        return [line.replace(",", ";") for line in lines]

    files = {
        "sound.csv": [HEADER, make_csv_line(), *with_semicolons(make_csv_line())],
        "headless.csv": ["", make_csv_line(quantity=2, country="a;b"), make_csv_line()],
        "headless and invalid.csv": [make_csv_line(quantity=0), make_csv_line()],
        "semicolons.csv": with_semicolons(
            HEADER, make_csv_line(quantity=3), "", *MALFORMED
        ),
        "both.csv": with_semicolons(
            make_csv_line(quantity=4), make_csv_line(quantity=-1)
        ),
        "blank.csv": [" "],
    }
    recovered_df = recover_records(make_df(spark, archive(files), "landing_lines"))
    expected = [
        ("headless.csv", 2, "missing_header", make_record(quantity=2, country="a;b")),
        ("semicolons.csv", 2, "semicolons", make_record(quantity=3)),
        ("both.csv", 1, "semicolons", make_record(quantity=4)),
    ]
    assert_same_rows(
        recovered_df.select("file_name", "line_no", "fault", *FIELDS),
        [
            (*metadata, *(record[name] for name in FIELDS))
            for *metadata, record in expected
        ],
    )
