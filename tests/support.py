"""Test data builders and assertion helpers."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.operators.cleaning import clean_transactions
from tillbook.schema import FIELDS
from tillbook.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_record(**overrides):
    """Build a valid raw transaction record with optional field overrides."""
    return {
        "transaction_id": "T0000000001",
        "customer_id": "c1",
        "event_ts": "2024-01-10T12:00:00",
        "region": "NA",
        "country": "US",
        "product_id": "p1",
        "product_category": "hardware",
        "quantity": 1,
        "unit_price": 10.0,
        "discount_pct": 0.0,
        "payment_method": "credit",
        "status": "completed",
        "_corrupt_record": None,
        "received_at": utc("2024-01-10T13:00:00"),
    } | overrides


def make_sale(sale_time, **overrides):
    """Build a record with a 2024 event time, given as "01-31" (midnight) or "01-31T12:30"."""
    return make_record(
        event_ts=datetime.fromisoformat(f"2024-{sale_time}").isoformat(), **overrides
    )


def make_correction(correction_id, corrected_at, change_type="restate", **overrides):
    """Build a correction record that includes the transaction fields from `make_record`."""
    metadata = {"correction_id": correction_id, "corrected_at": utc(corrected_at)}
    return metadata | {"change_type": change_type} | make_record(**overrides)


def make_csv_line(**overrides):
    """Build a record with `make_record` and format it as a CSV feed line."""
    record = make_record(**overrides)
    return ",".join(
        "" if record[name] is None else str(record[name]) for name in FIELDS
    )


def archive(files):
    """Build landing archive rows from a mapping of file name to lines."""
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "received_at": utc("2024-01-11"),
        }
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def make_arrow_table(rows, schema, zone="UTC"):
    """Build an Arrow table from dicts or tuples. `schema` is a table name or a flat DDL string."""
    types = _ARROW_TYPES | {"timestamp": pa.timestamp("us", zone)}
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({n: types[dtype] for n, dtype in columns.items()})
    )


def make_df(spark, rows, schema="raw_transactions"):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_cleaned_df(spark, rows):
    return clean_transactions(make_df(spark, rows))


def write_parquet(path, rows, schema):
    """Write rows to Parquet with timezone-naive timestamps, matching the warehouse format."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema, zone=None), path)


def write_tables(folder, **tables):
    """Write every table in `SCHEMAS` to `folder` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_parquet(f"{folder}/{name}.parquet", tables.get(name, []), name)
    return str(folder)


def run_sql(statement, tables_dir):
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(statement).to_arrow_table()


def to_tuples(result):
    """Convert a DataFrame or Arrow table to tuples, with timestamps as naive UTC datetimes."""
    return list(
        zip(*(column.to_pylist() for column in _to_normalized_arrow(result).columns))
    )


def assert_same_rows(actual, expected, tolerance=0.0):
    """Assert that rows match in any order. NaNs are equal, and floats may differ by `tolerance`."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        pairs = zip(left, right, strict=True)
        assert all(
            _values_equal(a, b, tolerance) for a, b in pairs
        ), f"{left} instead of {right}"


def assert_same_table(actual, expected, tolerance=0.0):
    """Assert that column names, column types and rows match."""
    actual, expected = _to_normalized_arrow(actual), _to_normalized_arrow(expected)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected, tolerance)


def _to_normalized_arrow(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0:.9e}" for value in row if isinstance(value, float)
    ]


def _values_equal(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        is_close = math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return is_close or (math.isnan(a) and math.isnan(b))
    return a == b
