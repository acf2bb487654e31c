"""Readers for warehouse tables stored at `<tables_dir>/<name>.parquet` (a file or a directory).

Explicit schemas avoid opening files for schema inference. Timestamps are stored as timezone-naive
UTC; declaring them as `timestamp` yields the same instant regardless of the session time zone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.cleaning import clean_transactions, filter_finite_amounts
from tillbook.schema import FIELD_TYPES, RECORD_TYPES, to_ddl
from tillbook.sources.file_streams import (
    estimate_files_per_batch,
    configure_file_stream,
)
from tillbook.workspace import create_scratch_folder

SCHEMAS = {
    "raw_transactions": f"{to_ddl(RECORD_TYPES)}, received_at timestamp",
    "landing_lines": "file_name string, line_no bigint, line_text string, received_at timestamp",
    "transaction_corrections": (
        f"correction_id bigint, corrected_at timestamp, change_type string, {to_ddl(FIELD_TYPES)}"
    ),
    "product_catalog": "product_id string, product_category string, base_price double",
    "markets": "country string, region string",
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the storage path of a table."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream existing and new files from a table stored as a directory."""
    reader = configure_file_stream(
        spark.readStream.schema(SCHEMAS[name]), files_per_batch
    )
    return reader.parquet(table_path(tables_dir, name))


def replay_table(
    spark: SparkSession, tables_dir: str, name: str, num_batches: int
) -> DataFrame:
    """Replay a table as a stream of about `num_batches` micro-batches (more if it is very large).

    A table with enough files is streamed in place. Otherwise it is first split into more files,
    each holding a contiguous range of rows to simulate incremental deliveries.
    """
    table = read_table(spark, tables_dir, name)
    num_files = len(table.inputFiles())
    if num_files < num_batches:
        tables_dir = create_scratch_folder(spark, "replay")
        num_partitions = num_batches * spark.sparkContext.defaultParallelism
        partition_id = F.expr(
            f"int(_metadata.row_index * {num_partitions * num_files} div {max(table.count(), 1)})"
        )
        table.repartitionById(num_partitions, partition_id).write.parquet(
            table_path(tables_dir, name)
        )
    files_per_batch = estimate_files_per_batch(
        spark, table_path(tables_dir, name), num_batches
    )
    return stream_table(spark, tables_dir, name, files_per_batch)


def raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all raw transaction records, without validation."""
    return read_table(spark, tables_dir, "raw_transactions")


def read_valid_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read valid records with derived columns and `received_at`, the input to most reports."""
    return clean_transactions(raw_transactions(spark, tables_dir))


def read_finite_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read valid records with finite amounts, the input to financial reports."""
    return filter_finite_amounts(read_valid_transactions(spark, tables_dir))
