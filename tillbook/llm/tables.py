"""Corpus tables, each stored as `<tables_dir>/<name>.parquet` (a file or a directory)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table with its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% split held out from training. False for null ids."""
    return F.expr("crc32(string(doc_id)) % 5 <=> 0")
