"""Read and write the CSV feed: UTF-8, with a header line and twelve fields mapped by position."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schema import CORRUPT_RECORD, FIELDS, RECORD_TYPES, to_ddl
from tillbook.sources.file_streams import configure_file_stream

# Quotes are escaped by doubling them, as in RFC 4180, so a backslash is a literal character.
_CSV_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The parser throws on a line with more fields than this. Lines with fewer bytes can't exceed it.
_MAX_FIELDS = 4096
_RECORD_OPTIONS = _CSV_DIALECT_OPTIONS | {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
    "maxColumns": str(_MAX_FIELDS),
}

# Using line terminators as the separator and quote makes each line parse as one field. Unlike the
# text reader, the CSV reader skips each file's header, even when a file is split across tasks.
_WHOLE_LINE_OPTIONS = _CSV_DIALECT_OPTIONS | {
    "sep": "\r",
    "quote": "\n",
    "escape": "\n",
    "header": "true",
    "recursiveFileLookup": "true",
}


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or all files under a directory, without failing on malformed lines.

    Blank lines and each file's header (its first non-blank line) are skipped. A record with the
    wrong field count or an unparsable number keeps the fields that parse, and its raw line is
    stored in `_corrupt_record`.
    """
    lines = (
        spark.read.schema("line_text string").options(**_WHOLE_LINE_OPTIONS).csv(path)
    )
    return parse_lines(lines).drop("line_text")


def stream_transactions(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Stream files as they arrive under a directory, parsing them like `read_transactions`."""
    reader = spark.readStream.schema("line_text string").options(**_WHOLE_LINE_OPTIONS)
    return parse_lines(configure_file_stream(reader, files_per_batch).csv(path)).drop(
        "line_text"
    )


def parse_lines(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Parse `line_text` as CSV and append the record's fields as columns."""
    line = F.col("line_text")
    prefix = _parsable_prefix(separator)
    record = F.from_csv(
        prefix, to_ddl(RECORD_TYPES), _RECORD_OPTIONS | {"sep": separator}
    )
    is_malformed = F.col(CORRUPT_RECORD).isNotNull() | (
        F.octet_length(prefix) < F.octet_length(line)
    )
    # The generator blocks predicate pushdown, so each line is parsed once, not once per predicate.
    records = lines.select("*", F.inline(F.array(record)))
    return records.withColumn(CORRUPT_RECORD, F.when(is_malformed, line))


def write_transactions(transactions: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files (with headers) that round-trip via `read_transactions`."""
    price = F.replace(
        F.col("unit_price").cast("string"), F.lit("Infinity"), F.lit("Inf")
    )
    records = transactions.select(*FIELDS).withColumn("unit_price", price)
    records.write.options(**_CSV_DIALECT_OPTIONS).csv(
        path, mode="overwrite", header=True, emptyValue=""
    )


def _parsable_prefix(separator: str) -> Column:
    """Truncate long lines at the first extra or misquoted field; leave other lines unchanged."""
    sep = re.escape(separator)
    quoted = r'"(?:[^"]++|"")*+"'
    unquoted = f"[^{sep}]*+"
    pattern = rf'^(?:(?:{quoted}|(?!"){unquoted}){sep}){{0,{len(FIELDS)}}}+(?:{quoted}\z|{unquoted})'
    is_short = F.octet_length("line_text") < _MAX_FIELDS
    return F.when(is_short, F.col("line_text")).otherwise(
        F.regexp_extract("line_text", pattern, 0)
    )
