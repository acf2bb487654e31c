"""Data quality checks on landed CSV files, based on their archived raw lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.rules import first_violation, violates_rule, is_valid
from tillbook.operators.baskets import Baskets
from tillbook.operators.cleaning import clean_transactions, enrich
from tillbook.operators.joins import lookup_materialized
from tillbook.operators.pairs import item_pairs
from tillbook.schema import CLEAN_COLUMNS, HEADER
from tillbook.sources.batches import BATCH_COLUMN, BatchTable
from tillbook.sources.csv_feed import parse_lines
from tillbook.sources.landing import get_file_headers, parse_landed_records
from tillbook.workspace import checkpoint

QUARANTINE_TYPES = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
    "reason": "string",
}


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the file, line number, text and first violated rule of each invalid record."""
    with_reason = parse_landed_records(lines).withColumn("reason", first_violation())
    return with_reason.filter("reason IS NOT NULL").select(*QUARANTINE_TYPES)


def quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Append rejected lines not yet in the quarantine table at `path`; return the full table."""
    table = BatchTable(lines.sparkSession, path, QUARANTINE_TYPES)
    batch_ids = table.completed()
    new_rejects = find_rejected_lines(lines).join(
        table.read(batch_ids), ["file_name", "line_no"], "left_anti"
    )
    table.append(new_rejects, max(batch_ids, default=0) + 1)
    return table.read().drop(BATCH_COLUMN)


def audit_files(lines: DataFrame, min_valid_percent: int = 90) -> DataFrame:
    """Return one row per file with its header check, record counts, date range and accepted flag.

    The daily job skips each file's first line unchecked, so only this audit detects a bad header.
    """
    records = enrich(parse_landed_records(lines)).withColumn("valid", is_valid())
    valid_date = F.when(F.col("valid"), F.col("event_date"))
    file_stats = records.groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.count_if(violates_rule("malformed")).alias("malformed_records"),
        F.count_if("valid").alias("valid_records"),
        F.min(valid_date).alias("first_event_date"),
        F.max(valid_date).alias("last_event_date"),
    )
    header_ok = F.col("line_text").eqNullSafe(HEADER).alias("header_ok")
    meets_threshold = (
        F.col("valid_records") * 100 >= F.col("records") * min_valid_percent
    )
    return (
        get_file_headers(lines)
        .select("file_name", header_ok)
        .join(file_stats, "file_name", "left")
        .fillna(0, ["records", "malformed_records", "valid_records"])
        .withColumn("accepted", F.expr("header_ok AND records > 0") & meets_threshold)
    )


def recover_records(lines: DataFrame) -> DataFrame:
    """Recover and clean valid records lost to a file format error, which is reported in `fault`.

    The daily job silently skips the first record of a file without a header. It drops all records
    of a file whose first line is delimited by semicolons instead of commas.
    """
    first_lines = checkpoint(get_file_headers(lines).filter("line_no IS NOT NULL"))
    has_semicolons = F.expr("contains(line_text, ';') AND NOT contains(line_text, ',')")
    semicolon_files = first_lines.filter(has_semicolons).select("file_name")
    semicolon_lines = lookup_materialized(
        lines.select(*first_lines.columns), semicolon_files, ["file_name"]
    )

    skipped_records = parse_lines(first_lines).withColumn(
        "fault", F.lit("missing_header")
    )
    semicolon_records = parse_lines(semicolon_lines, ";").withColumn(
        "fault", F.lit("semicolons")
    )
    recovered = clean_transactions(skipped_records.unionByName(semicolon_records))
    return recovered.select("file_name", "line_no", "fault", *CLEAN_COLUMNS)


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Return file pairs that share at least half of the smaller file's distinct valid lines."""
    # Model this as market basket analysis: each line hash is a basket and its files are the items.
    valid_records = parse_landed_records(lines).filter(is_valid())
    basket_items = valid_records.selectExpr(
        "unhex(sha2(line_text, 256)) AS basket", "file_name AS item"
    )
    file_pairs = item_pairs(Baskets(basket_items), lambda line_count: line_count / 2)
    relation = (
        F.when(F.expr("shared = greatest(baskets_a, baskets_b)"), "identical")
        .when(F.expr("shared = least(baskets_a, baskets_b)"), "contained")
        .otherwise("overlapping")
    )
    return file_pairs.withColumn("relation", relation).toDF(
        "file_a", "file_b", "lines_a", "lines_b", "shared_lines", "relation"
    )
