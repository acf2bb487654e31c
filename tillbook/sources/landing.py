"""Helpers for the landing archive, which stores raw CSV files as one row per line."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import broadcast_if_small, lookup
from tillbook.schema import HEADER
from tillbook.sources.csv_feed import parse_lines

MIN_LINES_PER_CHUNK = 50_000
MAX_LINES_PER_TASK = 10_000_000
CHUNKS_PER_TASK = 4


def has_text() -> Column:
    """Return a predicate that is false for the blank lines the CSV reader skips."""
    return F.col("line_text").rlike(r"[^\x00-\x20]")


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line as `file_name`, `line_no` and `line_text`.

    `line_no` and `line_text` are null for files that contain only blank lines.
    """
    header = F.min(F.when(has_text(), F.struct("line_no", "line_text")))
    return (
        lines.groupBy("file_name")
        .agg(header.alias("first"))
        .select("file_name", "first.*")
    )


def parse_landed_records(lines: DataFrame) -> DataFrame:
    """Parse archived lines as the CSV reader would, keeping each record's file and line number."""
    non_blank = lines.filter(has_text()).select("file_name", "line_no", "line_text")
    headers = non_blank.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    data_lines = non_blank.join(
        broadcast_if_small(headers), ["file_name", "line_no"], "left_anti"
    )
    return parse_lines(data_lines)


def with_landing_time(lines: DataFrame) -> DataFrame:
    """Add `landed_at`, the earliest `received_at` in each line's file."""
    landing_times = lines.groupBy("file_name").agg(
        F.min("received_at").alias("landed_at")
    )
    return lookup(lines, landing_times, ["file_name"])


def restore_files(
    lines: DataFrame, output_dir: str, lines_per_chunk: int | None = None
) -> None:
    """Write archived lines back out as CSV files, each in its own subdirectory.

    Large files are split into chunks and written in parallel to avoid straggler tasks. Each
    continuation chunk starts with a header, so the chunks yield exactly the original records.
    """
    line_count, min_line_no, max_line_no = lines.selectExpr(
        "count(*)", "nvl(min(line_no), 0)", "nvl(max(line_no), 0)"
    ).first()
    num_tasks = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        line_count // MAX_LINES_PER_TASK,
    )
    if lines_per_chunk is None:
        lines_per_chunk = max(
            line_count // (num_tasks * CHUNKS_PER_TASK), MIN_LINES_PER_CHUNK
        )

    chunk_expr = f"(line_no - {min_line_no}) div {lines_per_chunk} AS piece"
    chunks = lines.selectExpr("file_name", chunk_expr, "line_no", "line_text")
    if max_line_no - min_line_no >= lines_per_chunk:
        chunks = chunks.unionByName(
            _continuation_headers(chunks), allowMissingColumns=True
        )
    # File names are controlled by the sender, so hash them before using them in paths.
    subdir = F.concat_ws("-", F.md5("file_name"), "piece").alias("file")
    (
        chunks.select(subdir, "line_no", "line_text")
        .repartition(num_tasks, "file")
        .sortWithinPartitions("file", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file")
        .option("maxRecordsPerFile", 0)
        .text(output_dir)
    )


def _continuation_headers(chunks: DataFrame) -> DataFrame:
    """Generate a header row for each non-blank chunk after the one holding the original header."""
    return (
        chunks.filter(has_text())
        .select("file_name", "piece")
        .distinct()
        .withColumn("opening", F.min("piece").over(Window.partitionBy("file_name")))
        .filter("piece > opening")
        .select("file_name", "piece", F.lit(HEADER).alias("line_text"))
    )
