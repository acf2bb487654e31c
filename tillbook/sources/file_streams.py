"""Shared helpers for Structured Streaming file sources."""

import math

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillbook.workspace import get_path_size

BATCH_BYTES = 64 * 2**30


def configure_file_stream(
    reader: DataStreamReader, files_per_batch: int
) -> DataStreamReader:
    """Configure a stream reader to process each file once, regardless of its modification time.

    By default, Spark silently skips files more than a week older than the latest one it has seen.
    That would drop late-arriving files that are moved or copied in with their original timestamps.
    """
    return reader.options(maxFileAge="3650000d", maxFilesPerTrigger=files_per_batch)


def estimate_files_per_batch(
    spark: SparkSession, path: str, min_batches: int, max_batch_bytes: int = BATCH_BYTES
) -> int:
    """Estimate how many files at `path` to read per micro-batch to stay near `max_batch_bytes`.

    Batches are made smaller if needed to produce roughly `min_batches` of them.
    """
    num_files = len(
        spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()
    )
    num_batches = max(min_batches, get_path_size(spark, path) / max_batch_bytes)
    return max(math.ceil(num_files / num_batches), 1)
