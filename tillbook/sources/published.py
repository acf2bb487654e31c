"""Read and write the published daily summary: gzip Parquet partitioned by `event_date`."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import SUMMARY_KEYS, SUMMARY_TYPES, to_ddl
from tillbook.sources.batches import empty_frame
from tillbook.workspace import glob_paths, get_target_parallelism


def publish_summary(summary: DataFrame, path: str) -> None:
    """Overwrite all of `path`, including other partitions and partial output from failed runs."""
    _write(summary, path, overwrite="static")


def replace_dates(summary: DataFrame, path: str) -> None:
    """Overwrite only the date partitions present in `summary`."""
    _write(summary, path, overwrite="dynamic")


def truncate_date_partitions(
    spark: SparkSession, path: str, dates: Iterable[date]
) -> None:
    """Overwrite each of the given date partitions with an empty dataset."""
    empty_df = empty_frame(spark, SUMMARY_TYPES).drop("event_date")
    for day in dates:
        empty_df.write.parquet(
            f"{path}/event_date={day}", mode="overwrite", compression="gzip"
        )


def list_published_dates(
    spark: SparkSession, path: str, start: date, end: date
) -> set[date]:
    """Return the dates from `start` to `end`, inclusive, that have a partition."""
    values = (
        subdir.rpartition("=")[2]
        for subdir in glob_paths(spark, f"{path}/event_date=*")
    )
    return {
        date.fromisoformat(value) for value in values if str(start) <= value <= str(end)
    }


def read_summary(
    spark: SparkSession, path: str, column_types: dict[str, str] = SUMMARY_TYPES
) -> DataFrame:
    """Read a published summary, which may be empty. Filters on `event_date` prune partitions."""
    return spark.read.schema(to_ddl(column_types)).parquet(path).select(*column_types)


def _write(summary: DataFrame, path: str, overwrite: str) -> None:
    # Range partitioning on all five keys sorts the output and keeps each date in few files, while
    # letting a skewed date span tasks. The partition count is explicit because write cost scales
    # with the number of directories, not bytes.
    num_partitions = get_target_parallelism(summary.sparkSession)
    (
        summary.repartitionByRange(num_partitions, *SUMMARY_KEYS)
        .sortWithinPartitions(*SUMMARY_KEYS)
        .write.option("partitionOverwriteMode", overwrite)
        .parquet(path, mode="overwrite", partitionBy="event_date", compression="gzip")
    )
