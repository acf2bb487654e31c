"""Append-only Parquet tables with idempotent batch writes that are safe to retry on failure."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import to_ddl
from tillbook.workspace import glob_paths

BATCH_COLUMN = "batch"

# Readers skip Parquet pages using min/max statistics. Smaller pages let them skip more data.
PAGE_ROWS = 4096


def empty_frame(spark: SparkSession, column_types: dict[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items()
    )
    return spark.range(1).selectExpr(*columns).filter("false")


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one partition directory, `batch=<id>`, per write.

    A batch is committed once Spark writes its `_SUCCESS` marker. Readers never see an incomplete
    batch. Retrying an incomplete batch overwrites it, and retrying a committed one is a no-op.
    """

    spark: SparkSession
    path: str
    types: dict[str, str]

    def completed(self) -> list[int]:
        """Return the IDs of committed batches in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/{BATCH_COLUMN}=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as batch `batch_id`, unless that batch is already committed."""
        if not glob_paths(self.spark, f"{self._subfolder(batch_id)}/_SUCCESS"):
            writer = df.select(*self.types).write
            writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS)
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(self._subfolder(batch_id), mode="overwrite")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches), including the `batch` column."""
        batch_ids = self.completed() if batch_ids is None else batch_ids
        column_types = self.types | {BATCH_COLUMN: "bigint"}
        if not batch_ids:
            return empty_frame(self.spark, column_types)
        reader = self.spark.read.schema(to_ddl(column_types)).option(
            "basePath", self.path
        )
        return reader.parquet(*map(self._subfolder, batch_ids))

    def _subfolder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"
