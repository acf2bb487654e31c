"""Partitioned Parquet tables with atomic appends and partition overwrites."""

import uuid
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schema import to_ddl
from tillbook.sources.batches import BatchTable, empty_frame
from tillbook.workspace import glob_paths, remove_folder

GENERATION_COLUMN = "generation"

# Folders written by this process. Only these are eligible for deletion.
_made_in_this_run: set[str] = set()


class PartitionGeneration(NamedTuple):
    """Identifies the folder that a single write added to a partition."""

    partition: str
    generation: str


class GenerationStore:
    """A table partitioned by the date column `by`, with one generation subfolder per write.

    Each write is staged as a new generation that is invisible to readers. Committing it writes a
    manifest of the table's active folders. Commits are atomic: if a job fails at any point, the
    table is in either its old state or its new one. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: dict[str, str],
        by: str,
        subfolders: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._data = f"{path}/data"
        self._types = types
        self._by, self._subfolders = by, subfolders
        self._manifests = BatchTable(spark, f"{path}/manifests", {"folders": "string"})

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return bool(self._manifests.completed())

    def current(self) -> set[PartitionGeneration]:
        """Return the folders listed in the latest manifest."""
        manifest = self._manifests.read(self._manifests.completed()[-1:]).collect()
        return {
            PartitionGeneration(*entry.split("/"))
            for row in manifest
            for entry in row.folders.split()
        }

    def read(self, folders: Collection[PartitionGeneration] | None = None) -> DataFrame:
        """Read the given folders (default: all folders in the latest manifest)."""
        folders = self.current() if folders is None else folders
        if not folders:
            return empty_frame(self._spark, self._types)
        reader = self._spark.read.schema(
            to_ddl(self._types | {GENERATION_COLUMN: "string"})
        )
        paths = sorted(map(self._path, folders))
        return (
            reader.option("basePath", self._data).parquet(*paths).select(*self._types)
        )

    def stage(self, rows: DataFrame, prefix: str) -> set[PartitionGeneration]:
        """Write `rows` as a new, uncommitted generation named `<prefix>-<uuid>`."""
        generation = f"{prefix}-{uuid.uuid4().hex}"
        (
            rows.select(*self._types, F.lit(generation).alias(GENERATION_COLUMN))
            .write.option("maxRecordsPerFile", 0)
            .parquet(
                self._data, "append", [self._by, GENERATION_COLUMN, *self._subfolders]
            )
        )
        staged = self._on_disk(generation)
        _made_in_this_run.update(map(self._path, staged))
        return staged

    def commit(self, staged: set[PartitionGeneration], replace: bool = False) -> None:
        """Append staged folders to the table, or overwrite their partitions if `replace` is set."""
        replaced = {folder.partition for folder in staged if replace}
        folders = staged | {
            folder for folder in self.current() if folder.partition not in replaced
        }
        manifest_col = F.lit(" ".join(sorted(map("/".join, folders)))).alias("folders")
        version = max(self._manifests.completed(), default=0) + 1
        self._manifests.append(
            self._spark.range(1, numPartitions=1).select(manifest_col), version
        )

    def remove_superseded(self) -> list[str]:
        """Delete folders written by this run that the latest manifest does not reference.

        Returns the unreferenced paths from earlier runs, which are left for their owner to delete.
        """
        superseded = set(map(self._path, self._on_disk("*") - self.current()))
        for path in _made_in_this_run & superseded:
            remove_folder(self._spark, path)
        return sorted(superseded - _made_in_this_run)

    def _on_disk(self, generation: str) -> set[PartitionGeneration]:
        paths = glob_paths(
            self._spark, self._path(PartitionGeneration("*", generation))
        )
        return {
            PartitionGeneration(*(name.split("=")[1] for name in path.split("/")[-2:]))
            for path in paths
        }

    def _path(self, folder: PartitionGeneration) -> str:
        return f"{self._data}/{self._by}={folder.partition}/{GENERATION_COLUMN}={folder.generation}"
