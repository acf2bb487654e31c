"""Merge-on-read upserts and deletes on plain Parquet, with cost proportional to the change size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import hint_by_size, join_null_safe
from tillbook.sources.batches import BATCH_COLUMN, BatchTable

DELETED_COLUMN = "deleted"
CHANGES_PER_SNAPSHOT = 20
MAX_IN_LIST_KEYS = 256


class KeyedTable:
    """A table with one row per key, stored as a snapshot plus a change log.

    Every write adds an immutable, numbered version, so a job that fails midway loses no data. Key
    comparisons are null-safe. Concurrent writers are not supported.

    Rows are stored sorted by key, so a filter on the first key column reads only the files and
    pages that contain its values, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: dict[str, str],
        keys: Sequence[str],
        changes_per_snapshot: int = CHANGES_PER_SNAPSHOT,
    ) -> None:
        self._columns = list(types)
        self._keys = list(keys)
        self._changes_per_snapshot = changes_per_snapshot
        self._snapshots = BatchTable(spark, f"{path}/snapshots", types)
        self._changes = BatchTable(
            spark, f"{path}/changes", types | {DELETED_COLUMN: "boolean"}
        )

    def version(self) -> int:
        """Return the latest committed version: 0 for the initial snapshot, -1 if there is none."""
        return max(self._snapshots.completed() + self._changes.completed(), default=-1)

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        if self.version() < 0:
            self._snapshots.append(self._in_ranges(df), 0)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, which must be unique by key, as `version`. Replaying a version is a no-op.

        Rows where `deleted` is true are tombstones that delete their key. Once enough change
        batches accumulate, they are compacted into a new snapshot to keep reads cheap.
        """
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, F.lit(False))
        self._changes.append(df.sortWithinPartitions(self._keys[0]), version)
        _, change_ids = self._batches_of(version)
        if len(change_ids) >= self._changes_per_snapshot:
            self._snapshots.append(self._in_ranges(self.read(version)), version)

    def changed_in(self, version: int) -> DataFrame:
        """Return the rows written by the upsert for `version`."""
        return self._changes.read([version]).select(*self._columns)

    def read(
        self, version: int | None = None, only: Column | str = "true"
    ) -> DataFrame:
        """Read the table as of `version` (default: latest), filtered by key predicate `only`."""
        snapshot_ids, change_ids = self._batches_of(
            self.version() if version is None else version
        )
        snapshot = (
            self._snapshots.read(snapshot_ids).filter(only).select(*self._columns)
        )
        if not change_ids:
            return snapshot
        changes = self._changes.read(change_ids).filter(only)
        upserted = self._standing(
            self._newest(changes) if len(change_ids) > 1 else changes
        )
        unchanged = join_null_safe(
            snapshot, changes.select(*self._keys), self._keys, "left_anti"
        )
        return unchanged.unionByName(upserted)

    def lookup(self, keys_df: DataFrame, version: int) -> DataFrame:
        """Return the rows as of `version` for the keys in `keys_df`, which should be materialized.

        Non-matching rows are skipped or filtered out during the scan, before deduplication.
        """
        snapshot_ids, change_ids = self._batches_of(version)
        snapshot = self._snapshots.read(snapshot_ids).withColumn(
            DELETED_COLUMN, F.lit(False)
        )
        history = snapshot.unionByName(self._changes.read(change_ids)).filter(
            _build_pushdown_filter(keys_df, self._keys[0])
        )
        keys = hint_by_size(keys_df.select(*self._keys))
        return self._standing(
            self._newest(join_null_safe(history, keys, self._keys, "left_semi"))
        )

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self._keys).sortWithinPartitions(self._keys[0])

    def _newest(self, history: DataFrame) -> DataFrame:
        """Return the latest row per key, aggregating each column separately to allow pruning."""
        value_cols = [
            name for name in (*self._columns, DELETED_COLUMN) if name not in self._keys
        ]
        latest_exprs = (F.max_by(name, BATCH_COLUMN).alias(name) for name in value_cols)
        return history.groupBy(*self._keys).agg(*latest_exprs)

    def _standing(self, latest: DataFrame) -> DataFrame:
        return latest.filter(~F.col(DELETED_COLUMN)).select(*self._columns)

    def _batches_of(self, version: int) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the base snapshot, if any, and later changes up to `version`."""
        snapshot_ids = [v for v in self._snapshots.completed() if v <= version][-1:]
        base_version = max(snapshot_ids, default=-1)
        change_ids = [
            v for v in self._changes.completed() if base_version < v <= version
        ]
        return snapshot_ids, change_ids


def _build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate on `key`: its exact values, or their range if there are many."""
    values = keys_df.select(key).take(MAX_IN_LIST_KEYS + 1)
    if len(values) > MAX_IN_LIST_KEYS:
        min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
        return F.col(key).between(min_key, max_key) | F.isnull(key)
    # Parquet skips pages per equality predicate, whereas a long IN list is pushed down as a range.
    return _any_of([F.col(key).eqNullSafe(value) for (value,) in values])


def _any_of(conditions: list[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
