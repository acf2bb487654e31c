"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir`.

Every machine of the cluster reaches that folder, so what is stored there outlives any executor.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SMALL_INPUT_BYTES = 64 * 2**20
BYTES_PER_TASK = 8 * 2**20
# A shuffle creates one block per map/reduce task pair, so past this limit use larger tasks instead.
MAX_TASKS = 4000


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not _is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def run_with_small_tasks(agg_df: DataFrame, store: bool = False) -> DataFrame:
    """Run an aggregation over large files with the task count scaled to the input size.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count,
    but a distinct count needs over ten times the compressed size in memory. A `repartition` would
    shuffle rows before aggregation, so the session config is overridden instead while the result
    is checkpointed. For small inputs the aggregation stays lazy unless `store` is set.
    """
    spark = agg_df.sparkSession
    input_bytes = _input_bytes(agg_df)
    if input_bytes <= SMALL_INPUT_BYTES:
        return checkpoint(agg_df) if store else agg_df
    with _override_spark_conf(spark, _small_task_settings(spark, input_bytes)):
        return checkpoint(agg_df)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique subfolder of the shared folder that is deleted on application exit."""
    folder = f"{shared_folder(spark).rstrip('/')}/tillbook-{purpose}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern on any Hadoop-compatible file system."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.delete(path, True):
        raise OSError(f"{folder} could not be removed")


def get_path_size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the task count to use when parallelism cannot adapt to the data at runtime.

    With dynamic allocation, a cluster may currently have very few executors, so its configured
    capacity is considered along with the available cores.
    """
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return cores
    max_executors = min(
        int(spark.conf.get("spark.dynamicAllocation.maxExecutors", "0")), 2000
    )
    max_cores = max_executors * int(spark.conf.get("spark.executor.cores", "1"))
    return max(cores, max_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def validate_no_path_overlap(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise `ValueError` if the output would overwrite the input or be read by the next run."""
    qualified_paths = []
    for location in (input_path, output_path):
        file_system, path = _resolve_hadoop_path(spark, location)
        qualified_paths.append(
            file_system.makeQualified(path).toString().rstrip("/") + "/"
        )
    shorter_path, longer_path = sorted(qualified_paths, key=len)
    if longer_path.startswith(shorter_path):
        raise ValueError(f"the output {output_path} overlaps the input {input_path}")


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files of `rows`, using Spark's cached file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    relations = (
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum(relation.sizeInBytes() for relation in relations)


def _small_task_settings(spark: SparkSession, input_bytes: int) -> dict[str, int]:
    """Return settings for this input size, keeping any session values that give smaller tasks."""
    bytes_per_task = max(BYTES_PER_TASK, input_bytes // MAX_TASKS)
    target_sizes = {
        "spark.sql.files.maxPartitionBytes": 2 * bytes_per_task,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": bytes_per_task,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: min(size, parse_bytes(spark.conf.get(key)))
        for key, size in target_sizes.items()
    }
    num_partitions = max(
        input_bytes // bytes_per_task,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return settings | {"spark.sql.shuffle.partitions": num_partitions}


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: dict[str, int]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
