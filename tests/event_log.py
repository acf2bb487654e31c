"""Run jobs in an isolated session and collect per-task read metrics from the Spark event log."""

import json
import multiprocessing
import time
from concurrent.futures import ProcessPoolExecutor

from pyspark.sql import SparkSession


def collect_tasks_by_step(steps, folder, settings):
    """Run the steps in a subprocess and return the task-end events grouped by step.

    `steps(spark, folder)` is a generator that yields each step's name once that step completes.
    """
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        step_intervals = pool.submit(_run_steps, steps, folder, settings).result()
    (log_path,) = folder.glob("local-*")
    with log_path.open(encoding="utf-8") as lines:
        tasks = [
            json.loads(line) for line in lines if "SparkListenerTaskEnd" in line[:40]
        ]
    return {
        name: [
            task
            for task in tasks
            if "Task Metrics" in task
            and start <= task["Task Info"]["Launch Time"] / 1000 <= end
        ]
        for name, (start, end) in step_intervals.items()
    }


def _run_steps(steps, folder, settings):
    settings = settings | {
        "spark.ui.enabled": "false",
        "spark.driver.memory": "3g",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.ui.explainMode": "simple",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    step_intervals = {}
    with SparkSession.builder.master("local[4]").config(
        map=settings
    ).getOrCreate() as spark:
        start = time.time()
        for name in steps(spark, folder):
            step_intervals[name] = (start, start := time.time())
    return step_intervals
