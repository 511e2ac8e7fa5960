"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A page can be several hundred kB, so the default of 4096 rows could use a gigabyte per task.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Capturing the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

Input = TypeVar("Input")
Result = TypeVar("Result")


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If `master` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("castlake").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Repartitioning to it explicitly stops AQE coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, job: Callable[[Input], Result], inputs: Iterable[Input]
) -> list[Result]:
    """Run `job` for each input in a thread pool, so that Spark can overlap their stages.

    Jobs start in the order of `inputs` and inherit the caller's job group. All jobs run
    to completion before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
    return [future.result() for future in futures]
