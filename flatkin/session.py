"""SparkSession creation and configuration for this library's jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Config keys for the minimum number of file scan and shuffle partitions. Both default to one per core.
SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
SHUFFLE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionNum"

_TASKS_PER_CORE = 8
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column operation doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str | None = None,
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. App name and master default to those of ``spark-submit``."""
    builder = SparkSession.builder.config(map={**_SETTINGS, **(settings or {})})
    if app_name:
        builder = builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make Spark's JSON parser keep the last value of a duplicate key instead of rejecting the document.

    This is the only setting that affects results; the library applies it wherever it parses JSON.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def get_target_task_count(spark: SparkSession) -> int:
    """Return a task count high enough to keep all cores busy until a stage is nearly done."""
    return _TASKS_PER_CORE * spark.sparkContext.defaultParallelism


@contextmanager
def short_tasks(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily set a minimum partition count to :func:`get_target_task_count`, unless it is already set.

    ``setting`` is ``SCAN_PARTITIONS_KEY`` or ``SHUFFLE_PARTITIONS_KEY``.

    Spark sizes partitions by bytes, but splitting documents takes about a second per megabyte. With only slightly
    more tasks than cores, the last tasks would leave the other cores idle for minutes. Spark's minimum partition
    size still applies to small inputs.
    """
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, get_target_task_count(spark))
    try:
        yield
    finally:
        spark.conf.unset(setting)


def run_concurrently(
    spark: SparkSession, job: Callable, items: Iterable, max_workers: int
) -> list:
    """Run ``job`` on each item in a thread pool and return the results in order.

    The jobs share the cluster and inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
