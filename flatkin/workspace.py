"""Intermediate tables in the cluster's shared folder, which ``spark.checkpoint.dir`` names.

A written table cuts lineage and outlives any executor. Unlike a checkpoint it also gives later steps
column pruning and a true size, on which the choice between broadcast and shuffle rests.
"""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from flatkin import storage

logger = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_folder()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for persistent output."""
    path = storage.join(
        storage.ManagedFolder(spark, shared_folder(spark), label).path, "output"
    )
    logger.info("output goes to %s", path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an output path in a new temporary directory that is deleted when the context exits."""
    folder = storage.ManagedFolder(spark, shared_folder(spark), "scratch")
    try:
        yield storage.join(folder.path, "rows")
    finally:
        folder.discard()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a staging table and read it back. The table is deleted at application exit."""
    return write_and_read(
        frame, storage.join(_staging_folder(frame.sparkSession).path, "rows")
    )


def stage_measured(frame: DataFrame, *aggregates: Column) -> tuple[DataFrame, dict]:
    """Like :func:`stage`, but also return named aggregates observed during the write."""
    observation = Observation()
    return stage(frame.observe(observation, *aggregates)), observation.get


class IterationCheckpoints:
    """Manages staging tables for a loop where each iteration reads only the previous table, which is then deleted."""

    def __init__(self):
        self._latest: storage.ManagedFolder | None = None

    def stage_measured(
        self, frame: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Like :func:`stage_measured`, but also delete the previous iteration's table."""
        observation, previous_folder, self._latest = (
            Observation(),
            self._latest,
            _staging_folder(frame.sparkSession),
        )
        staged_df = write_and_read(
            frame.observe(observation, *aggregates),
            storage.join(self._latest.path, "rows"),
        )
        if previous_folder:
            previous_folder.discard()
        return staged_df, observation.get


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the table when the context exits."""
    with scratch_folder(frame.sparkSession) as path:
        yield write_and_read(frame, path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` until the context exits. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as a new Parquet table and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(storage.literal(path))


def _staging_folder(spark: SparkSession) -> storage.ManagedFolder:
    folder = storage.ManagedFolder(spark, shared_folder(spark), "stage")
    folder.discard_at_exit()
    return folder


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="flatkin-")
