"""Small-file I/O and directory listings on any file system Spark supports (local, HDFS, object stores)."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, ignoring its trailing slashes."""
    return "/".join([folder.rstrip("/"), *names])


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the scheme and host."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that other programs can resolve without knowing Spark's default file system."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file with :func:`write_bytes`."""
    write_bytes(spark, path, json.dumps(content, indent=1, sort_keys=True).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, join(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def input_size_within(df: DataFrame, max_bytes: int) -> bool:
    """Check whether ``df`` reads from files totalling at most ``max_bytes``, according to Spark's file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    return 0 < sum(scan.relation().sizeInBytes() for scan in scans) <= max_bytes


class ManagedFolder:
    """A newly created directory with a random name. This library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = join(parent, f"{label}-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)

    def discard_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._file_system.deleteOnExit(self._location)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
