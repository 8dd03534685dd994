"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatkin import storage
from flatkin.workspace import shared_folder

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

_PACKAGE = Path(storage.__file__).parent
_contexts_with_package = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` once per partition. It takes the partition's batches and yields columns in ``schema`` order."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` produced by :func:`text_slices`."""
    return map_batches(df, lambda batches: map(func, text_slices(batches)), schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns | None],
    schema: str,
) -> DataFrame:
    """Group by the bigint column ``key`` and apply ``func`` to each group. The caller must bound the group size.

    Many groups are transferred to and from Python per batch, so small groups are far cheaper than in ``applyInArrow``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for groups in _iter_complete_groups(batches, key):
            results = [
                pa.record_batch(list(columns), schema=arrow_schema)
                for columns in map(func, groups)
                if columns
            ]
            if results:
                yield pa.concat_batches(results).columns

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def text_slices(batches: Batches, target_bytes: int = 1 << 20) -> Batches:
    """Split batches at row boundaries into slices with about ``target_bytes`` of data in the ``text`` column."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        yield from _split_by_key(batch, end_offsets // target_bytes)


def _iter_complete_groups(batches: Batches, key: str) -> Iterator[list[pa.RecordBatch]]:
    """Yield the complete groups after each batch of a sorted stream, carrying the last group over to the next."""
    pending_group = []
    for batch in batches:
        combined = pa.concat_batches([*pending_group, batch])
        groups = _split_by_key(combined, combined[key].to_numpy())
        pending_group = groups[-1:]
        yield groups[:-1]
    yield pending_group


def _split_by_key(batch: pa.RecordBatch, keys: np.ndarray) -> list[pa.RecordBatch]:
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return [
        batch.slice(start, end - start)
        for start, end in pairwise(boundaries)
        if end > start
    ]


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors. If it was loaded from an archive, ``--py-files`` already did so."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = storage.ManagedFolder(spark, shared_folder(spark), _PACKAGE.name)
    folder.discard_at_exit()
    path = storage.join(folder.path, f"{folder.path.rpartition('/')[2]}.zip")
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.to_uri(spark, path))
    _contexts_with_package.add(spark.sparkContext)
