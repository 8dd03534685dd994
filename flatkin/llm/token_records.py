"""Read and write token ids as shards of length-delimited binary records, with an offset index for shuffled reads.

The output folder contains two files per shard:

* ``<name>.records``: one frame (see :mod:`flatkin.llm.framing`) per document. The payload consists of a
  1-byte flag for whether the document id is present, a 1-byte token id width (2 or 4), the 8-byte
  document id, and the token ids.
* ``<name>.index``: each record's byte offset, byte length and token offset within the shard,
  8 bytes each.

The ``manifest`` Parquet table lists the shards in order and is written last. Each task attempt writes
to a unique file name, and only attempts that Spark accepted are recorded in the manifest. At worst, a lost
executor leaves orphaned files that are never read.
"""

import posixpath
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.llm.arrays import Ragged
from flatkin.llm.frames import ScratchTables, doc_id, with_exclusive_prefix_sum
from flatkin.llm.framing import CorruptRecord, frame_records, unframe_records
from flatkin.llm.tasks import Batches, Columns, map_batches, text_slices
from flatkin.llm.text import text_or_empty
from flatkin.llm.tokenizing import BATCH_BYTES, ByteLevelBpe, PieceCache

_PAYLOAD_HEADER = struct.Struct("<?Bq")
_INDEX_ENTRY = np.dtype([("offset", "<i8"), ("length", "<i8"), ("start", "<i8")])


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write one record per document to ``folder``, which must not exist.

    Records are sorted by ``doc_id`` ascending, nulls last, with ties broken by a hash of the text. Null or empty
    text produces only ``end_id``. The folder must be on a file system supported by ``pyarrow.fs``.
    """
    spark = docs.sparkSession
    tokenizer = ByteLevelBpe.from_file(tokenizer_file)
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"{end_id} is not a token id")
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    width = 2 if max(end_id, *tokenizer.library.get_vocab().values()) < 1 << 16 else 4

    # The input partition id acts as a salt, so even many identical rows can be spread across several shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "digest", "split"]
    keyed = docs.select(
        doc_id(),
        text_or_empty(),
        F.hash("text").alias("digest"),
        F.spark_partition_id().alias("split"),
    )
    sorted_docs = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write = partial(
        _write_shard,
        storage.to_uri(spark, folder),
        tokenizer.broadcast(spark),
        end_id,
        width,
    )
    with ScratchTables() as scratch:
        shards = scratch.stage(
            map_batches(
                sorted_docs,
                write,
                "shard int, name string, n_records long, n_tokens long",
            )
        )
        with_exclusive_prefix_sum(
            shards, "start", F.col("n_tokens"), ["shard"]
        ).write.parquet(storage.join(folder, "manifest"))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: ``shard`` id, ``name``, ``n_records``, ``n_tokens`` and ``start`` token offset."""
    return spark.read.parquet(storage.literal(storage.join(folder, "manifest")))


def read_token_records(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per record: ``doc_id``, ``start`` (the token count of all preceding records) and ``ids``.

    ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed`` is true. All checksums
    are verified, and corrupt data fails the task with :class:`~flatkin.llm.framing.CorruptRecord`.
    """
    read = partial(_read_shards, storage.to_uri(spark, folder), packed)
    return map_batches(_partition_by_shard(spark, folder), read, _record_schema(packed))


def read_shuffled(
    spark: SparkSession, folder: str, seed: int, packed: bool = False
) -> DataFrame:
    """Like :func:`read_token_records`, but in a random order set by ``seed``. Only index entries are shuffled."""
    uri = storage.to_uri(spark, folder)

    def read_index_entries(batches: Batches) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            index = _ShardStore(uri).read_index(shard)
            yield pa.repeat(shard["name"], len(index)), index["offset"], index[
                "length"
            ], index["start"]

    def fetch_records(batches: Batches) -> Iterator[Columns]:
        store = _ShardStore(uri)
        for batch in batches:
            for indices in _chunk_record_indices(batch["length"].to_numpy()):
                chunk = batch.take(indices)
                frames = [
                    store.read(entry["name"], entry["offset"], entry["length"])
                    for entry in chunk.to_pylist()
                ]
                yield _decode(frames, chunk["start"], packed)

    schema = "name string, offset long, length long, start long"
    entries = map_batches(
        _partition_by_shard(spark, folder), read_index_entries, schema
    )
    sort_keys = [F.xxhash64(F.lit(seed), "start"), "start"]
    shuffled = entries.repartitionByRange(
        _count_shards(spark, folder), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return map_batches(shuffled, fetch_records, _record_schema(packed))


class _ShardStore:
    """Executor-side access to the shard files in a folder."""

    def __init__(self, uri: str):
        self._files, self._path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

    def create(self, file_name: str) -> pa.NativeFile:
        self._files.create_dir(self._path)
        return self._files.open_output_stream(posixpath.join(self._path, file_name))

    def read(self, shard_name: str, offset: int, length: int) -> bytes:
        with self._files.open_input_file(
            posixpath.join(self._path, f"{shard_name}.records")
        ) as file:
            return file.read_at(length, offset)

    def read_index(self, shard: dict) -> np.ndarray:
        """Read the index entries for a manifest row, converting ``start`` to a global token offset."""
        with self._files.open_input_file(
            posixpath.join(self._path, f"{shard['name']}.index")
        ) as file:
            content = file.read()
        if len(content) != shard["n_records"] * _INDEX_ENTRY.itemsize:
            raise CorruptRecord(
                f"the index of {shard['name']} does not have {shard['n_records']} entries"
            )
        index = np.frombuffer(content, _INDEX_ENTRY).copy()
        index["start"] += shard["start"]
        return index


def _write_shard(
    uri: str, tokenizer: Broadcast, end_id: int, width: int, batches: Batches
) -> Iterator[Columns]:
    slices = text_slices(batches, BATCH_BYTES)
    first_slice = next(slices, None)
    if first_slice is None:
        return
    shard_id = TaskContext.get().partitionId()
    bpe = tokenizer.value
    id_format = {2: "H", 4: "I"}[width]

    def pack_ids(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{id_format}", *ids)

    cache = PieceCache(lambda piece: pack_ids(bpe.encode(piece)))
    end_bytes = pack_ids([end_id])
    store = _ShardStore(uri)
    shard_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    n_records = n_tokens = 0
    with store.create(f"{shard_name}.records") as records_file, store.create(
        f"{shard_name}.index"
    ) as index_file:
        for batch in chain([first_slice], slices):
            packed_pieces, pieces = cache.apply(Ragged.of_bytes(batch["text"]))
            by_piece = Ragged.of_bytes(
                pa.array(packed_pieces, pa.large_binary()).take(pieces.values)
            )
            by_text = Ragged(by_piece.values, by_piece.bounds[pieces.bounds])
            headers = [
                _PAYLOAD_HEADER.pack(key is not None, width, key or 0)
                for key in batch["doc_id"].to_pylist()
            ]
            frames = frame_records(
                [
                    header + ids + end_bytes
                    for header, ids in zip(headers, by_text.to_binary().to_pylist())
                ]
            )

            lengths, counts = (
                np.array([len(frame) for frame in frames]),
                by_text.lengths // width + 1,
            )
            offsets, starts = (
                records_file.tell() + np.cumsum(lengths) - lengths,
                n_tokens + np.cumsum(counts) - counts,
            )
            index_file.write(
                np.rec.fromarrays(
                    [offsets, lengths, starts], dtype=_INDEX_ENTRY
                ).tobytes()
            )
            records_file.write(b"".join(frames))
            n_records, n_tokens = n_records + len(frames), n_tokens + int(counts.sum())
    yield [shard_id], [shard_name], [n_records], [n_tokens]


def _read_shards(uri: str, packed: bool, batches: Batches) -> Iterator[Columns]:
    store = _ShardStore(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        index = store.read_index(shard)
        for indices in _chunk_record_indices(index["length"]):
            entries = index[indices]
            content = store.read(
                shard["name"], entries["offset"][0], entries["length"].sum()
            )
            ranges = zip(
                (entries["offset"] - entries["offset"][0]).tolist(),
                entries["length"].tolist(),
            )
            yield _decode(
                [content[offset : offset + length] for offset, length in ranges],
                entries["start"],
                packed,
            )


def _decode(
    frames: list[bytes], token_offsets: np.ndarray | pa.Array, packed: bool
) -> Columns:
    doc_ids, sequences = [], []
    for payload in unframe_records(frames):
        has_id, width, key = _PAYLOAD_HEADER.unpack_from(payload)
        doc_ids.append(key if has_id else None)
        sequences.append(
            np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD_HEADER.size)
        )
    ids = Ragged.of_lengths(
        np.concatenate(sequences).astype("<i4"),
        np.array([len(seq) for seq in sequences]),
    )
    return doc_ids, token_offsets, ids.to_binary() if packed else ids.to_lists()


def _chunk_record_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Split record indices into contiguous chunks whose frames total about ``BATCH_BYTES``."""
    chunk_ids = np.cumsum(lengths) // BATCH_BYTES
    return np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(chunk_ids)) + 1)


def _partition_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    return read_manifest(spark, folder).repartitionById(
        _count_shards(spark, folder), F.col("shard")
    )


def _count_shards(spark: SparkSession, folder: str) -> int:
    return max(read_manifest(spark, folder).count(), 1)


def _record_schema(packed: bool) -> str:
    return f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
