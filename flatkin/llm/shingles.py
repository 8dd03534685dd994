"""Word shingle sets and a global ordering of shingles by ascending frequency.

Frequencies are estimated by hashing every shingle in the corpus into a fixed number of counters, which never
underestimate. A prefix filter gives the same result for any ordering shared by all documents, so counter
collisions affect only performance.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatkin.llm.arrays import Ragged, hash_ngrams, hash_words, lower_ascii, mix64
from flatkin.llm.tasks import Batches, Columns, map_batches, map_groups, text_slices

HASH_BITS = 56
LEVELS_PER_DOUBLING = 8

_N_SLICES = 64
_TASKS_PER_SUM = 256


def hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash each text's lowercased ``width``-word shingles. A shorter text with at least one word yields one shingle."""
    words = hash_words(lower_ascii(Ragged.of_bytes(texts)))
    widths = np.minimum(words.lengths, width)
    starts = words.indices_where(
        words.positions <= words.per_value(words.lengths - widths)
    )
    hashes = np.empty(len(starts.values), np.uint64)
    shingle_widths = starts.per_value(widths)
    for shingle_width in set(widths.tolist()):
        mask = shingle_widths == shingle_width
        hashes[mask] = hash_ngrams(words.values, starts.values[mask], shingle_width)
    return Ragged(mix64(hashes) >> np.uint64(64 - HASH_BITS), starts.bounds)


def ordered_sets(shingles: Ragged, levels: np.ndarray) -> Ragged:
    """Return each text's distinct shingles, rarest first, with the frequency level packed into the high byte."""
    tokens = (
        levels[_counter_indices(shingles, len(levels))].astype(np.uint64)
        << np.uint64(HASH_BITS)
        | shingles.values
    )
    for start, end in pairwise(shingles.bounds.tolist()):
        tokens[start:end].sort()
    return Ragged(tokens, shingles.bounds).where(
        (tokens != np.roll(tokens, 1)) | (shingles.positions == 0)
    )


def count_intersections(shingles: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes of the texts' shingle sets. The diagonal holds the set sizes."""
    n_texts = len(shingles.lengths)
    order = np.argsort(shingles.values)
    sorted_hashes = shingles.values[order]
    rows = shingles.rows[order]
    is_first = np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1], [True]])
    is_singleton = is_first[:-1] & is_first[1:]
    intersections = np.diag(np.bincount(rows[is_singleton], minlength=n_texts))

    rows = rows[~is_singleton]
    columns = np.cumsum(is_first[:-1][~is_singleton]) - 1
    n_columns = columns.max(initial=-1) + 1
    block_size = max((1 << 22) // n_texts, 1)
    for block_start in range(0, n_columns, block_size):
        start, end = np.searchsorted(columns, [block_start, block_start + block_size])
        incidence = np.zeros(
            (n_texts, min(block_size, n_columns - block_start)), np.float32
        )
        incidence[rows[start:end], columns[start:end] - block_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def quantize_counts(counts: np.ndarray | float) -> np.ndarray:
    """Quantize counts to one-byte levels on a logarithmic scale."""
    return np.minimum(
        LEVELS_PER_DOUBLING * np.log2(np.float32(1) + counts), 255
    ).astype(np.uint8)


def frequency_levels(texts: DataFrame, width: int, counter_bits: int) -> np.ndarray:
    """Count the shingles of the ``text`` column in ``2 ** counter_bits`` counters and apply :func:`quantize_counts`.

    Each task computes partial counts, which are split into slices and summed in a two-stage aggregation.
    """
    n_counters = 1 << counter_bits
    slice_bytes = 4 * n_counters // _N_SLICES

    def compress_counts(counts: np.ndarray) -> bytes:
        return pa.compress(counts.view(np.uint8), "zstd", asbytes=True)

    def sum_counts(rows: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(n_counters // _N_SLICES, np.int64)
        for compressed in rows["counts"]:
            counts += np.frombuffer(
                pa.decompress(compressed.as_buffer(), slice_bytes, "zstd"), np.uint32
            )
        return np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(n_counters, np.uint32)
        for batch in text_slices(batches):
            np.add.at(
                counts,
                _counter_indices(hash_shingles(batch["text"], width), n_counters),
                np.uint32(1),
            )
        part_offset = TaskContext.get().partitionId() // _TASKS_PER_SUM * _N_SLICES
        yield part_offset + np.arange(_N_SLICES), [
            compress_counts(part) for part in np.split(counts, _N_SLICES)
        ]

    schema = "part long, counts binary"
    partial_counts = map_batches(texts.select("text"), count_partition, schema)
    partial_counts = map_groups(
        partial_counts,
        "part",
        lambda rows: (rows["part"][:1], [compress_counts(sum_counts(rows))]),
        schema,
    )
    slices = partial_counts.withColumn("part", F.col("part") % _N_SLICES)
    levels = map_groups(
        slices,
        "part",
        lambda rows: (rows["part"][:1], [quantize_counts(sum_counts(rows)).tobytes()]),
        schema,
    )
    return np.frombuffer(
        b"".join(part for _, part in sorted(levels.collect())) or bytes(n_counters),
        np.uint8,
    )


def _counter_indices(shingles: Ragged, n_counters: int) -> np.ndarray:
    return shingles.values.view(np.int64) & n_counters - 1
