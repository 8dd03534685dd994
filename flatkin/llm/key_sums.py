"""The two passes of a count-based language model: count keys across the corpus, then sum their values per document.

A key is a 64-bit integer, such as a word hash or a few packed bytes. The key table grows with the corpus and
stays distributed. Only a bounded number of the most frequent keys is broadcast. The rest are looked up with a
join, which therefore has no hot keys.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.llm.arrays import Ragged
from flatkin.llm.frames import ROW_KEY, ScratchTables, doc_id, keep, row_key
from flatkin.llm.tasks import Batches, Columns, map_batches, map_texts, text_slices
from flatkin.llm.text import text_or_empty

KeyExtractor = Callable[[Ragged], Ragged]

MAX_BROADCAST_KEYS = 1 << 20

_KEYS_PER_PARTIAL_COUNT = 1 << 22


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, is_training: Column
) -> DataFrame:
    """Count the occurrences of each ``key`` in the training documents (``n_train``) and in all documents (``n_all``)."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffers = {True: [], False: []}
        for batch in text_slices(batches):
            keys = extract_keys(Ragged.of_bytes(batch["text"]))
            train_mask = keys.per_value(
                batch["is_training"].to_numpy(zero_copy_only=False)
            )
            for is_train_split, chunks in buffers.items():
                chunks.append(keys.values[train_mask == is_train_split])
                if sum(map(len, chunks)) >= _KEYS_PER_PARTIAL_COUNT:
                    yield _partial_key_counts(chunks, is_train_split)
                    chunks.clear()
        yield from (
            _partial_key_counts(chunks, is_train_split)
            for is_train_split, chunks in buffers.items()
            if chunks
        )

    texts = docs.select(
        text_or_empty(), F.coalesce(is_training, F.lit(False)).alias("is_training")
    )
    partial_counts = map_batches(
        texts, count_partition, "key long, n_train long, n_all long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")
    )


def sum_by_document(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    key_table: DataFrame,
    value_cols: Sequence[str],
    max_broadcast_keys: int,
) -> DataFrame:
    """Return each document's row key, ``doc_id``, ``n_keys`` and the sum of each of ``value_cols`` over its keys.

    ``key_table`` must be materialized and have one row per key, with ``key``, ``n_all`` and the double-typed
    ``value_cols``.
    """
    frequent_keys = (
        _most_frequent_keys(key_table, max_broadcast_keys)
        .select("key", *value_cols)
        .toArrow()
    )
    # Missing keys get index -1, so append a zero to each array as their default value.
    value_arrays = [
        np.append(frequent_keys[name].to_numpy(), 0.0) for name in value_cols
    ]
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent_keys["key"].to_numpy()), value_arrays)
    )

    def sum_frequent_keys(batch: pa.RecordBatch) -> Columns:
        key_index, lookup_arrays = broadcast_lookup.value
        keys = extract_keys(Ragged.of_bytes(batch["text"]))
        indices = key_index.get_indexer(keys.values.view(np.int64))
        sums = [keys.sum(values[indices]) for values in lookup_arrays]
        return (
            *batch.select([*ROW_KEY, "doc_id"]).columns,
            keys.lengths,
            keys.where(indices < 0).to_lists(),
            *sums,
        )

    value_schema = ", ".join(f"{name} double" for name in value_cols)
    schema = f"row_id long, row_tag int, doc_id long, n_keys long, rare_keys array<long>, {value_schema}"
    with ScratchTables() as scratch:
        scratch.callback(broadcast_lookup.destroy)
        partial_sums = map_texts(
            docs.select(*row_key(), doc_id(), text_or_empty()),
            sum_frequent_keys,
            schema,
        )
        partial_sums = scratch.stage(
            partial_sums.withColumn("row_no", F.monotonically_increasing_id())
        )
        rare_values = partial_sums.select(
            "row_no", F.explode("rare_keys").alias("key")
        ).join(key_table, "key")
        rare_sums = rare_values.groupBy("row_no").agg(
            *[F.sum(name).alias(f"rare_{name}") for name in value_cols]
        )
        totals = [
            (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))).alias(name)
            for name in value_cols
        ]
        return keep(
            partial_sums.join(rare_sums, "row_no", "left").select(
                *ROW_KEY, "doc_id", "n_keys", *totals
            )
        )


def _partial_key_counts(chunks: list[np.ndarray], is_training: bool) -> Columns:
    keys, counts = np.unique(np.concatenate(chunks), return_counts=True)
    return keys.view(np.int64), counts * is_training, counts


def _most_frequent_keys(key_table: DataFrame, max_keys: int) -> DataFrame:
    """Return up to ``max_keys`` of the most frequent keys, using a cutoff from a histogram with 4 bins per doubling."""
    frequency_bin = F.floor(4 * F.log2("n_all"))
    running_total, cutoff_bin = 0, -1
    for bin_index, n_keys in sorted(
        key_table.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        running_total += n_keys
        if running_total > max_keys:
            cutoff_bin = bin_index
            break
    return key_table.where(frequency_bin > cutoff_bin)
