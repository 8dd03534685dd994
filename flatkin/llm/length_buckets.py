"""Batch sequences by length, using bucket boundaries that minimize padding."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatkin.functions.control import nested_literal
from flatkin.llm.frames import ScratchTables, doc_id, with_exclusive_prefix_sum

_COPIES_PER_ROW = 1 << 12


@dataclass(frozen=True)
class BatchingConfig:
    """Batching settings: at most ``max_length`` tokens per sequence and ``token_budget`` tokens per padded batch."""

    max_length: int = 2048
    n_buckets: int = 16
    token_budget: int = 65536
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.max_length <= self.token_budget or self.n_buckets < 1:
            raise ValueError(f"no batches can be formed with {self}")


def optimal_boundaries(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending padded lengths that minimize padding for a ``{length: count}`` histogram.

    Uses dynamic programming: ``cost[j]`` is the minimum token count, including padding, for the ``j`` shortest
    lengths with the buckets allowed so far. Each iteration allows one more bucket. Ties go to the earliest split.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    cost = cum_counts * np.array([0, *lengths], np.int64)
    splits = [np.zeros(len(cost), int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_cost, cost, split = cost, cost.copy(), np.zeros(len(cost), int)
        for end, length in enumerate(lengths, 1):
            candidate_costs = (
                prev_cost[:end] + (cum_counts[end] - cum_counts[:end]) * length
            )
            split[end] = candidate_costs.argmin()
            cost[end] = candidate_costs[split[end]]
        splits.append(split)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = splits.pop()[end]
    return boundaries[::-1]


def assign_batches(
    lengths: DataFrame, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Assign all tokens of the documents in ``lengths`` (``doc_id``, ``n_tokens``) to batches, one row per sequence.

    Each document is split into sequences of ``max_length`` plus a remainder, each covering ``n_tokens`` tokens from
    offset ``start``. Null or zero lengths produce no sequences, and ``copy`` distinguishes duplicate rows.
    Each sequence goes to the smallest ``bucket`` that fits it, is padded to that bucket's ``padded_length``, and
    gets a ``slot`` in batch ``batch_id``. The order within a bucket is pseudorandom and depends only on the rows
    and the seed. Only the last batch of each bucket can be partial.

    Only the length histogram, which has at most ``max_length`` entries, is collected to the driver.
    """
    with ScratchTables() as scratch:
        sequences = scratch.stage(_split_into_sequences(lengths, config.max_length))
        histogram = dict(sequences.groupBy("n_tokens").count().collect())
        buckets = _plan_buckets(histogram, config)
        boundaries = nested_literal(
            [bucket["padded_length"] for bucket in buckets], "array<long>"
        )
        bucketed = sequences.withColumns(
            {
                "bucket": F.size(
                    F.filter(boundaries, lambda boundary: boundary < F.col("n_tokens"))
                ),
                "turn": F.xxhash64(F.lit(config.seed), *sequences.columns),
            }
        )
        ranked = with_exclusive_prefix_sum(
            bucketed, "rank", F.lit(1), ["bucket", "turn", *sequences.columns]
        )

    layout = nested_literal(
        buckets,
        "array<struct<padded_length long, n_slots long, first_rank long, first_batch long>>",
    )
    bucket = layout[F.col("bucket")]
    rank_in_bucket = F.col("rank") - bucket["first_rank"]
    return ranked.select(
        "doc_id",
        "copy",
        "start",
        "n_tokens",
        "bucket",
        bucket["padded_length"].alias("padded_length"),
        (bucket["first_batch"] + F.floor(rank_in_bucket / bucket["n_slots"])).alias(
            "batch_id"
        ),
        (rank_in_bucket % bucket["n_slots"]).alias("slot"),
    )


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    """Split documents into sequences. Duplicates are counted, then numbered in chunks, so no task has to sort them all."""
    zero = F.lit(0).cast("long")
    length = F.col("length")
    n_copies = F.col("count")
    non_empty = lengths.select(
        doc_id(), F.col("n_tokens").cast("long").alias("length")
    ).where(length > 0)
    chunks = (
        non_empty.groupBy("doc_id", "length")
        .count()
        .withColumn(
            "first", F.explode(F.sequence(zero, n_copies - 1, F.lit(_COPIES_PER_ROW)))
        )
        .repartition("doc_id", "length", "first")
    )
    last_copy = F.least(F.col("first") + _COPIES_PER_ROW, n_copies) - 1
    return (
        chunks.select(
            "doc_id", "length", F.explode(F.sequence("first", last_copy)).alias("copy")
        )
        .withColumn("start", F.explode(F.sequence(zero, length - 1, F.lit(max_length))))
        .withColumn("n_tokens", F.least(length - F.col("start"), F.lit(max_length)))
    )


def _plan_buckets(histogram: dict[int, int], config: BatchingConfig) -> list[dict]:
    buckets, rank, batch_id = [], 0, 0
    for boundary in optimal_boundaries(histogram, config.n_buckets):
        n_slots = config.token_budget // boundary
        buckets.append(
            {
                "padded_length": boundary,
                "n_slots": n_slots,
                "first_rank": rank,
                "first_batch": batch_id,
            }
        )
        n_sequences = (
            sum(count for length, count in histogram.items() if length <= boundary)
            - rank
        )
        rank = rank + n_sequences
        batch_id = batch_id - (-n_sequences // n_slots)
    return buckets
