"""Compute code lengths of texts with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, each with its own context tree over the preceding bytes. Every
node has a Krichevsky-Trofimov (KT) estimate based on its counts. Its weighted probability is the mean of that estimate
and the product of its children's weighted probabilities, giving a mixture over all depths and prunings of the tree.

The weights depend only on the counts, not on data order, so training reduces to counting *n-grams* (a byte plus
its context). Subtrees below the last two context bytes are independent and are weighted in separate tasks.
Only the top two levels are collected to the driver: at most 65,536 rows each of counts and weights.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.llm.arrays import Ragged, sliding_uint64, lower_ascii
from flatkin.llm.frames import ROW_KEY, ScratchTables
from flatkin.llm.key_sums import MAX_BROADCAST_KEYS, count_keys, sum_by_document
from flatkin.llm.tasks import Columns, map_groups

# Sentinel byte that never occurs in UTF-8. It pads the initial context and serves as the end-of-text symbol.
_BOUNDARY = 0xFF

_SUBTREE_DEPTH = 2
_N_BYTE_PAIRS = 1 << 16
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def score_by_context_tree(
    docs: DataFrame,
    is_training: Column,
    depth: int = 4,
    fold_case: bool = False,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train a model with ``depth`` context bytes on the documents where ``is_training`` is true, and score all documents.

    Returns one row per document with its row key, ``doc_id``, ``n_bytes``, ``score`` (log10 probability of the UTF-8
    bytes) and ``bits_per_byte`` (mean code length). Both metrics include the end-of-text symbol. The model is not
    updated during scoring, and assigns 8 bits per byte if there is no training data. ``fold_case`` lowercases
    ASCII letters. Each subtree has at most ``256 ** (depth - 1)`` n-grams regardless of corpus size.
    """
    if not _SUBTREE_DEPTH <= depth <= 6:
        raise ValueError(f"the depth must be {_SUBTREE_DEPTH} to 6 bytes, not {depth}")
    extract_keys = partial(_extract_ngrams, depth=depth, fold_case=fold_case)
    with ScratchTables() as scratch:
        counts = scratch.stage(count_keys(docs, extract_keys, is_training))
        doc_scores = sum_by_document(
            docs,
            extract_keys,
            scratch.stage(_fit(counts, depth)),
            ["score"],
            max_broadcast_keys,
        )
    bits_per_byte = -F.col("score") * math.log2(10) / F.col("n_keys")
    n_bytes = F.col("n_keys") - 1
    return doc_scores.select(
        *ROW_KEY,
        "doc_id",
        n_bytes.alias("n_bytes"),
        "score",
        bits_per_byte.alias("bits_per_byte"),
    )


def _extract_ngrams(texts: Ragged, depth: int, fold_case: bool) -> Ragged:
    """Return one n-gram per byte and end-of-text symbol, packed with the oldest context byte lowest, symbol highest."""
    data = (lower_ascii(texts) if fold_case else texts).values
    padded = np.insert(data, np.repeat(texts.bounds, depth), _BOUNDARY)
    ngrams_per_text = texts.lengths + 1
    run_lengths = np.column_stack(
        [ngrams_per_text, np.full_like(ngrams_per_text, depth - 1)]
    ).ravel()
    is_ngram_start = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ngrams = sliding_uint64(padded)[: len(is_ngram_start)] & np.uint64(
        (1 << 8 * (depth + 1)) - 1
    )
    return Ragged.of_lengths(ngrams[is_ngram_start], ngrams_per_text)


def _fit(counts: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram with its ``score``, the log10 probability of its symbol given its context."""
    ngrams = counts.withColumn(
        "subtree", F.shiftright("key", 8 * (depth - _SUBTREE_DEPTH)) % _N_BYTE_PAIRS
    )

    def weight_subtree(batch: pa.RecordBatch) -> _Mixture:
        levels = range(depth, _SUBTREE_DEPTH - 1, -1)
        return _weight_levels(
            batch["key"].to_numpy(), batch["n_train"].to_numpy(), depth, levels
        )

    def compute_root_weights(batch: pa.RecordBatch) -> Columns:
        mixture = weight_subtree(batch)
        return _parents(mixture.top_nodes), mixture.log_weighted

    root_weights = map_groups(
        ngrams, "subtree", compute_root_weights, "parent long, log_weighted double"
    )
    bigram_counts = (
        counts.groupBy(F.shiftright("key", 8 * (depth - 1)))
        .agg(F.sum("n_train"))
        .toArrow()
    )
    child_weights = root_weights.groupBy("parent").agg(F.sum("log_weighted")).toArrow()
    top_broadcast = counts.sparkSession.sparkContext.broadcast(
        _weight_top_levels(bigram_counts, child_weights)
    )

    def score_ngrams(batch: pa.RecordBatch) -> Columns:
        bigrams, top_mixture = top_broadcast.value
        indices = np.searchsorted(bigrams, batch["key"].to_numpy() >> 8 * (depth - 1))
        bit_probs = (
            top_mixture.own[indices]
            + top_mixture.passed_on[indices] * weight_subtree(batch).own
        )
        return batch["key"], batch["n_all"], np.log10(bit_probs).sum(axis=1)

    return map_groups(
        ngrams, "subtree", score_ngrams, "key long, n_all long, score double"
    )


@dataclass
class _Mixture:
    """Mixture over a range of tree levels. A bit has probability ``own + passed_on * p``, given ``p`` from deeper levels."""

    own: np.ndarray
    passed_on: np.ndarray
    top_nodes: np.ndarray
    log_weighted: np.ndarray


def _weight_top_levels(
    bigram_counts: pa.Table, child_weights: pa.Table
) -> tuple[np.ndarray, _Mixture]:
    """Return the sorted (context byte, symbol) bigrams and their mixture over depths 1 and 0."""
    keys, counts = (
        column.to_numpy()
        for column in bigram_counts.sort_by(bigram_counts.column_names[0]).columns
    )
    child_log_probs = np.zeros(_N_BYTE_PAIRS)
    child_log_probs[child_weights[0].to_numpy()] = child_weights[1].to_numpy()
    return keys, _weight_levels(keys, counts, 1, [1, 0], child_log_probs)


def _weight_levels(
    ngrams: np.ndarray,
    counts: np.ndarray,
    depth: int,
    levels: Sequence[int],
    child_log_probs: np.ndarray | None = None,
) -> _Mixture:
    """Compute the mixture over ``levels``, deepest first, for n-grams with ``depth`` context bytes.

    A node is encoded as its context followed by a byte holding a leading 1 and the symbol's preceding bits. Nodes at
    the first level are leaves, unless ``child_log_probs`` gives the log product of their children's probabilities.
    """
    prefixed_symbols = (ngrams >> 8 * depth | 0x100)[:, None]
    bit_prefixes = prefixed_symbols >> np.arange(8, 0, -1)
    bits = prefixed_symbols >> np.arange(7, -1, -1) & 1
    contexts = ngrams & (1 << 8 * depth) - 1
    mixture = None
    for level in levels:
        nodes, node_indices = np.unique(
            (contexts >> 8 * (depth - level))[:, None] << 8 | bit_prefixes,
            return_inverse=True,
        )
        node_indices = node_indices.reshape(bits.shape)
        bit_counts = np.bincount(
            (2 * node_indices + bits).ravel(), np.repeat(counts, 8), 2 * len(nodes)
        ).reshape(-1, 2)
        node_counts = bit_counts.sum(axis=1)
        log_kt = (
            _log_gammas(bit_counts + 0.5).sum(axis=1)
            - _log_gammas(node_counts + 1)
            - math.log(math.pi)
        )

        if mixture is not None:
            log_split = np.bincount(
                np.searchsorted(nodes, _parents(mixture.top_nodes)),
                mixture.log_weighted,
                len(nodes),
            )
        else:
            mixture = _Mixture(np.zeros(bits.shape), np.ones(bits.shape), nodes, log_kt)
            log_split = None if child_log_probs is None else child_log_probs[nodes]
        if log_split is None:
            kt_weight = np.ones(bits.shape)
            log_weighted = log_kt
        else:
            log_sum = np.logaddexp(log_kt, log_split)
            kt_weight = np.exp(log_kt - log_sum)[node_indices]
            log_weighted = log_sum - math.log(2)

        kt_estimate = (bit_counts[node_indices, bits] + 0.5) / (
            node_counts[node_indices] + 1
        )
        partial_prob = kt_weight * kt_estimate + (1 - kt_weight) * mixture.own
        residual_weight = (1 - kt_weight) * mixture.passed_on
        mixture = _Mixture(partial_prob, residual_weight, nodes, log_weighted)
    return mixture


def _parents(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent by dropping its oldest context byte."""
    return nodes >> 16 << 8 | nodes & 0xFF


def _log_gammas(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return _log_gamma(unique_values)[inverse].reshape(values.shape)
