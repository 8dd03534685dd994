"""A unigram language model with add-one (Laplace) smoothing, used as the baseline for other models' scores."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.llm.arrays import Ragged, hash_words, lower_ascii
from flatkin.llm.frames import ROW_KEY, ScratchTables
from flatkin.llm.key_sums import MAX_BROADCAST_KEYS, count_keys, sum_by_document

_END_OF_TEXT = 0


def score_by_unigrams(
    docs: DataFrame, is_training: Column, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Score all documents with a unigram model trained on those where ``is_training`` is true.

    Each text is tokenized into ASCII-lowercased words plus an end-of-text token. Given ``N`` training tokens and a
    vocabulary of size ``V``, a token seen ``c`` times has probability ``(c + 1) / (N + V + 1)``. Returns one row per
    document with its row key, ``doc_id``, ``n_tokens``, ``n_known`` (tokens with ``c > 0``), ``train_tokens`` (``N``)
    and ``score`` (the log10 probability of the text). Words are compared by 64-bit hashes.
    """
    with ScratchTables() as scratch:
        counts = scratch.stage(count_keys(docs, _tokenize, is_training))
        in_vocab = F.col("n_train") > 0
        n_tokens, vocab_size = counts.agg(
            F.coalesce(F.sum("n_train"), F.lit(0)), F.count_if(in_vocab)
        ).first()
        token_scores = counts.withColumns(
            {
                "score": F.log10((F.col("n_train") + 1) / (n_tokens + vocab_size + 1)),
                "n_known": in_vocab.cast("double"),
            }
        )
        doc_scores = sum_by_document(
            docs, _tokenize, token_scores, ["score", "n_known"], max_broadcast_keys
        )
    return doc_scores.select(
        *ROW_KEY,
        "doc_id",
        F.col("n_keys").alias("n_tokens"),
        F.col("n_known").cast("long"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "score",
    )


def _tokenize(texts: Ragged) -> Ragged:
    words = hash_words(lower_ascii(texts))
    return Ragged.of_lengths(
        np.insert(words.values, words.bounds[1:], _END_OF_TEXT), words.lengths + 1
    )
