"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token.

Vocabulary membership alone is not enough, because the merge rules may never produce a given entry. Each entry
is therefore encoded once, before any text is read, and only those that encode to themselves take the fast path.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from flatkin.llm.arrays import Ragged
from flatkin.llm.frames import doc_id
from flatkin.llm.tasks import Batches, Columns, map_batches, text_slices
from flatkin.llm.text import text_or_empty
from flatkin.llm.tokenizing import BATCH_BYTES, ByteLevelBpe, PieceCache


def find_single_token_strings(tokenizer: ByteLevelBpe) -> frozenset[str]:
    """Return the vocabulary entries that, as pre-tokens, encode to exactly their own token id."""
    vocabulary = tokenizer.library.get_vocab(with_added_tokens=False)
    return frozenset(
        entry
        for entry, token_id in vocabulary.items()
        if [token.id for token in tokenizer.merge(entry)] == [token_id]
    )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per document. Both counts are 0 for null or empty text.

    Token counts match the ``tokenizers`` library with no special tokens added and no truncation or padding. A
    special token that appears in the text counts as one token. No shuffle is needed, and the broadcast size
    depends only on the vocabulary.
    """
    spark = docs.sparkSession
    tokenizer = ByteLevelBpe.from_file(tokenizer_file)
    broadcast_tokenizer = tokenizer.broadcast(spark)
    broadcast_single_tokens = spark.sparkContext.broadcast(
        find_single_token_strings(tokenizer)
    )

    def count_partition_tokens(batches: Batches) -> Iterator[Columns]:
        bpe = broadcast_tokenizer.value
        single_tokens = broadcast_single_tokens.value

        def count_piece_tokens(piece: bytes) -> int:
            pre_tokens = bpe.pre_tokens(piece)
            if pre_tokens is None:
                return len(bpe.encode(piece))
            return sum(
                [
                    1 if pre_token in single_tokens else len(bpe.merge(pre_token))
                    for pre_token in pre_tokens
                ]
            )

        cache = PieceCache(count_piece_tokens)
        for batch in text_slices(batches, BATCH_BYTES):
            texts = Ragged.of_bytes(batch["text"])
            counts, pieces = cache.apply(texts)
            yield batch["doc_id"], texts.lengths, pieces.sum(
                np.array(counts, np.int64)[pieces.values]
            )

    return map_batches(
        docs.select(doc_id(), text_or_empty()),
        count_partition_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )
