"""Byte-level BPE tokenization with the ``tokenizers`` library, encoding each distinct piece of a batch once.

BPE merges never cross pre-token boundaries, so text can be pre-split at any guaranteed boundary. The resulting
pieces are mostly single words and repeat heavily.
"""

import json
import os
from collections.abc import Callable
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flatkin.llm.arrays import Ragged

BATCH_BYTES = 4 << 20

_MAX_CACHE_ENTRIES = 1 << 19
_PUNCTUATION = b",.;:"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]

# In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1, E2 or E3.
_TWO_BYTE_SPACE_PREFIXES = [0xC2]
_THREE_BYTE_SPACE_PREFIXES = [0xE1, 0xE2, 0xE3]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteLevelBpe:
    """A ``tokenizer.json`` with a BPE model behind the standard byte-level pre-tokenizer. Others are refused."""

    def __init__(self, config_json: str):
        self._definition = config_json

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelBpe":
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _supports_presplitting(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(json.dumps(config | {"truncation": None, "padding": None}))

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the tokenizer so that executors do not need access to its file."""
        return spark.sparkContext.broadcast(ByteLevelBpe(self._definition))

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def merge(self) -> Callable[[str], list]:
        """The function that applies BPE merges to one pre-token in the byte-level alphabet and returns its tokens."""
        return self.library.model.tokenize

    def pre_tokens(self, piece: bytes) -> list[str] | None:
        """Return the piece's pre-tokens in the byte-level alphabet, or None if it contains a special token."""
        text = piece.decode(errors="replace")
        if text.removeprefix(" ").isalpha():
            return [piece.decode("latin-1").translate(_BYTE_TO_CODE_POINT)]
        if any(special_token in text for special_token in self._special_strings):
            return None
        return [
            pre_token
            for pre_token, _ in self.library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def encode(self, piece: bytes) -> list[int]:
        """Encode a piece as token ids without adding special tokens."""
        pre_tokens = self.pre_tokens(piece)
        if pre_tokens is None:
            return self.library.encode(
                piece.decode(errors="replace"), add_special_tokens=False
            ).ids
        return [token.id for pre_token in pre_tokens for token in self.merge(pre_token)]

    @cached_property
    def _special_strings(self) -> list[str]:
        return [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]


class PieceCache(dict):
    """Memoization cache for a per-piece function. All entries are evicted once it exceeds the size limit."""

    def __init__(self, func: Callable[[bytes], object]):
        self._compute = func

    def __missing__(self, piece: bytes):
        result = self[piece] = self._compute(piece)
        return result

    def apply(self, texts: Ragged) -> tuple[list, Ragged]:
        """Return the result for each distinct piece in ``texts``, and each text as indices into those results."""
        if len(self) > _MAX_CACHE_ENTRIES:
            self.clear()
        starts = texts.indices_where(_find_safe_boundaries(texts))
        pieces = (
            Ragged(texts.values, np.append(starts.values, len(texts.values)))
            .to_binary()
            .dictionary_encode()
        )
        results = list(
            map(self.__getitem__, pieces.dictionary.to_numpy(zero_copy_only=False))
        )
        return results, Ragged(pieces.indices.to_numpy(), starts.bounds)


def _supports_presplitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]

    def is_split_safe(token: dict) -> bool:
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not (
            needs_context
            or token["content"].isalpha()
            or set(token["content"].encode()) & set(b" \n" + _PUNCTUATION)
        )

    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not model.get("dropout")
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _find_safe_boundaries(texts: Ragged) -> np.ndarray:
    """Return a mask of the bytes that are guaranteed to start a pre-token, regardless of the wider context.

    These are a space or newline after non-whitespace, a ``_PUNCTUATION`` byte after an ASCII letter, an ASCII
    letter after such a newline, and the first byte of each text.
    """
    data = texts.values

    def is_any_of(values) -> np.ndarray:
        return np.logical_or.reduce([data == value for value in values])

    may_end_whitespace = data <= 0x20
    may_end_whitespace[1:] |= is_any_of(_TWO_BYTE_SPACE_PREFIXES)[:-1]
    may_end_whitespace[2:] |= is_any_of(_THREE_BYTE_SPACE_PREFIXES)[:-2]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26

    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (
        is_any_of(b" \n")[1:] & ~may_end_whitespace[:-1]
        | is_any_of(_PUNCTUATION)[1:] & is_letter[:-1]
    )
    is_boundary[1:] |= is_boundary[:-1] & (data[:-1] == ord("\n")) & is_letter[1:]
    is_boundary[texts.bounds[:-1][texts.lengths > 0]] = True
    return is_boundary
