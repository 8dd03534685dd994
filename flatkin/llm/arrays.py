"""Flat-array representations of a batch of texts: bytes, word offsets, and word and n-gram hashes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


@dataclass
class Ragged:
    """A ragged array stored as flat values and offsets: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build a ragged byte array from a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return self.per_value(np.arange(len(self.lengths)))

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each value within its row."""
        return concat_ranges(self.lengths)

    def per_value(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in that row."""
        return np.repeat(per_row, self.lengths)

    def indices_where(self, mask: np.ndarray) -> "Ragged":
        """Return the flat indices where ``mask`` is true, grouped by row."""
        indices = np.flatnonzero(mask)
        return Ragged(indices, np.searchsorted(indices, self.bounds))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Return the values where ``mask`` is true, grouped by row."""
        indices = self.indices_where(mask)
        return Ragged(self.values[indices.values], indices.bounds)

    def sum(self, per_value: np.ndarray) -> np.ndarray:
        """Sum ``per_value`` within each row."""
        sums = np.zeros(len(self.lengths), per_value.dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(per_value, self.bounds[:-1][is_nonempty])
        return sums

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array. Hashes are reinterpreted as signed because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds, values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.lengths), buffers)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return Ragged(texts.values + is_upper.view(np.uint8) * np.uint8(32), texts.bounds)


def find_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the byte offsets of word starts, grouped by text, and a flat array of exclusive end offsets."""
    in_word = (texts.values != 0x20) & (texts.values - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.bounds] = False
    return (
        texts.indices_where(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def hash_words(texts: Ragged) -> Ragged:
    """Return a 64-bit hash of each word, grouped by text."""
    starts, ends = find_words(texts)
    lengths = ends - starts.values
    windows = sliding_uint64(texts.values)
    hashes = (
        mix64(windows[starts.values] & _LOW_BYTES[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _GOLDEN_RATIO_64
    )

    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = Ragged.of_lengths(
        np.repeat(long_words, n_extra_chunks), n_extra_chunks
    )
    offsets = 8 * (word_indices.positions + 1)
    chunks = windows[starts.values[word_indices.values] + offsets]
    chunks &= _LOW_BYTES[np.minimum(lengths[word_indices.values] - offsets, 8)]
    hashes[long_words] += word_indices.sum(
        mix64(chunks + offsets.view(np.uint64) * _GOLDEN_RATIO_64)
    )
    return Ragged(mix64(hashes), starts.bounds)


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, ngram_size: int, seed: int = 0
) -> np.ndarray:
    """Combine ``ngram_size`` consecutive hashes into one 64-bit hash for each index in ``starts``."""
    state = np.full(len(starts), seed, np.uint64)
    for offset in range(ngram_size):
        state ^= hashes[offset:][starts]
        state *= _FIRST_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian integer, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for node in np.flatnonzero(unvisited):
        frontier = [node] if unvisited[node] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = node, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
