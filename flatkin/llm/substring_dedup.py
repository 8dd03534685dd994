"""Exact substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues such that every residue is the difference of two members.
For any two identical windows, some offset smaller than the period therefore shifts both to cover positions,
where they share a shorter word n-gram called an anchor. Deduplication runs in three passes:

1. Hash the anchors, which start only at cover positions, and find the duplicates.
2. Expand each duplicate anchor to the windows that contain it, and find the duplicate windows.
3. Remove the duplicate windows from the text.

Hashes are only counted, with map-side aggregation. A unique hash identifies its position, and all other positions
are duplicates. Hashes are never used as join keys, so even a passage in a third of the documents causes no skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatkin.llm.arrays import Ragged, find_words, hash_ngrams, hash_words
from flatkin.llm.frames import ROW_KEY, doc_id, keep, row_key
from flatkin.llm.tasks import Columns, map_texts
from flatkin.llm.text import text_or_empty

# Perfect difference sets (Singer, 1938), keyed by period. These are minimum-size difference covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

_MIN_ANCHOR_WORDS = 10
_POSITION_SCHEMA = "row_id long, row_tag int, number int"


def remove_repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove all occurrences of every sequence of ``window`` words that appears more than once in the input.

    Repeats within a document and duplicate rows both count. Returns one row per document with ``doc_id``,
    ``n_words``, ``n_removed``, the removed ``spans`` (zero-based ``first_word`` and ``n_words``) and the remaining
    ``text``. Each span is removed along with its trailing whitespace. Null text is returned as an empty
    string. Windows are compared by 128-bit hashes.
    """
    cover = _Cover.for_window(window)
    texts = docs.select(*row_key(), doc_id(), text_or_empty())
    anchors = map_texts(texts, cover.hash_anchors, f"{_POSITION_SCHEMA}, hash long")
    with_anchors = texts.join(
        keep(_unique_hash_bitmaps(anchors, ["hash"], "lone_anchors")), ROW_KEY, "left"
    )
    windows = map_texts(
        with_anchors, cover.hash_windows, f"{_POSITION_SCHEMA}, high long, low long"
    )
    with_windows = with_anchors.join(
        keep(_unique_hash_bitmaps(windows, ["high", "low"], "lone_windows")),
        ROW_KEY,
        "left",
    )
    spans_type = "array<struct<first_word long, n_words long>>"
    return map_texts(
        with_windows,
        cover.cut,
        f"doc_id long, n_words long, n_removed long, spans {spans_type}, text string",
    )


def _unique_hash_bitmaps(
    hashes: DataFrame, hash_columns: list[str], output_column: str
) -> DataFrame:
    """Return a bitmap per document, as a list of 64-bit blocks, marking each ``number`` whose hash is unique."""
    position_aggs = [F.min(column).alias(column) for column in (*ROW_KEY, "number")]
    unique = (
        hashes.groupBy(*hash_columns)
        .agg(F.count("*").alias("count"), *position_aggs)
        .where(F.col("count") == 1)
    )
    blocks = unique.groupBy(*ROW_KEY, F.shiftright("number", 6).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, number % 64)")).alias("bits")
    )
    return blocks.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("block", "bits")).alias(output_column)
    )


@dataclass(frozen=True)
class _Cover:
    """Per-batch operations for each deduplication pass. Positions are word indices across the whole batch."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "_Cover":
        """Choose the largest period whose anchors are long enough not to repeat by chance."""
        if window < 1:
            raise ValueError("a window has at least one word")
        return cls(
            window,
            max(
                (p for p in DIFFERENCE_COVERS if window - p + 1 >= _MIN_ANCHOR_WORDS),
                default=1,
            ),
        )

    @property
    def anchor_width(self) -> int:
        return self.window - self.period + 1

    def hash_anchors(self, batch: pa.RecordBatch) -> Columns:
        words = hash_words(Ragged.of_bytes(batch["text"]))
        anchors = self._anchors(words)
        return *_position_columns(batch, anchors), hash_ngrams(
            words.values, anchors.values, self.anchor_width
        ).view(np.int64)

    def hash_windows(self, batch: pa.RecordBatch) -> Columns:
        words = hash_words(Ragged.of_bytes(batch["text"]))
        windows = self._extend(words, batch["lone_anchors"])
        hash_halves = [
            hash_ngrams(words.values, windows.values, self.window, seed).view(np.int64)
            for seed in (1, 2)
        ]
        return *_position_columns(batch, windows), *hash_halves

    def cut(self, batch: pa.RecordBatch) -> Columns:
        texts = Ragged.of_bytes(batch["text"])
        words, _ = find_words(texts)
        duplicate_starts = _exclude_unique_positions(
            self._extend(words, batch["lone_anchors"]), batch["lone_windows"]
        )
        is_removed = _coverage_mask(
            duplicate_starts, duplicate_starts + self.window, len(words.values)
        )

        is_first = words.positions == 0
        is_last = _count_remaining_words(words) == 1
        first_words = words.indices_where(
            is_removed & (is_first | ~np.roll(is_removed, 1))
        )
        last_words = np.flatnonzero(is_removed & (is_last | ~np.roll(is_removed, -1)))
        span_lengths = last_words - first_words.values + 1
        spans = pa.StructArray.from_arrays(
            [words.positions[first_words.values], span_lengths],
            ["first_word", "n_words"],
        )

        ends = np.where(
            is_last[last_words],
            texts.bounds[first_words.rows + 1],
            np.roll(words.values, -1)[last_words],
        )
        starts = words.values[first_words.values]
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.values)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        deduplicated = Ragged.of_lengths(
            texts.values[keep_mask], texts.lengths - first_words.sum(ends - starts)
        )
        span_lists = pa.ListArray.from_arrays(first_words.bounds, spans)
        return (
            batch["doc_id"],
            words.lengths,
            first_words.sum(span_lengths),
            span_lists,
            deduplicated.to_binary(),
        )

    def _anchors(self, words: Ragged) -> Ragged:
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        in_bounds = (
            _count_remaining_words(words) >= self.anchor_width
        ) & words.per_value(words.lengths >= self.window)
        return words.indices_where(in_cover[words.positions % self.period] & in_bounds)

    def _extend(self, words: Ragged, unique_anchors: pa.ListArray) -> Ragged:
        """Return the start positions of the windows that contain a duplicate anchor."""
        duplicates = _exclude_unique_positions(self._anchors(words), unique_anchors)
        has_anchor = _coverage_mask(
            np.maximum(duplicates - self.period + 1, 0),
            duplicates + 1,
            len(words.values),
        )
        return words.indices_where(
            has_anchor & (_count_remaining_words(words) >= self.window)
        )


def _position_columns(batch: pa.RecordBatch, starts: Ragged) -> Columns:
    return *(
        starts.per_value(batch[name].to_numpy()) for name in ROW_KEY
    ), starts.positions.astype(np.int32)


def _exclude_unique_positions(starts: Ragged, bitmaps: pa.ListArray) -> np.ndarray:
    """Return the start positions that are not marked in the bitmaps from :func:`_unique_hash_bitmaps`."""
    blocks = bitmaps.flatten()
    rows = pc.list_parent_indices(bitmaps).to_numpy()
    block_offsets = starts.bounds[rows] + 64 * blocks.field("block").to_numpy().astype(
        np.int64
    )
    set_bits = np.flatnonzero(
        np.unpackbits(blocks.field("bits").to_numpy().view(np.uint8), bitorder="little")
    )
    return np.delete(starts.values, block_offsets[set_bits // 64] + set_bits % 64)


def _count_remaining_words(words: Ragged) -> np.ndarray:
    return words.per_value(words.lengths) - words.positions


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
