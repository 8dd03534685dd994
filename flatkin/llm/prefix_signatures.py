"""Prefix filter signatures built from token combinations (based on Wang et al., "Local Similarity Search", 2016).

Tokens are partitioned into classes by frequency. A rare token is a signature by itself, while frequent tokens are
only used in pairs or triples, which are far more selective. To keep the number of signatures linear, each class
is hashed into buckets, and combinations are only formed within a bucket.

The coverage of a class-``k`` bucket with ``n`` tokens is ``n - k + 1``: the number of tokens that must be removed
to eliminate all its combinations. A set's prefix is extended until its total coverage exceeds the number of
mismatches the threshold allows. For two similar sets, the prefix that ends first therefore shares a complete
combination with the other prefix.

The bucket count must grow with set size and be the same for both sets. Sizes are therefore grouped into
power-of-two bands, and a set also emits signatures for the band below if it could have a match there.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from flatkin.llm.arrays import Ragged, concat_ranges, mix64
from flatkin.llm.shingles import HASH_BITS

# Tokens that add no coverage: the first in a pair bucket plus the first two in a triple bucket.
_IDLE_TOKENS = 1 + 2


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme using single tokens up to ``rare_level``, pairs up to ``common_level``, and triples above that."""

    threshold: Fraction
    rare_level: int
    common_level: int

    def sign(self, sets: Ragged) -> tuple[Ragged, Ragged]:
        """Return the signatures of each ordered set and the maximum match size for each signature.

        At the first signature two sets share, each has at least as many mismatches as its preceding coverage.
        The maximum match size is the size of the largest set that can still meet the threshold given those mismatches.
        """
        rows = np.flatnonzero(sets.lengths)
        own_band = _size_band(sets.lengths[rows])
        lowest_band = _size_band(self._least_overlap(sets.lengths[rows]))
        spans_bands = lowest_band < own_band
        rows = np.concatenate([rows, rows[spans_bands]])
        bands = np.concatenate([own_band, lowest_band[spans_bands]])

        entry_indices, signatures, mismatches = self._sign_in_bands(sets, rows, bands)
        set_indices = rows[entry_indices]
        sizes = sets.lengths[set_indices]
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        max_match_sizes = (sizes - mismatches) * (
            numerator + denominator
        ) // numerator - sizes
        order = np.argsort(set_indices, kind="stable")
        n_signatures = np.bincount(set_indices, minlength=len(sets.lengths))
        return Ragged.of_lengths(signatures[order], n_signatures), Ragged.of_lengths(
            max_match_sizes[order], n_signatures
        )

    def _sign_in_bands(
        self, sets: Ragged, rows: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each signature's index into ``rows``, its hash, and the coverage preceding it."""
        sizes = sets.lengths[rows]
        n_buckets = self._count_cells(1 << bands)
        max_mismatches = sizes - self._least_overlap(sizes)
        max_lengths = np.minimum(sizes, max_mismatches + 1 + _IDLE_TOKENS * n_buckets)
        prefixes = Ragged.of_lengths(
            sets.values[
                np.repeat(sets.bounds[rows], max_lengths) + concat_ranges(max_lengths)
            ],
            max_lengths,
        )

        levels = prefixes.values >> np.uint64(HASH_BITS)
        n_buckets = prefixes.per_value(n_buckets)
        n_extra_tokens = (
            (levels > self.rare_level).astype(np.int64) + (levels > self.common_level)
        ) * (n_buckets > 0)
        tokens = mix64(
            mix64(prefixes.values) + prefixes.per_value(bands).astype(np.uint64)
        )
        buckets = (
            (tokens >> np.uint64(1)).view(np.int64)
            % np.maximum(n_buckets, 1)
            * (n_extra_tokens > 0)
        )
        order, ranks = _rank_within_cells(
            (prefixes.rows * 3 + n_extra_tokens) * (n_buckets.max(initial=0) + 1)
            + buckets
        )

        adds_coverage = ranks >= n_extra_tokens
        prior_coverage = np.cumsum(adds_coverage) - adds_coverage
        mismatches = prior_coverage - prefixes.per_value(
            prior_coverage[prefixes.bounds[:-1]]
        )
        ends_signature = adds_coverage & (
            mismatches <= prefixes.per_value(max_mismatches)
        )
        end_indices, signatures = _combine(
            tokens[order], ranks[order], n_extra_tokens[order], ends_signature[order]
        )
        return (
            prefixes.rows[order[end_indices]],
            signatures,
            mismatches[order[end_indices]],
        )

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _count_cells(self, min_sizes: np.ndarray) -> np.ndarray:
        """Return the bucket count: about one per allowed mismatch, capped so any set in the band can reach its coverage."""
        min_overlap = self._least_overlap(min_sizes)
        return np.minimum(
            min_sizes - min_overlap + 1, (min_overlap - 1) // _IDLE_TOKENS
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _rank_within_cells(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order by bucket and each entry's zero-based rank within its bucket."""
    order = np.argsort(buckets, kind="stable")
    ranks = np.empty(len(buckets), np.int64)
    ranks[order] = concat_ranges(
        np.diff(
            np.flatnonzero(np.diff(buckets[order], prepend=-1)), append=len(buckets)
        )
    )
    return order, ranks


def _combine(
    tokens: np.ndarray,
    ranks: np.ndarray,
    n_extra_tokens: np.ndarray,
    ends_signature: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Combine each signature-ending token with every choice of ``n_extra_tokens`` earlier tokens in its bucket.

    Return the last token's index and the hash of each combination.
    """
    singletons = np.flatnonzero(ends_signature & (n_extra_tokens == 0))
    end_indices = [singletons]
    signatures = [tokens[singletons]]
    for n_chosen in (1, 2):
        class_indices = np.flatnonzero(ends_signature & (n_extra_tokens == n_chosen))
        for rank in np.unique(ranks[class_indices]):
            ends = class_indices[ranks[class_indices] == rank]
            offsets = np.array(list(combinations(range(1, rank + 1), n_chosen)))
            end_indices.append(np.repeat(ends, len(offsets)))
            signatures.append(
                (
                    tokens[ends, None]
                    + tokens[ends[:, None, None] - offsets].sum(axis=2)
                ).ravel()
            )
    return np.concatenate(end_indices), np.concatenate(signatures)
