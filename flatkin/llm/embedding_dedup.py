"""Cluster near-duplicate embeddings, finding candidates with binary codes and verifying exact cosine similarity.

1. Identical vectors are deduplicated, and each distinct vector is stored with its codes and correction factors.
2. Codes that match on an LSH band share a bucket. Large buckets are split into blocks, and each pair of
   blocks forms a tile of bounded size. The vectors themselves are not part of this shuffle.
3. Within a tile, a pair is a candidate if the upper confidence bound of its estimate reaches the threshold.
4. Vectors are fetched only for candidate pairs. Each tile emits one row per vector, never one per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.llm.arrays import Ragged, label_components
from flatkin.llm.binary_codes import Codes, sample_lsh_bands, rescale
from flatkin.llm.frames import ScratchTables, skew_aware_join, keep
from flatkin.llm.tasks import Batches, Columns, map_batches, map_groups
from flatkin.operators.graphs import connected_components
from flatkin.operators.skew import with_group_total

_VECTORS_PER_SLICE = 2048


@dataclass(frozen=True)
class LshConfig:
    """LSH search settings. Two vectors match if their cosine similarity is at least ``threshold``.

    ``miss_chance`` is the probability that a pair at the threshold shares no bucket; it is far lower for closer
    pairs. A pair is verified unless its estimate is more than ``n_errors`` standard errors below the threshold.
    The band width gives the largest label buckets of about ``bucket_size`` vectors; blocks hold about ``block_size``.
    """

    threshold: float = 0.98
    miss_chance: float = 1e-8
    n_errors: float = 6.0
    bucket_size: int = 256
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
            or min(self.bucket_size, self.block_size) < 1
        ):
            raise ValueError(f"nothing can be searched with {self}")


def group_near_duplicates(
    embeddings: DataFrame, search: LshConfig = LshConfig()
) -> DataFrame:
    """Cluster the rows of ``embeddings`` (``vec_id``, ``embedding``, ``label``) with equal labels and similar vectors.

    For each row, returns ``vec_id``, ``n_links`` (number of other rows it matches directly), ``component_id`` (the
    minimum ``vec_id`` in its connected component) and ``kept`` (whether that id is its own). Cosine similarity is
    computed in double precision. A row matches nothing if its label or vector is null, or if the vector is zero or
    has a null or non-finite element. Vectors of different lengths never match, while duplicate rows do.
    ``component_id`` is null only if every id in the component is null.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        "label",
        vector.alias("vector"),
        _fingerprint(vector).alias("fingerprint"),
    )
    with ScratchTables() as scratch:
        distinct = rows.where(F.col("fingerprint").isNotNull()).groupBy(
            "fingerprint", "label", "vector"
        )
        distinct = distinct.agg(
            F.count("*").alias("n_copies"), F.min("vec_id").alias("least_id")
        )
        nodes = scratch.stage(
            distinct.withColumn("node", F.monotonically_increasing_id())
        )

        max_label_size = (
            nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
        )
        band_width = max(1, math.ceil(math.log2(max_label_size / search.bucket_size)))
        bands = sample_lsh_bands(
            band_width, search.threshold, search.miss_chance, search.seed
        )
        tiles = _assign_tiles(
            scratch.stage(_encode(nodes, bands, search.seed)),
            search.block_size,
            scratch,
        )
        candidates = map_groups(
            tiles,
            "tile",
            partial(_find_tile_candidates, search, bands),
            "tile long, node long, with array<long>",
        )

        candidate_vectors = candidates.join(
            nodes.select("node", "vector", "n_copies"), "node"
        )
        verify = partial(_verify_tile, search.threshold)
        matches = scratch.stage(
            map_groups(
                candidate_vectors, "tile", verify, "node long, n_links long, first long"
            )
        )
        groups = keep(_summarize_components(nodes, matches))

    valid_df = rows.where(F.col("fingerprint").isNotNull())
    invalid_df = rows.where(F.col("fingerprint").isNull())
    clustered = skew_aware_join(
        valid_df.select("vec_id", "fingerprint"),
        groups,
        "fingerprint",
        "n_copies",
        ["vec_id"],
    )
    singletons = invalid_df.select(
        "vec_id",
        F.lit(0).cast("long").alias("n_links"),
        F.col("vec_id").alias("component_id"),
    )
    is_representative = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return (
        clustered.select(singletons.columns)
        .union(singletons)
        .withColumn("kept", is_representative)
    )


def _fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row is not valid for matching."""
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    hashes = [
        F.xxhash64(F.lit(name), "label", vector).alias(name) for name in ("high", "low")
    ]
    return F.when(is_valid, F.struct(*hashes))


def _encode(nodes: DataFrame, bands: np.ndarray, seed: int) -> DataFrame:
    def encode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for length in np.unique(lengths):
                same_length = batch.filter(lengths == length)
                for start in range(0, len(same_length), _VECTORS_PER_SLICE):
                    rows = same_length.slice(start, _VECTORS_PER_SLICE)
                    codes = Codes.of_vectors(_to_matrix(rows["vector"]), seed)
                    signs, factors, keys = map(
                        _to_ragged, (codes.signs, codes.factors, codes.band_keys(bands))
                    )
                    yield rows["node"], rows[
                        "space"
                    ], signs.to_binary(), factors.to_lists(), keys.to_lists()

    vectors = nodes.select(
        "node", F.xxhash64("label", F.size("vector")).alias("space"), "vector"
    )
    return map_batches(
        vectors,
        encode_batches,
        "node long, space long, signs binary, factors array<float>, keys array<long>",
    )


def _assign_tiles(
    codes: DataFrame, block_size: int, scratch: ScratchTables
) -> DataFrame:
    """Assign codes to tiles. ``side`` is -1 or 1 for a tile's two blocks, and 0 when a block is paired with itself."""
    members = codes.select("*", F.posexplode("keys").alias("band", "key")).select(
        F.xxhash64("space", "band", "key").alias("bucket"),
        "band",
        "node",
        "signs",
        "factors",
    )
    large_buckets = scratch.stage(
        members.groupBy("bucket").count().where(F.col("count") > block_size)
    )
    n_blocks = F.coalesce(F.ceil(F.col("count") / block_size), F.lit(1))
    block = F.pmod(F.xxhash64("node"), n_blocks)
    other_block = F.col("other")
    side = F.sign(block - other_block).cast("byte")
    tile = F.xxhash64(
        "bucket", F.least(block, other_block), F.greatest(block, other_block)
    )
    return (
        skew_aware_join(members, large_buckets, "bucket", "count", ["node"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
        .select(
            tile.alias("tile"), side.alias("side"), "band", "node", "signs", "factors"
        )
    )


def _find_tile_candidates(
    search: LshConfig, bands: np.ndarray, tile: pa.RecordBatch
) -> Columns | None:
    """Return candidate pairs as adjacency lists in ``with``. Each pair is listed once, in its first matching band."""
    if len(tile) < 2:
        return None
    signs = Ragged.of_bytes(tile["signs"]).values.reshape(len(tile), 2, -1)
    codes = Codes(signs, _to_matrix(tile["factors"]), search.seed)
    nodes = tile["node"].to_numpy()
    sides = tile["side"].to_numpy()
    left_rows = np.flatnonzero(sides <= 0)
    right_rows = np.flatnonzero(sides >= 0)

    left_codes = codes.take(left_rows)
    right_codes = codes.take(right_rows)
    upper_bounds = left_codes.estimate_cosines(
        right_codes
    ) + search.n_errors * left_codes.standard_errors(right_codes, search.threshold)
    left, right = np.nonzero(upper_bounds >= search.threshold)
    left, right = left_rows[left], right_rows[right]
    is_unique_pair = (sides[left] != 0) | (left < right)
    left = left[is_unique_pair]
    right = right[is_unique_pair]
    for keys in (
        codes.band_keys(bands[: tile["band"][0].as_py()]).T if len(left) else ()
    ):
        keys_differ = keys[left] != keys[right]
        left = left[keys_differ]
        right = right[keys_differ]

    members = np.flatnonzero(
        np.bincount(np.concatenate([left, right]), minlength=len(tile))
    )
    neighbors = Ragged.of_lengths(
        nodes[right], np.bincount(left, minlength=len(tile))[members]
    )
    return tile["tile"].take(members), nodes[members], neighbors.to_lists()


def _verify_tile(threshold: float, tile: pa.RecordBatch) -> Columns:
    """Return each node with a verified match in this tile, its matching row count and its component's first node."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    vectors = rescale(_to_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    for row, candidates in enumerate(tile["with"].to_numpy(zero_copy_only=False)):
        if len(candidates):
            indices = np.searchsorted(nodes, candidates)
            adjacency[row, indices] = (
                vectors[indices] @ vectors[row] / (norms[indices] * norms[row])
                >= threshold
            )
    adjacency |= adjacency.T
    has_match = adjacency.any(axis=1)
    return (
        nodes[has_match],
        (adjacency @ tile["n_copies"].to_numpy())[has_match],
        nodes[label_components(adjacency)][has_match],
    )


def _summarize_components(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute, for each distinct vector, the ``n_links`` and ``component_id`` shared by its rows."""
    components = connected_components(
        matches.select(F.col("node").alias("a"), F.col("first").alias("b"))
    )
    link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = nodes.join(components, "node", "left").join(link_counts, "node", "left")
    members = members.withColumns(
        {
            "component": F.coalesce("component", "node"),
            "n_links": F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1,
        }
    )
    labeled = with_group_total(
        members,
        "component",
        "component_id",
        F.min,
        F.col("least_id"),
        spread_by=["node"],
    )
    return labeled.select("fingerprint", "n_copies", "n_links", "component_id")


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged.of_lengths(matrix.ravel(), np.full(len(matrix), matrix[0].size))
