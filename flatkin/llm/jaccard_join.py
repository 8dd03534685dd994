"""Exact Jaccard self-join on word shingles that returns clusters of documents instead of all matching pairs.

1. Identical shingle sets are deduplicated, and each distinct set is indexed by its prefix signatures (see
   :mod:`flatkin.llm.prefix_signatures`). Two sets are candidates if they share a signature and each is within
   the other's size bound (``reach``).
2. The sets of a hot signature are hash-partitioned into blocks. Each block is verified together with the
   signature's most central set, which connects a large cluster of near-duplicates in linear time.
3. Candidates that are still in different components are verified, one pair of blocks at a time.

Verification computes exact intersections in tiles of bounded size, and each tile emits one row per set. No edge
that connects two components is lost, and redundant edges are never emitted.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatkin.llm import shingles
from flatkin.llm.arrays import Ragged, label_components, mix64
from flatkin.llm.frames import (
    ROW_KEY,
    ScratchTables,
    passthrough_columns,
    doc_id,
    skew_aware_join,
    keep,
    restore_columns,
    row_key,
)
from flatkin.llm.prefix_signatures import PrefixScheme
from flatkin.llm.tasks import Columns, map_groups, map_texts
from flatkin.llm.text import text_or_empty
from flatkin.operators.graphs import connected_components
from flatkin.operators.skew import with_group_total

_HOT_SIGNATURE_THRESHOLD = 4
_SHINGLES_PER_BLOCK = 1 << 19


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings. Documents match if their ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    The other settings only affect performance. Frequencies are tracked in ``2 ** counter_bits`` counters, broadcast
    as one byte each. Shingles with a count of at most ``rare_count`` form signatures individually, those within
    ``common_factor`` times that or the median count form them in pairs, and the rest in triples. A block holds about
    ``block_size`` sets, or fewer if they are large.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    counter_bits: int = 23
    rare_count: int = 32
    common_factor: int = 16
    block_size: int = 512

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0.5 <= self.threshold <= 1
            or self.counter_bits < 6
            or self.block_size < 1
        ):
            raise ValueError(f"no join is possible with {self}")

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction for integer comparisons, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10_000)


def group_similar(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster documents, returning each one's row key, ``doc_id``, ``n_shingles``, ``component_id`` and ``is_first``.

    Each document is represented by its distinct shingles, with A-Z lowercased. A document shorter than a shingle
    yields a single shingle of all its words. One with no words has an empty set and matches nothing.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and is null only if all its ids are null.
    ``is_first`` flags that document: only one text if several share the id, but every copy of a duplicated row.
    Shingles are compared by their 56-bit hashes.
    """
    texts = docs.select(*row_key(), doc_id(), text_or_empty())
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", *ROW_KEY)
    with ScratchTables() as scratch:
        signatures_df = scratch.stage(_compute_signatures(texts, join))
        set_attributes = [
            F.first(name).alias(name) for name in ("size", "signatures", "reaches")
        ]
        sets = signatures_df.where(F.col("size") > 0).groupBy("fingerprint")
        sets = sets.agg(
            F.count("*").alias("n_copies"),
            F.min(sort_key).alias("first"),
            *set_attributes,
        )
        sets = scratch.stage(sets.withColumn("node", F.monotonically_increasing_id()))

        members = sets.join(
            _find_components(sets, texts, join, scratch), "node", "left"
        )
        members = members.withColumn("component", F.coalesce("component", "node"))
        groups = with_group_total(
            members, "component", "head", F.min, F.col("first"), spread_by=["node"]
        )
        groups = scratch.stage(groups.select("fingerprint", "n_copies", "head"))

        rows = signatures_df.select(*ROW_KEY, "doc_id", "size", "fingerprint")
        non_empty_docs = skew_aware_join(
            rows.where(F.col("size") > 0), groups, "fingerprint", "n_copies", ROW_KEY
        )
        empty_docs = rows.where(F.col("size") == 0).withColumn("head", sort_key)
        return keep(
            empty_docs.unionByName(non_empty_docs.drop("n_copies")).select(
                *ROW_KEY,
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.col("head.doc_id").alias("component_id"),
                (F.col("head") == sort_key).alias("is_first"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return the first document of each :func:`group_similar` cluster unchanged, deduplicated by id and text."""
    representatives = (
        group_similar(docs, join).where("is_first").select(*ROW_KEY).distinct()
    )
    rows = docs.select(*row_key(), *passthrough_columns(docs)).dropDuplicates(ROW_KEY)
    return restore_columns(rows.join(representatives, ROW_KEY, "left_semi"), docs)


def _compute_signatures(texts: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    levels = shingles.frequency_levels(texts, join.shingle_words, join.counter_bits)
    rare_level = int(shingles.quantize_counts(join.rare_count))
    common_level = max(rare_level, int(np.median(levels))) + int(
        shingles.quantize_counts(join.common_factor - 1)
    )
    scheme = PrefixScheme(join.fraction, rare_level, common_level)
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(levels)

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        sets = shingles.ordered_sets(
            shingles.hash_shingles(batch["text"], join.shingle_words),
            broadcast_levels.value,
        )
        hashes = np.column_stack([sets.sum(sets.values), sets.sum(mix64(sets.values))])
        fingerprints = Ragged.of_lengths(
            hashes.ravel(), np.full(len(batch), 2)
        ).to_binary()
        signatures, size_bounds = scheme.sign(sets)
        keys = batch.select([*ROW_KEY, "doc_id"]).columns
        return (
            *keys,
            sets.lengths,
            fingerprints,
            signatures.to_lists(),
            size_bounds.to_lists(),
        )

    signature_schema = (
        "size long, fingerprint binary, signatures array<long>, reaches array<int>"
    )
    return map_texts(
        texts,
        compute_batch_signatures,
        f"row_id long, row_tag int, doc_id long, {signature_schema}",
    )


def _find_components(
    sets: DataFrame, texts: DataFrame, join: JaccardJoinConfig, scratch: ScratchTables
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller id."""

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        candidate_keys = scratch.stage(
            tiles.join(sets.select("node", "first.row_id", "first.row_tag"), "node")
        )
        members = (
            texts.dropDuplicates(ROW_KEY)
            .join(candidate_keys, ROW_KEY)
            .select("tile", "node", "text")
        )
        return scratch.stage(
            map_groups(members, "tile", partial(_verify_tile, join), "a long, b long")
        )

    entries = scratch.stage(_shared_entries(sets, scratch))
    blocks = scratch.stage(_assign_blocks(entries, join.block_size, scratch))
    initial_tiles = blocks.select(
        F.col("block").alias("tile"), F.explode(F.array("node", "centre")).alias("node")
    )
    initial_components = connected_components(verify_tiles(initial_tiles.distinct()))

    assigned = entries.join(blocks.select("node", "block"), "node", "left").join(
        initial_components, "node", "left"
    )
    assigned = assigned.withColumns(
        {name: F.coalesce(name, "node") for name in ("block", "component")}
    )
    return connected_components(
        verify_tiles(_build_candidate_tiles(assigned, scratch)).union(
            initial_components
        )
    )


def _shared_entries(sets: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the index entries that may match another with the same signature, along with that signature's ``n_sets``."""
    entries = sets.select(
        "node",
        "size",
        F.inline(F.arrays_zip("signatures", "reaches")).alias("signature", "reach"),
    )
    signature_stats = entries.groupBy("signature").agg(
        F.count("*").alias("n_sets"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    shared_signatures = scratch.stage(
        signature_stats.where(
            (F.col("n_sets") > 1) & (F.col("least_size") <= F.col("most_reach"))
        )
    )
    joined = skew_aware_join(
        entries, shared_signatures, "signature", "n_sets", ["node"]
    )
    within_size_bounds = (F.col("size") <= F.col("most_reach")) & (
        F.col("least_size") <= F.col("reach")
    )
    return joined.where(within_size_bounds).select(
        "signature", "n_sets", "node", "size", "reach"
    )


def _assign_blocks(
    entries: DataFrame, block_size: int, scratch: ScratchTables
) -> DataFrame:
    """Assign each set with a hot signature a ``block`` of its most frequent signature and that signature's ``centre``.

    The centre is the set that skipped the least before the signature, so it has the fewest shingles the others lack.
    """
    hot_entries = entries.where(F.col("n_sets") > _HOT_SIGNATURE_THRESHOLD)
    centrality = F.struct(F.col("reach") / F.col("size"), "node")
    primary_entries = hot_entries.groupBy("node").agg(
        F.max(F.struct("n_sets", "signature", "size", "reach")).alias("home")
    )
    primary_entries = scratch.stage(
        primary_entries.select("node", "home.signature", "home.size", "home.reach")
    )
    signature_stats = primary_entries.groupBy("signature").agg(
        F.count("*").alias("n_members"),
        F.ceil(
            F.greatest(F.count("*") / block_size, F.sum("size") / _SHINGLES_PER_BLOCK)
        ).alias("n_blocks"),
        F.max_by("node", centrality).alias("centre"),
    )
    signature_stats = scratch.stage(signature_stats.where(F.col("n_members") > 1))
    block = F.xxhash64("signature", F.pmod(F.xxhash64("node"), "n_blocks"))
    members = skew_aware_join(
        primary_entries, signature_stats, "signature", "n_members", ["node"]
    )
    return members.select("node", block.alias("block"), "centre")


def _build_candidate_tiles(entries: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Build a ``tile`` for each pair of blocks with candidates in different components, with one row per ``node``.

    A part holds one block's entries for one signature. Parts entirely within the signature's main component are
    not compared with each other, so a signature whose sets are already connected adds no work here.
    """
    is_single_component = F.min("component") == F.max("component")
    parts = entries.groupBy("signature", "block").agg(
        F.collect_list("node").alias("nodes"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.when(is_single_component, F.min("component")).alias("group"),
    )
    parts = scratch.stage(parts)
    is_mixed = (F.count("group") < F.count("*")) | (F.min("group") != F.max("group"))
    signature_stats = parts.groupBy("signature").agg(
        F.count("*").alias("n_parts"),
        is_mixed.alias("is_mixed"),
        F.max_by("group", F.when(F.col("group").isNotNull(), F.size("nodes"))).alias(
            "main_group"
        ),
    )
    unresolved_signatures = scratch.stage(
        signature_stats.where((F.col("n_parts") > 1) & F.col("is_mixed"))
    )
    parts = scratch.stage(
        skew_aware_join(parts, unresolved_signatures, "signature", "n_parts", ["block"])
    )

    is_main = F.coalesce(F.col("group") == F.col("main_group"), F.lit(False))
    part = F.struct(
        "block", "nodes", "size", "reach", "group", is_main.alias("is_main")
    )
    left, right = F.col("one"), F.col("other")
    candidate_pairs = (
        parts.where(~is_main)
        .select("signature", part.alias("one"))
        .join(parts.select("signature", part.alias("other")), "signature")
        .where(right["is_main"] | (left["block"] < right["block"]))
        .where(F.coalesce(left["group"] != right["group"], F.lit(True)))
        .where((left["size"] <= right["reach"]) & (right["size"] <= left["reach"]))
    )
    tile = F.xxhash64(
        F.least(left["block"], right["block"]),
        F.greatest(left["block"], right["block"]),
    )
    nodes = F.array_distinct(
        F.flatten(F.collect_list(F.concat(left["nodes"], right["nodes"])))
    )
    tiles = candidate_pairs.groupBy(tile.alias("tile")).agg(nodes.alias("nodes"))
    return tiles.select("tile", F.explode("nodes").alias("node"))


def _verify_tile(join: JaccardJoinConfig, tile: pa.RecordBatch) -> Columns | None:
    """Return an edge from each node to the first node of its connected component within the tile."""
    intersections = shingles.count_intersections(
        shingles.hash_shingles(tile["text"], join.shingle_words)
    )
    sizes = np.diag(intersections)
    threshold = join.fraction
    adjacency = threshold.denominator * intersections >= threshold.numerator * (
        sizes[:, None] + sizes - intersections
    )
    np.fill_diagonal(adjacency, False)
    if not adjacency.any():
        return None
    nodes = tile["node"].to_numpy()
    roots = nodes[label_components(adjacency)]
    return nodes[nodes != roots], roots[nodes != roots]
