"""Iterative graph algorithms for resolving reference chains of any length between rows.

Both algorithms take a number of iterations logarithmic in the length of the longest chain, checkpoint each
iteration to the shared directory, and never collect all of a node's neighbours in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.functions.control import named_struct, union_all
from flatkin.operators.skew import join_lookup, with_group_total
from flatkin.workspace import IterationCheckpoints, stage_measured


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each unique ``node`` by following ``parent`` references with pointer doubling.

    Replaces ``parent`` with ``top`` (the last node reached), ``top_parent`` (that node's parent, which is
    null or not a known node) and ``n_steps``. All three are null if the chain leads to a cycle. Other
    columns are preserved.
    """
    chain = F.col("chain")
    next_chain = F.col("onward")
    initial_chain = named_struct(
        top=F.col("node"),
        top_parent=F.col("parent"),
        n_steps=F.lit(0).cast("bigint"),
        has_ended=F.isnull("parent"),
    )
    extended_chain = F.when(
        next_chain.isNull(), chain.withField("has_ended", F.lit(True))
    ).otherwise(
        next_chain.withField("n_steps", chain["n_steps"] + 1 + next_chain["n_steps"])
    )
    metric_aggs = [
        F.bool_or(chain["has_ended"]).alias("some_ended"),
        F.bool_or(~chain["has_ended"]).alias("some_open"),
    ]

    current_df, metrics = stage_measured(
        nodes.withColumn("chain", initial_chain).drop("parent"), *metric_aggs
    )
    resolved_dfs = []
    should_continue = metrics["some_open"]
    while should_continue:
        lookup_df = (
            union_all([*resolved_dfs, current_df])
            .select("node", "chain")
            .toDF("next", "onward")
        )
        resolved_dfs.append(current_df.where(chain["has_ended"]))
        pending_df = current_df.where(~chain["has_ended"]).withColumn(
            "next", chain["top_parent"]
        )
        extended_df = join_lookup(
            pending_df, lookup_df, "next", spread_by=["node"]
        ).withColumn("chain", extended_chain)
        current_df, metrics = stage_measured(
            extended_df.select(current_df.columns), *metric_aggs
        )
        # Each iteration resolves the pending chain closest to its root, so if none was resolved, only cycles remain.
        should_continue = metrics["some_open"] and metrics["some_ended"]

    result_columns = {
        name: F.when(chain["has_ended"], chain[name])
        for name in ("top", "top_parent", "n_steps")
    }
    return (
        union_all([*resolved_dfs, current_df]).withColumns(result_columns).drop("chain")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given undirected edges between ``a`` and ``b``.

    Isolated nodes and each component's minimum node are omitted. Implements the alternating large-star/small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_node = F.col("least")
    fingerprint_aggs = [
        F.count("*").alias("n_edges"),
        F.bit_xor(F.xxhash64(node, neighbour)).alias("hash"),
    ]

    def with_min_node(edges: DataFrame) -> DataFrame:
        return with_group_total(
            edges, "node", "least", F.min, F.least(node, neighbour), spread_by=["other"]
        )

    def make_edge(src: Column, dst: Column) -> Column:
        return named_struct(node=src, other=dst)

    def large_star(edges: DataFrame) -> DataFrame:
        """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
        symmetric = edges.select(
            F.inline(F.array(make_edge(node, neighbour), make_edge(neighbour, node)))
        )
        return (
            with_min_node(symmetric)
            .where(neighbour > node)
            .select(neighbour.alias("node"), min_node.alias("other"))
        )

    def small_star(edges: DataFrame) -> DataFrame:
        """Connect each node and its smaller neighbours to the minimum node among them."""
        src = F.when(neighbour == min_node, node).otherwise(neighbour)
        return (
            with_min_node(edges)
            .select(src.alias("node"), min_node.alias("other"))
            .distinct()
        )

    directed_edges = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    checkpoints = IterationCheckpoints()
    edges, fingerprint = checkpoints.stage_measured(
        directed_edges.where(node != neighbour).distinct(), *fingerprint_aggs
    )
    previous_fingerprint = None
    while fingerprint != previous_fingerprint:
        previous_fingerprint = fingerprint
        edges, fingerprint = checkpoints.stage_measured(
            small_star(large_star(edges)), *fingerprint_aggs
        )
    return edges.withColumnRenamed("other", "component")
