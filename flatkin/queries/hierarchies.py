"""Hierarchy and graph queries over references in the register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin.operators.graphs import connected_components, find_roots
from flatkin.operators.references import resolve_adjacency_roots
from flatkin.operators.skew import join_lookup, with_group_total
from flatkin.operators.versions import get_latest_documents
from flatkin.queries import register
from flatkin.queries.register import OWNERS, TRADEMARKS
from flatkin.workspace import stage


def resolve_archive_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root trademark and hierarchy depth of each archived event."""
    archive = register.load(spark, data_dir, "archive_records")
    return resolve_adjacency_roots(archive, register.trademarks(spark, data_dir))


def owner_group_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current owner's ultimate parent and the size of that parent's group.

    ``outcome`` is ``top`` (root found), ``dangling`` (the last owner's parent is unknown) or ``cycle``.
    """
    owners = get_latest_documents(
        register.owners(spark, data_dir), parent=OWNERS.root["parent_id"].string()
    )
    roots = find_roots(owners.select(F.col("doc_id").alias("node"), "parent"))
    outcome = (
        F.when(F.isnull("top"), "cycle")
        .when(F.isnull("top_parent"), "top")
        .otherwise("dangling")
    )
    return with_group_total(
        roots, "top", "group_size", F.sum, F.lit(1), spread_by=["node"]
    ).select(
        F.col("node").alias("ans_id"),
        F.col("top").alias("top_id"),
        F.col("n_steps").cast("int").alias("depth"),
        outcome.alias("outcome"),
        "group_size",
    )


def related_mark_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group current trademarks into connected components over ``related`` links, keyed by their minimum id."""
    columns = {
        "country": TRADEMARKS.root["country"].string(),
        "refs": register.extract_distinct_list_strings("related", "ref_id"),
    }
    latest = get_latest_documents(register.trademarks(spark, data_dir), **columns)
    nodes = stage(latest.withColumnRenamed("doc_id", "node"))
    references = nodes.select(F.col("node").alias("a"), F.explode("refs").alias("b"))
    edges = join_lookup(
        references,
        nodes.select(F.col("node").alias("b")),
        "b",
        spread_by=["a"],
        how="left_semi",
    )

    components = nodes.join(connected_components(edges), "node", "left")
    members = stage(
        components.select(
            "node", "country", F.coalesce("component", "node").alias("family_id")
        )
    )
    family_stats = members.groupBy("family_id").agg(
        F.count("*").alias("family_size"),
        F.count_distinct("country").cast("int").alias("n_countries"),
    )
    enriched = join_lookup(
        members, stage(family_stats), "family_id", spread_by=["node"]
    )
    return enriched.select(
        F.col("node").alias("trademark_id"), "family_id", "family_size", "n_countries"
    )
