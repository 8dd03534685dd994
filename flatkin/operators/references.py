"""Referential integrity checks between tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.functions.control import named_struct
from flatkin.functions.values import PlainValue
from flatkin.operators.graphs import find_roots
from flatkin.operators.skew import get_earliest_by_key, join_lookup
from flatkin.sources.columns import as_element_array
from flatkin.sources.lines import with_parsed_json
from flatkin.workspace import stage


def references_by_path(refs_by_path: Mapping[str, Column]) -> Column:
    """Combine per-path arrays of reference values into the format :func:`find_unresolved_references` expects."""
    return F.array(
        *[
            named_struct(path=F.lit(path), texts=F.array_compact(refs))
            for path, refs in refs_by_path.items()
        ]
    )


def find_unresolved_references(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the documents' ``references`` that have no matching ``path`` and ``ref_text`` in ``targets``.

    References are aggregated before the join, so a heavily referenced target is looked up only once.
    """
    by_path = documents.select("doc_id", F.inline("references"))
    refs = by_path.select("doc_id", "path", F.explode("texts").alias("ref_text"))
    ref_counts = refs.groupBy("path", "ref_text").agg(
        F.count("*").alias("n_uses"),
        F.count_distinct("doc_id").alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
    )
    return ref_counts.join(targets, ["path", "ref_text"], "left_anti")


def extract_adjacency_nodes(archive: DataFrame) -> DataFrame:
    """Deduplicate an archive and extract the ``position``, ``row_id`` and ``pid`` of each object.

    An archive has ``record_id``, ``child_table`` and ``raw_json``, which holds one object or an array
    of them. A row without objects still produces one output row; ``is_readable`` distinguishes empty
    rows from unreadable ones.
    """
    parsed = with_parsed_json(archive.dropDuplicates(["record_id"]), F.col("raw_json"))
    rows = parsed.withColumn(
        "is_readable", PlainValue(F.col("doc")).content().isNotNull()
    )
    objects = rows.select(
        "*",
        F.posexplode_outer(as_element_array(F.col("doc"))).alias("position", "cell"),
    )
    keys = [
        PlainValue(F.col("cell"))[key].string().alias(key) for key in ("row_id", "pid")
    ]
    return objects.select("record_id", "child_table", "is_readable", "position", *keys)


def audit_adjacency_keys(archive: DataFrame, root_ids: DataFrame) -> DataFrame:
    """Count rows, nodes, and nodes with duplicate, missing or orphaned keys for each ``child_table``.

    A ``pid`` is valid if it matches a node's ``row_id`` or a ``doc_id`` in ``root_ids``. Keys are
    aggregated per table first, so a parent with many children does not skew the join.
    """
    objects = stage(extract_adjacency_nodes(archive))
    nodes = objects.where(F.col("row_id").isNotNull())
    is_first = F.coalesce("position", F.lit(0)) == 0
    totals = objects.groupBy("child_table").agg(
        F.count_if(is_first).alias("n_rows"),
        F.count_if(~F.col("is_readable")).alias("n_unreadable"),
        F.count("row_id").alias("n_nodes"),
        F.count_if(F.col("row_id").isNotNull() & F.col("pid").isNull()).alias(
            "n_no_pid"
        ),
    )

    key_counts = nodes.groupBy("child_table", "row_id").count()
    key_totals = key_counts.groupBy("row_id").agg(F.sum("count").alias("n_uses"))
    duplicates = key_counts.join(
        key_totals.where(F.col("n_uses") > 1), "row_id", "left_semi"
    )
    valid_pids = key_totals.select(F.col("row_id").alias("pid")).union(
        root_ids.select("doc_id").distinct()
    )
    pid_counts = (
        nodes.where(F.col("pid").isNotNull()).groupBy("child_table", "pid").count()
    )
    for metric, violations in {
        "n_repeated": duplicates,
        "n_orphans": pid_counts.join(valid_pids, "pid", "left_anti"),
    }.items():
        per_table = violations.groupBy("child_table").agg(F.sum("count").alias(metric))
        totals = totals.join(per_table, "child_table", "left").fillna({metric: 0})
    return totals.select(
        "child_table",
        "n_rows",
        "n_unreadable",
        "n_nodes",
        "n_repeated",
        "n_no_pid",
        "n_orphans",
    )


def resolve_adjacency_roots(archive: DataFrame, root_ids: DataFrame) -> DataFrame:
    """Follow the parent chain of each ``row_id`` and return its ``root_id``, ``depth`` and ``outcome``.

    The outcome is ``rooted`` if the root is a ``doc_id`` in ``root_ids``, ``cycle`` if the chain never
    terminates, and ``orphan`` otherwise. Nodes are deduplicated by ``row_id``, keeping the first in the archive.
    """
    objects = extract_adjacency_nodes(archive).select(
        F.col("row_id").alias("node"),
        F.col("pid").alias("parent"),
        "child_table",
        "record_id",
        "position",
    )
    nodes = get_earliest_by_key(objects, "node", ["record_id", "position"]).where(
        F.col("node").isNotNull()
    )
    chains = find_roots(nodes.select("node", "parent", "child_table"))
    roots = stage(
        root_ids.select(
            F.col("doc_id").alias("top_parent"), F.lit("rooted").alias("outcome")
        ).distinct()
    )
    unmatched_outcome = F.when(F.col("top").isNull(), "cycle").otherwise("orphan")
    return join_lookup(chains, roots, "top_parent", spread_by=["node"]).select(
        F.col("node").alias("row_id"),
        "child_table",
        F.col("top_parent").alias("root_id"),
        (F.col("n_steps") + 1).cast("int").alias("depth"),
        F.coalesce("outcome", unmatched_outcome).alias("outcome"),
    )
