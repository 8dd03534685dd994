"""Cluster documents by layout to identify sources that need their own schema."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.learning.hashing import MAX_DIMENSIONS, choose_num_dimensions
from flatkin.operators.nodes import with_layout
from flatkin.operators.skew import join_lookup
from flatkin.workspace import cached, stage, stage_measured

_DOCUMENTS_PER_PARTITION = 2_000_000
_MIN_PARTITIONS = 4


@dataclass(frozen=True)
class LayoutClusters:
    """The result of :func:`cluster_layouts`.

    Attributes:
        members: One row per ``doc_id``, with ``n_paths``, ``cluster_id`` and the squared ``distance`` to the centroid.
        profiles: One row per ``cluster_id`` and ``path``, with the ``share`` of the cluster's documents containing it.
    """

    members: DataFrame
    profiles: DataFrame


def cluster_layouts(
    documents: DataFrame,
    feed: Feed,
    n_clusters: int,
    seed: int,
    max_dimensions: int = MAX_DIMENSIONS,
) -> LayoutClusters:
    """Cluster documents by their sets of paths, encoded as binary vectors. Document ids must be unique."""
    paths = F.sort_array(F.array_distinct("layout.path")).alias("paths")
    layouts, metrics = stage_measured(
        with_layout(documents, feed).select("doc_id", paths), F.count("*").alias("n")
    )
    assignments = _assign_clusters(
        layouts, metrics["n"], n_clusters, seed, max_dimensions
    )
    doc_paths = assignments.select(
        "doc_id", "cluster_id", F.explode("paths").alias("path")
    )
    doc_paths = doc_paths.withColumn("cell", F.struct("cluster_id", "path"))

    # Every document contains the id path, so the highest path count in a cluster equals the cluster size.
    path_counts = stage(doc_paths.groupBy("cell", "cluster_id", "path").count())
    n, size = F.col("count"), F.col("size")
    n_squared = n.cast("decimal(19,0)") * n
    cluster_stats = path_counts.groupBy("cluster_id").agg(
        F.max(n).alias("size"), F.sum(n_squared).alias("norm")
    )
    # Safe to broadcast: there are at most n_clusters rows.
    profiles = path_counts.join(F.broadcast(cluster_stats), "cluster_id").withColumn(
        "share", n / size
    )

    # |x - m|^2 = |x|^2 - 2 x.m + |m|^2 over the unhashed paths. Integer sums keep the result independent of row order.
    joined_df = join_lookup(
        doc_paths, path_counts.select("cell", "count"), "cell", spread_by=["doc_id"]
    )
    sums = joined_df.groupBy("doc_id", "cluster_id").agg(
        F.count("*").cast("int").alias("n_paths"), F.sum(n).alias("dot")
    )
    distance = (
        F.col("n_paths")
        - 2 * F.col("dot") / size
        + F.col("norm").cast("double") / size**2
    )
    members = sums.join(F.broadcast(cluster_stats), "cluster_id").select(
        "doc_id",
        "n_paths",
        "cluster_id",
        F.greatest(distance, F.lit(0.0)).alias("distance"),
    )
    return LayoutClusters(members, profiles.select("cluster_id", "path", "share"))


def _assign_clusters(
    layouts: DataFrame,
    n_documents: int,
    n_clusters: int,
    seed: int,
    max_dimensions: int,
) -> DataFrame:
    """Fit k-means on the distinct layouts, weighted by document count, and add ``cluster_id``."""
    if n_documents == 0 or n_clusters == 1:
        return layouts.withColumn("cluster_id", F.lit(0))
    n_dimensions = choose_num_dimensions(
        layouts.select(F.explode("paths")).distinct().count(), max_dimensions
    )
    hashing_tf = HashingTF(
        inputCol="paths", outputCol="features", numFeatures=n_dimensions, binary=True
    )
    # Initial centroids are sampled per partition, so partitioning must depend only on the data to be reproducible.
    n_partitions = max(_MIN_PARTITIONS, n_documents // _DOCUMENTS_PER_PARTITION)
    layout_counts = (
        layouts.groupBy("paths")
        .count()
        .repartition(n_partitions, "paths")
        .sortWithinPartitions("paths")
    )
    with cached(
        hashing_tf.transform(layout_counts).select("features", "count")
    ) as train_df:
        model = KMeans(
            k=n_clusters, seed=seed, weightCol="count", predictionCol="cluster_id"
        ).fit(train_df)
    return model.transform(hashing_tf.transform(layouts))
