"""Convert text files to adjacency list tables linked by ``row_id`` and ``pid``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.operators.record_forms import (
    adjacency_records,
    split_adjacency_lines,
    with_adjacency_line,
)
from flatkin.sinks.text import read_json, write_json
from flatkin.sources.files import read_lines
from flatkin.sources.lines import LineCounter, LineCounts, filter_valid_lines

logger = logging.getLogger(__name__)


def write_adjacency_tables(
    spark: SparkSession, input_path: str, feed: Feed, output_path: str
) -> LineCounts:
    """Write one JSON Lines directory per table. Keys are deterministic regardless of input partitioning."""
    counter = LineCounter(read_lines(spark, input_path), feed)
    n_records = write_json(
        with_adjacency_line(adjacency_records(filter_valid_lines(counter.lines), feed)),
        output_path,
    )
    logger.info(
        "wrote %d linked records to %s; %s", n_records, output_path, counter.counts()
    )
    return counter.counts()


def read_with_parents(spark: SparkSession, path: str, root_table: str) -> DataFrame:
    """Read each record's ``table_name``, ``row_id``, ``pid`` and ``fields``, plus ``parent_fields`` for non-root parents."""
    records = split_adjacency_lines(read_json(spark, path), root_table)
    parents = records.select(
        F.col("row_id").alias("parent"), F.col("fields").alias("parent_fields")
    )
    # A pid that is a document id matches no row_id but may be a hot key, so use a unique join key to avoid skew.
    join_key = F.when(F.col("pid").rlike("^[0-9a-f]{32}$"), F.col("pid")).otherwise(
        F.concat(F.lit("-"), "row_id")
    )
    is_root = F.col("table_name") == root_table
    children = (
        records.where(~is_root)
        .withColumn("parent", join_key)
        .join(parents, "parent", "left")
        .drop("parent")
    )
    return children.unionByName(records.where(is_root), allowMissingColumns=True)
