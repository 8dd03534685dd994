"""Infer candidate keys and foreign key relationships between flat tables from their values alone."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatkin.operators.records import ID_KEY, KEY_KINDS
from flatkin.operators.skew import join_lookup
from flatkin.workspace import stage


@dataclass(frozen=True)
class KeyDiscovery:
    """The result of :func:`discover_keys`.

    Attributes:
        keys: The ``table_name`` and ``column_name`` of every candidate key, with its table's ``n_records``.
        references: Foreign keys from ``table_name`` and ``column_name`` to ``key_table`` and ``key_column``, with
            ``n_distinct`` (distinct values), ``n_matched`` (those found in the key) and ``n_orphans`` (records
            whose value is not in the key).
    """

    keys: DataFrame
    references: DataFrame


def discover_keys(
    records: DataFrame, min_distinct: int = 10, min_share: float = 0.8
) -> KeyDiscovery:
    """Find candidate keys and foreign keys among columns with at least ``min_distinct`` distinct values.

    A candidate key has a unique value in every record of its table. A column references it if at least
    ``min_share`` of the column's distinct values occur in the key. Keys inherited by child records are excluded.
    Values are compared as text and deduplicated per column before the join, so frequent values do not skew it.
    """
    column = F.col("column")
    is_id = F.col("kind") == ID_KEY
    is_inherited = (F.col("depth") > 0) & F.col("kind").isin(KEY_KINDS)
    cells = records.select("table_name", "depth", F.inline_outer("fields")).where(
        is_id | ~is_inherited
    )
    # Keep inherited ids with a null text: they never match in the join, but provide the table's record count.
    column_id = F.struct("table_name", F.col("name").alias("column_name")).alias(
        "column"
    )
    value_counts = stage(
        cells.groupBy(
            column_id, F.when(~is_inherited, F.col("text")).alias("text")
        ).count()
    )

    stats = value_counts.groupBy("column").agg(
        F.count("text").alias("n_distinct"), F.sum("count").alias("n_values")
    )
    stats = stats.withColumn(
        "n_records", F.max("n_values").over(Window.partitionBy("column.table_name"))
    )
    stats = stage(stats.where(F.col("n_distinct") >= max(min_distinct, 1)))
    keys = stats.where(F.col("n_distinct") == F.col("n_records"))

    key_values = join_lookup(
        value_counts, keys, "column", ["text"], "left_semi"
    ).select(column.alias("key"), "text")
    matches = (
        join_lookup(value_counts, stats, "column", ["text"], "inner")
        .join(key_values, "text")
        .where(column != F.col("key"))
    )
    pairs = matches.groupBy("column", "key", "n_distinct", "n_values").agg(
        F.count("*").alias("n_matched"),
        (F.col("n_values") - F.sum("count")).alias("n_orphans"),
    )
    threshold = Fraction(min_share).limit_denominator()
    references = pairs.where(
        F.col("n_matched") * threshold.denominator
        >= F.col("n_distinct") * threshold.numerator
    )
    key_names = [
        F.col("key.table_name").alias("key_table"),
        F.col("key.column_name").alias("key_column"),
    ]
    return KeyDiscovery(
        keys.select("column.*", "n_records"),
        references.select(
            "column.*", *key_names, "n_distinct", "n_matched", "n_orphans"
        ),
    )
