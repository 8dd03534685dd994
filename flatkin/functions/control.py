"""Helpers for large query plans: let bindings, structs, nested literals and balanced unions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside lambdas or branches, so an expression used
    twice there is evaluated twice unless it is bound to a variable.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def with_pushdown_barrier(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projection into every filter pushed through it, which would repeat
    JSON parsing. Catalyst does not push filters on a generator's output below the generator.
    """
    return df.withColumn(name, F.explode(F.array(column)))


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*[column.alias(name) for name, column in fields.items()])


def nested_literal(value: dict | list, data_type: str) -> Column:
    """Build a nested literal in a single call, regardless of its size. Catalyst constant-folds it once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small or empty DataFrame. Unlike ``createDataFrame``, this does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames. A balanced tree keeps plan analysis fast with hundreds of inputs."""
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).union(union_all(dfs[mid:])) if mid else dfs[0]
