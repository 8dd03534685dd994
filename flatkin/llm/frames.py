"""DataFrame helpers shared by the operators: row keys, intermediate tables, skew-aware joins and prefix sums."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatkin.functions.control import nested_literal
from flatkin.operators.skew import fits_broadcast
from flatkin.workspace import stage, staged

ROW_KEY = ["row_id", "row_tag"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_ROWS_PER_SALT = 64


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> list[Column]:
    """Return two compact, non-null key columns that distinguish documents unless both id and text are equal."""
    row_id = F.coalesce(doc_id(), F.xxhash64("text"))
    row_tag = F.hash("text", doc_id().isNull())
    return [row_id.alias("row_id"), row_tag.alias("row_tag")]


def passthrough_columns(docs: DataFrame) -> list[Column]:
    """Alias all columns of ``docs`` by position to avoid name collisions with columns that an operator adds."""
    quoted = ("`" + name.replace("`", "``") + "`" for name in docs.columns)
    return [F.col(name).alias(f"column_{index}") for index, name in enumerate(quoted)]


def passthrough_column(docs: DataFrame, name: str) -> Column:
    """Look up one of the :func:`passthrough_columns` by its original name."""
    return F.col(f"column_{docs.columns.index(name)}")


def restore_columns(df: DataFrame, docs: DataFrame, **results: Column) -> DataFrame:
    """Restore the names of the :func:`passthrough_columns` and add ``results``, replacing columns of the same name."""
    restored = [
        results.pop(name.lower(), F.col(f"column_{index}")).alias(name)
        for index, name in enumerate(docs.columns)
    ]
    return df.select(
        *restored, *[column.alias(name) for name, column in results.items()]
    )


class ScratchTables(ExitStack):
    """Context manager that holds an operator's intermediate tables and deletes them on exit."""

    def stage(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize ``df`` as a table in the shared directory and read it back."""
        with _shuffle_cleanup_enabled(df.sparkSession):
            return self.enter_context(staged(df))


def keep(df: DataFrame) -> DataFrame:
    """Like :meth:`ScratchTables.stage`, but retain the table until the application ends so returned DataFrames can read it."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return stage(df)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with a materialized ``lookup_df`` that has one row per ``key`` and its row count in ``count_col``.

    The lookup table is broadcast if its files are small. Otherwise, any key with more than a quarter of an average
    partition's rows is salted by ``spread_by``. Only the list of these hot keys is broadcast, and it has at most
    four entries per shuffle partition.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = lookup_df.agg(F.sum(count_col)).first()[0] or 0
    n_salts = F.ceil(
        F.col(count_col) / max(n_rows / (4 * n_partitions), _MIN_ROWS_PER_SALT)
    )
    hot_keys = lookup_df.where(n_salts > 1).select(key, n_salts.alias("_n_salts"))
    salt = F.coalesce(F.pmod(F.xxhash64(*spread_by), "_n_salts"), F.lit(0))
    salted = (
        df.join(F.broadcast(hot_keys), key, "left")
        .withColumn("_salt", salt)
        .drop("_n_salts")
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_without_broadcast(
    df: DataFrame, results_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join documents with their per-document results using a sort-merge join.

    The results table grows with the corpus and is much larger in memory than on disk, so it is never broadcast.
    """
    return df.join(results_df.hint("merge"), list(keys), how)


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, value: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add the sum of the integer ``value`` over all preceding rows, ordered by ``order_by``.

    Rows are range-partitioned, and each partition computes its own sums. Only one total per partition is collected.
    """
    partitioned = keep(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
            initial=0,
        )
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
    return partitioned.withColumn(
        output_col, nested_literal(offsets, "array<long>")[F.col("_range")] + local_sum
    ).drop("_range")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files, which are not read again once a query's table is written."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)
