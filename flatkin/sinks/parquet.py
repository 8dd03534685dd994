"""Read and write the records of all tables as one Parquet dataset, partitioned by table."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatkin import storage
from flatkin.sinks.folders import FOLDER_COLUMN, literal_table_folder, table_folder

RECORD_SCHEMA = "table_name string, record string"
# Number of tables written concurrently when each needs its own job.
CONCURRENT_WRITES = 8

_SKEW_SPLIT_CONFIG_KEYS = [
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled",
]


def with_table_folder(df: DataFrame) -> DataFrame:
    """Add the partition column derived from ``table_name``."""
    return df.withColumn(FOLDER_COLUMN, table_folder(F.col("table_name")))


def write_by_table(df: DataFrame, path: str) -> int:
    """Write rows as Parquet, partitioned by ``table_name``, and return the row count.

    These tables are retained and queried, so they are rebalanced first: adaptive query execution (AQE) splits
    a large table into files of the advisory size and gives a small one a single file instead of one per task.
    Without AQE skew handling a large table would not be split, so the rebalance is skipped.
    """
    metrics = Observation()
    output_df = with_table_folder(df)
    if all(
        df.sparkSession.conf.get(key).lower() == "true"
        for key in _SKEW_SPLIT_CONFIG_KEYS
    ):
        output_df = output_df.hint("rebalance", FOLDER_COLUMN)
    output_df.observe(metrics, F.count("*").alias("n_rows")).write.partitionBy(
        FOLDER_COLUMN
    ).parquet(path)
    return metrics.get["n_rows"]


def read_by_table(
    spark: SparkSession,
    path: str,
    table_name: str | None = None,
    schema: str = RECORD_SCHEMA,
) -> DataFrame:
    """Read :func:`write_by_table` output; if ``table_name`` is given, scan only that table's files."""
    return prune_to_table(open_by_table(spark, path, schema), table_name)


def open_by_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the dataset with its partition column, so :func:`prune_to_table` calls can share one file listing."""
    return spark.read.schema(
        StructType.fromDDL(schema).add(FOLDER_COLUMN, "string")
    ).parquet(storage.literal(path))


def prune_to_table(df: DataFrame, table_name: str | None) -> DataFrame:
    """Filter to the partition of ``table_name``, if given, and drop the partition column."""
    if table_name is not None:
        df = df.where(F.col(FOLDER_COLUMN) == literal_table_folder(table_name))
    return df.drop(FOLDER_COLUMN)
