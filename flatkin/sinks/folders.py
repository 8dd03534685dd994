"""Text output partitioned by table, in folders named ``table=<table name>``.

Table names come from the data, so they may contain unsafe characters or be too long for a file system. Unsafe
characters are reversibly escaped as ``~`` plus hex for each byte. Escaped names that are too long are truncated and
suffixed with a hash; the Parquet lookup table ``_long_names`` next to the folders maps them back to the full names.
"""

import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.functions.control import create_literal_df
from flatkin.operators.skew import join_lookup

FOLDER_COLUMN = "table"

_LONG_NAMES_PATH = "_long_names/rows"
_MAX_FOLDER_LENGTH = 200
_PORTABLE_NAME_PATTERN = f"[A-Za-z0-9_.-]{{1,{_MAX_FOLDER_LENGTH}}}"
# Cannot occur in an escaped name, because tildes are themselves escaped.
_HASH_MARKER = "~~"


def table_folder(table_name: Column) -> Column:
    """Encode a table name as a portable folder name."""
    escaped = F.url_encode(table_name)
    for character, escape in {"%": "~", "+": "~20", "*": "~2A"}.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    hashed = F.concat(
        F.substring(escaped, 1, _MAX_FOLDER_LENGTH // 2),
        F.lit(_HASH_MARKER),
        F.md5(table_name),
    )
    encoded = F.when(F.length(escaped) <= _MAX_FOLDER_LENGTH, escaped).otherwise(hashed)
    return F.when(
        table_name.rlike(rf"^{_PORTABLE_NAME_PATTERN}\z"), table_name
    ).otherwise(encoded)


def literal_table_folder(table_name: str) -> Column:
    """Like :func:`table_folder` for a constant name; return a plain literal if it needs no encoding."""
    return (
        F.lit(table_name)
        if re.fullmatch(_PORTABLE_NAME_PATTERN, table_name)
        else table_folder(F.lit(table_name))
    )


def write_table_lines(
    df: DataFrame, line: Column, path: str, partition_column: str = FOLDER_COLUMN
) -> int:
    """Write ``line`` for each row, partitioned by ``table_name``, and return the line count.

    There is no shuffle: each task writes its own file per table, so a large table gets one file per input
    partition. The input is scanned again only if a name was truncated, to build the lookup table of long names.
    """
    metrics = Observation()
    is_truncated = F.col(partition_column).contains(_HASH_MARKER)
    lines_df = df.select(
        "table_name",
        table_folder(F.col("table_name")).alias(partition_column),
        line.alias("value"),
    )
    observed_df = lines_df.observe(
        metrics,
        F.count("*").alias("n_lines"),
        F.count(F.when(is_truncated, 1)).alias("n_cut"),
    )
    observed_df.drop("table_name").write.partitionBy(partition_column).text(path)
    if metrics.get["n_cut"]:
        lines_df.where(is_truncated).drop("value").distinct().write.parquet(
            storage.join(path, _LONG_NAMES_PATH)
        )
    return metrics.get["n_lines"]


def read_table_lines(
    spark: SparkSession,
    path: str,
    table_name: str | None = None,
    partition_column: str = FOLDER_COLUMN,
) -> DataFrame:
    """Read :func:`write_table_lines` output as ``table_name``, ``line`` and ``file``, optionally for a single table."""
    raw_df = spark.read.schema(f"value string, `{partition_column}` string").text(
        storage.literal(path), lineSep="\n"
    )
    if not raw_df.inputFiles():
        # With no partition folders, Spark would treat the partition column as a second text column and fail.
        return create_literal_df(
            spark, [], "table_name string, line string, file string"
        )
    lines_df = raw_df.select(
        partition_column,
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
    )
    return with_table_name(lines_df, path, table_name, partition_column)


def with_table_name(
    df: DataFrame,
    path: str,
    table_name: str | None = None,
    partition_column: str = FOLDER_COLUMN,
) -> DataFrame:
    """Decode the partition column of rows read from ``path`` into a leading ``table_name`` column.

    If ``table_name`` is given, all other partitions are pruned.
    """
    folder = F.col(partition_column)
    data_columns = [name for name in df.columns if name != partition_column]
    if table_name is not None:
        return df.where(folder == literal_table_folder(table_name)).select(
            F.lit(table_name).alias("table_name"), *data_columns
        )
    name, lookup_path = F.url_decode(
        F.replace(folder, F.lit("~"), F.lit("%"))
    ), storage.join(path, _LONG_NAMES_PATH)
    if storage.exists(df.sparkSession, lookup_path):
        df = join_lookup(
            df,
            df.sparkSession.read.parquet(storage.literal(lookup_path)),
            partition_column,
            data_columns,
        )
        name = F.coalesce("table_name", name)
    return df.select(name.alias("table_name"), *data_columns)
