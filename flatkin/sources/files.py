"""Read text exports and Parquet tables from any file system that Spark supports."""

from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.operators.skew import join_lookup
from flatkin.workspace import stage

INPUT_FORMATS = ["text", "parquet"]

_SMALL_BYTES_PER_CORE = 32 << 20


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, repartitioning it across all cores by its first column if it is small."""
    df = spark.read.parquet(path)
    return repartition_if_small(df, df.columns[0])


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition an input with too few splits to parse on all cores. Larger inputs are returned unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = len(df.inputFiles()) < n_cores and storage.input_size_within(
        df, n_cores * _SMALL_BYTES_PER_CORE
    )
    return df.repartition(n_cores, partition_key) if is_small else df


def read_lines(
    spark: SparkSession,
    path: str | Sequence[str],
    input_format: str = "text",
    exported_at: datetime | None = None,
) -> DataFrame:
    """Read a file, directory or glob as ``line_id``, ``file_name``, ``exported_at`` and ``raw_line``.

    For text input, ``line_id`` is a hash of the :func:`scan_text` file name plus the line number in that file,
    so it is independent of other files and of how the input is split. Numbering requires one quick extra pass
    to count the lines in each split. Parquet input is returned with its existing columns.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"the input format must be one of {INPUT_FORMATS}, not {input_format!r}"
        )
    if input_format == "parquet":
        return repartition_if_small(
            spark.read.parquet(*([path] if isinstance(path, str) else path)), "line_id"
        )

    split_id = F.xxhash64(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_block_length",
    )
    lines = _scan(
        spark,
        path,
        exported_at,
        split_id.alias("split"),
        F.monotonically_increasing_id().alias("serial"),
    )
    by_split = lines.groupBy("split", "file_name", "offset")
    split_stats_df = by_split.agg(
        F.min("serial").alias("first"), F.count("*").alias("n_lines")
    )
    n_preceding_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("offset")
    ) - F.col("n_lines")
    first_id = (
        F.shiftrightunsigned(F.xxhash64("file_name"), 2) + n_preceding_lines
    ).alias("first_id")
    joined_df = join_lookup(
        lines,
        stage(split_stats_df.select("split", "first", "n_lines", first_id)),
        "split",
        ["serial"],
    )

    index_in_split = F.col("serial") - F.col("first")
    input_changed_error = F.raise_error(
        F.lit(
            "the input or its splits changed after its lines were numbered; read it again"
        )
    )
    line_id = F.when(
        index_in_split.between(0, F.col("n_lines") - 1),
        F.col("first_id") + index_in_split,
    ).otherwise(input_changed_error)
    return joined_df.select(
        line_id.alias("line_id"), "file_name", "exported_at", "raw_line"
    )


def scan_text(
    spark: SparkSession,
    path: str | Sequence[str],
    exported_at: datetime | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Read text as ``file_name``, ``exported_at`` and ``raw_line``, for jobs that do not need ``line_id``.

    If ``path`` is a single directory, file names are relative to it. ``exported_at`` defaults to the file's
    modification time. With ``in_parts``, each directory of part files from a distributed writer counts as one file.
    """
    lines = _scan(spark, path, exported_at).drop("offset")
    return (
        lines.withColumn("file_name", _strip_part_file(F.col("file_name")))
        if in_parts
        else lines
    )


def list_files(spark: SparkSession, folder: str, in_parts: bool = False) -> list[str]:
    """Return the sorted relative paths of all data files under ``folder``, or their directories with ``in_parts``."""
    prefix = _folder_prefix(spark, folder)
    file_uris = spark.read.text(
        storage.literal(folder), recursiveFileLookup=True
    ).inputFiles()
    names = [unquote(urlsplit(uri).path).removeprefix(prefix) for uri in file_uris]
    return sorted({name.rsplit("/", 1)[0] for name in names} if in_parts else names)


def read_listed_files(
    spark: SparkSession, folder: str, names: Sequence[str], in_parts: bool = False
) -> DataFrame:
    """Read lines from paths returned by :func:`list_files`, using those paths as ``file_name``."""
    lines = scan_text(
        spark, [storage.literal(storage.join(folder, name)) for name in names]
    )
    name = _relative_path(F.col("file_name"), _folder_prefix(spark, folder))
    return lines.withColumn("file_name", _strip_part_file(name) if in_parts else name)


def _scan(
    spark: SparkSession,
    path: str | Sequence[str],
    exported_at: datetime | None,
    *extra_columns: Column,
) -> DataFrame:
    file_name = (
        _relative_path(_file_path(), _folder_prefix(spark, path))
        if isinstance(path, str)
        else _file_path()
    )
    export_time = (
        F.lit(exported_at.isoformat())
        if exported_at
        else F.col("_metadata.file_modification_time")
    )
    return spark.read.text(
        path if isinstance(path, str) else list(path), recursiveFileLookup=True
    ).select(
        file_name.alias("file_name"),
        export_time.cast("timestamp_ntz").alias("exported_at"),
        F.col("value").alias("raw_line"),
        F.col("_metadata.file_block_start").alias("offset"),
        *extra_columns,
    )


def _relative_path(file_path: Column, prefix: str) -> Column:
    return F.when(
        file_path.startswith(prefix), F.substr(file_path, F.lit(len(prefix) + 1))
    ).otherwise(file_path)


def _strip_part_file(file_name: Column) -> Column:
    return F.regexp_replace(file_name, r"/[^/]*\z", "")


def _folder_prefix(spark: SparkSession, folder: str) -> str:
    return storage.join(storage.to_absolute_path(spark, folder), "")


def _file_path() -> Column:
    """Extract the decoded path from the file URI that Spark reports."""
    path = F.regexp_replace("_metadata.file_path", r"^[^:/]+:(//[^/]*)?", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
