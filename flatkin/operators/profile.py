"""Exact and approximate statistics for the flat tables, each computed in one pass with map-side aggregation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.operators.nodes import explode_containers
from flatkin.operators.records import ID_KEY, POSITION_KEY, explode_fields

_COLUMN_KEY = ["table_name", "column_name"]
# 2^14 HyperLogLog registers give a relative standard error of 0.8 percent.
_HLL_PRECISION = 14
# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each non-key column: completeness, distinct count, min and max length, and most frequent value."""
    # Each record has exactly one id, so nulling its name and text yields one group with the table's record count.
    is_data = F.col("kind") != ID_KEY
    cells = explode_fields(records).where(F.col("kind") != POSITION_KEY)
    cells = cells.withColumns(
        {name: F.when(is_data, F.col(name)) for name in ("column_name", "text")}
    )
    value_counts = cells.groupBy(*_COLUMN_KEY, "text").count()
    stats = value_counts.groupBy(_COLUMN_KEY).agg(
        F.sum("count").alias("n_values"),
        F.count("*").alias("n_distinct"),
        F.min(F.length("text")).alias("min_length"),
        F.max(F.length("text")).alias("max_length"),
        F.min(F.struct(-F.col("count"), "text"))["text"].alias("top_text"),
        F.max("count").alias("top_count"),
    )
    n_records = F.max("n_values").over(Window.partitionBy("table_name"))
    profile = stats.select(
        *_COLUMN_KEY, n_records.alias("n_records"), *stats.columns[2:]
    )
    return profile.where(F.col("column_name").isNotNull())


def profile_list_lengths(documents: DataFrame, feed: Feed) -> DataFrame:
    """Profile the lists at each path: list count, exact length quantiles, and the line with the longest list.

    Quantiles are computed from a histogram of lengths, which stays small regardless of the number of lists.
    """
    lists = explode_containers(documents, feed).select(
        "path", "line_id", F.array_size("list_elements").alias("length")
    )
    histogram = lists.groupBy("path", "length").agg(
        F.count("length").alias("n"), F.min("line_id").alias("line_id")
    )
    path_window = Window.partitionBy("path")
    frequency = F.col("n")
    length = F.col("length")
    cumulative_counts = histogram.where(frequency > 0).withColumns(
        {
            "n_up_to": F.sum(frequency).over(path_window.orderBy(length)),
            "n_all": F.sum(frequency).over(path_window),
        }
    )

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("n_up_to") * 100 >= F.col("n_all") * percent, length))

    return cumulative_counts.groupBy("path").agg(
        F.sum(frequency).alias("n_lists"),
        F.sum(F.when(length == 0, frequency).otherwise(0)).alias("n_empty"),
        F.sum(frequency * length).alias("n_elements"),
        quantile(50).alias("median_length"),
        quantile(99).alias("p99_length"),
        F.max(length).alias("max_length"),
        F.max_by("line_id", length).alias("longest_line_id"),
    )


def estimate_cardinalities(records: DataFrame) -> DataFrame:
    """Return the exact ``n_values`` and a HyperLogLog distinct count estimate for each column, including keys."""
    # Hash the values first: the sketch ignores empty strings, which count as values here.
    sketch = F.hll_sketch_agg(F.xxhash64("text"), _HLL_PRECISION)
    by_column = explode_fields(records).groupBy(_COLUMN_KEY)
    return by_column.agg(
        F.count("*").alias("n_values"),
        F.hll_sketch_estimate(sketch).alias("approx_distinct"),
    )


def estimate_record_sizes(records: DataFrame) -> DataFrame:
    """Return each table's record count and record sizes in bytes: exact total and max, approximate p50, p90 and p99."""
    percents = [50, 90, 99]
    sizes = records.select(
        "table_name", F.octet_length("record").cast("bigint").alias("size")
    )
    quantiles = F.percentile_approx(
        "size", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return sizes.groupBy("table_name").agg(
        F.count("*").alias("n_records"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        *[
            quantiles[index].alias(f"p{percent}_bytes")
            for index, percent in enumerate(percents)
        ],
    )


def estimate_frequent_values(
    records: DataFrame, min_share: float = 0.05, tolerance: float = 0.01
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of a non-key column, using a frequent-items sketch.

    There are no false negatives, and any false positive is at most ``tolerance`` below ``min_share``.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError(
            "the tolerance must lie between 0 and the share, which is at most 1"
        )
    # The sketch's error is under 3.5 / n_tracked of the value count, and must stay below half the tolerance.
    n_reported = int(1 / (min_share - tolerance)) + 1
    n_tracked = int(8 / tolerance)
    top_k = F.call_function(
        "approx_top_k",
        F.col("text"),
        F.lit(n_reported),
        F.lit(max(n_tracked, n_reported)),
    )
    cells = explode_fields(records).where(~F.col("is_key"))
    stats = cells.groupBy(_COLUMN_KEY).agg(
        F.count("*").alias("n_values"), top_k.alias("top")
    )
    candidates = stats.select(
        *_COLUMN_KEY, "n_values", F.inline("top").alias("value_text", "approx_count")
    )
    frequent_values = candidates.where(
        F.col("approx_count") >= (min_share - tolerance / 2) * F.col("n_values")
    )
    return frequent_values.select(
        *_COLUMN_KEY, "value_text", "n_values", "approx_count"
    )
