"""Skew-resistant joins and per-key operations that stay parallel in the presence of hot keys."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.workspace import stage

_BYTES_PER_BROADCAST_ROW = 16
# The Bloom filter is a table of 64-bit masks. These settings give a false positive rate of about 3%.
_KEYS_PER_MASK, _BITS_PER_KEY = 8, 4
_MAX_MASKS = 1 << 20
# The minimum support that Spark's freqItems accepts.
_MIN_FREQUENT_SHARE = 1e-4


def get_latest_by_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row per ``key`` in ``order_by`` order. Each task shuffles only one row per key."""
    return _select_row_per_key(df, key, order_by, F.max_by)


def get_earliest_by_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per ``key`` in ``order_by`` order. Each task shuffles only one row per key."""
    return _select_row_per_key(df, key, order_by, F.min_by)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a stored table's files are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return storage.input_size_within(
        table, table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def prefilter_by_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is not in a cached or materialized ``batch``, ahead of a shuffle join with it.

    Runs an action to measure the batch's keys, and returns ``df`` unchanged if they exceed the broadcast threshold.
    """
    n_bytes = (
        batch.agg(
            F.sum(F.octet_length(F.col(key).cast("string")) + _BYTES_PER_BROADCAST_ROW)
        ).first()[0]
        or 0
    )
    can_broadcast = n_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        df.join(F.broadcast(batch.select(key)), key, "left_semi")
        if can_broadcast
        else df
    )


def split_by_key_membership(
    df: DataFrame, table: DataFrame, key: str, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized ``df`` into rows whose ``key`` may be among the ``n_keys`` in ``table``, and the rest.

    Only the possible matches need a shuffle to join a table that is too large to broadcast. The split broadcasts
    a blocked Bloom filter of at most ``2 ** 20`` rows. If the keys need a larger one, every row is a possible match.
    """
    n_masks = n_keys // _KEYS_PER_MASK + 1
    if n_masks > _MAX_MASKS:
        return df, df.limit(0)
    slot = F.pmod(F.xxhash64(key), F.lit(n_masks)).alias("_slot")
    bit_offsets = [
        F.shiftright(F.hash(key), 6 * index).bitwiseAND(63)
        for index in range(_BITS_PER_KEY)
    ]
    key_mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in bit_offsets
        ],
    )
    bloom_filter = table.groupBy(slot).agg(F.bit_or(key_mask).alias("_mask"))
    with_masks = df.select("*", slot).join(F.broadcast(bloom_filter), "_slot", "left")
    might_match = F.coalesce("_mask", F.lit(0)).bitwiseAND(key_mask) == key_mask
    return with_masks.where(might_match).drop("_slot", "_mask"), with_masks.where(
        ~might_match
    ).drop("_slot", "_mask")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join ``df`` with a materialized ``lookup`` table that has one row per ``key``.

    Uses a broadcast join if :func:`fits_broadcast` allows it. Otherwise the join key is salted by the
    ``spread_by`` columns and each lookup row is replicated for the salts its key uses. The salted join
    reads ``df`` twice, so set ``costly`` to stage it first if it is expensive to recompute.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    salted = _with_salt(stage(df) if costly else df, spread_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def with_group_total(
    df: DataFrame,
    key: str,
    output_column: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``agg_func(value)`` over all rows with the same ``key``; null where the key is null.

    Works like a window partitioned by the key, but salts each group to distribute it across tasks.
    ``agg_func`` must give the same result when reapplied to its partial aggregates, as sum, min and max do.
    """
    salted = _with_salt(df, spread_by)
    partial_totals = salted.groupBy(key, "_salt").agg(
        agg_func(value).alias(output_column)
    )
    totals = partial_totals.withColumn(
        output_column, agg_func(F.col(output_column)).over(Window.partitionBy(key))
    )
    return salted.join(totals, [key, "_salt"], "left").drop("_salt")


def with_group_bounds(
    df: DataFrame, key: str, column: str, spread_by: Sequence[str]
) -> DataFrame:
    """Add the min and max of ``column`` per ``key`` as ``least`` and ``greatest``. The key must not be null.

    When most keys are rare, salting them all would shuffle every key several times. Instead, a first pass finds
    up to 10,000 hot keys with enough rows to fill half a task, and the rows are then shuffled once. Only the
    hot keys are salted, and their bounds are broadcast.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot_key = F.col(key).isin(
        df.freqItems([key], max(0.5 / n_partitions, _MIN_FREQUENT_SHARE)).first()[0]
    )
    hot_key_rows = df.where(is_hot_key & F.col(column).isNotNull())
    hot_key_bounds = hot_key_rows.groupBy(key).agg(
        F.min(column).alias("_least"), F.max(column).alias("_greatest")
    )

    salt_window = Window.partitionBy(key, "_salt")
    salted = _with_salt(df, spread_by).withColumn(
        "_salt", F.when(is_hot_key, F.col("_salt"))
    )
    with_bounds = salted.withColumns(
        {
            "least": F.min(column).over(salt_window),
            "greatest": F.max(column).over(salt_window),
        }
    )
    final_bounds = {
        name: F.coalesce(f"_{name}", name) for name in ("least", "greatest")
    }
    return (
        with_bounds.join(F.broadcast(hot_key_bounds), key, "left")
        .withColumns(final_bounds)
        .select(*df.columns, *final_bounds)
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``previous``, the lag of ``column`` among rows with the same ``keys``; null for the first row.

    A window over the keys would sort a hot key's history in one task. Instead, rows are range-partitioned
    by keys and order, and each partition gets a copy of the preceding partition's last row. ``order_by``
    must be unique within a key.
    """
    partitioned = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    last_rows = get_latest_by_key(partitioned, "_range", [*keys, *order_by])
    first_rows = get_earliest_by_key(
        partitioned.select("_range", *keys, *order_by), "_range", [*keys, *order_by]
    )
    boundary_rows = last_rows.withColumn("_is_copy", F.lit(True)).unionByName(
        first_rows, allowMissingColumns=True
    )
    next_range = F.lead("_range").over(
        Window.partitionBy(*keys).orderBy("_range", "_is_copy")
    )
    overlap_rows = boundary_rows.withColumn("_range", next_range).where(
        F.col("_is_copy") & F.col("_range").isNotNull()
    )

    lag_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    with_overlap = partitioned.unionByName(overlap_rows, allowMissingColumns=True)
    lagged = with_overlap.withColumn("previous", F.lag(column).over(lag_window))
    return lagged.where(F.col("_is_copy").isNull()).drop("_range", "_is_copy")


def _select_row_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*[name for name in df.columns if name != key])
    return (
        df.groupBy(key)
        .agg(agg_func(payload, F.struct(*order_by)).alias("_row"))
        .select(key, "_row.*")
    )


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add ``_salt`` with as many values as shuffle partitions, so even a single hot key can spread across them."""
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(n_salts)))
