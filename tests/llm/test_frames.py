"""Tests for the shared DataFrame utilities on skewed data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatkin.llm.frames import ScratchTables, skew_aware_join, with_exclusive_prefix_sum
from flatkin.llm.tasks import map_groups
from flatkin.workspace import stage
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    return stage(
        spark.range(6000).withColumn(
            "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
        )
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_plain_join_and_distributes_hot_key(
    skewed, without_broadcasts, how
):
    counts_df = stage(skewed.groupBy("key").count().where("key < 400"))
    joined_df = skew_aware_join(skewed, counts_df, "key", "count", ["id"], how)
    assert_same_rows(joined_df, collect_rows(skewed.join(counts_df, "key", how)))
    assert (
        len(
            {
                row.task
                for row in joined_df.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
                if row.key == 0
            }
        )
        >= 4
    )


def test_prefix_sum_carries_across_range_partitions(skewed, without_broadcasts):
    rows = (
        with_exclusive_prefix_sum(skewed, "before", F.col("id"), ["key", "id"])
        .orderBy("key", "id")
        .collect()
    )
    assert [row.before for row in rows] == [
        0,
        *np.cumsum([row.id for row in rows])[:-1],
    ]


def test_groups_are_not_split_at_arrow_batch_boundaries(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    sizes_df = map_groups(
        df, "key", lambda group: (group["key"][:1], [len(group)]), "key long, n long"
    )
    assert_same_rows(sizes_df, [(key, 2 * key + 1) for key in range(20)])


def test_scratch_tables_are_deleted_and_session_config_is_unchanged(spark):
    original_conf = spark.conf.getAll
    with ScratchTables() as scratch:
        staged_df = scratch.stage(spark.range(3))
        assert staged_df.count() == 3
    assert spark.conf.getAll == original_conf
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        staged_df.collect()
