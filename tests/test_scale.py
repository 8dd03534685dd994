"""Tests for data skew, long graph chains, and physical query plans."""

import os
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flatkin import parse_documents, split_records, typed_table, unwrap
from flatkin.operators.graphs import connected_components, find_roots
from flatkin.operators.schema import get_first_records
from flatkin.operators.skew import (
    join_lookup,
    prefilter_by_batch_keys,
    split_by_key_membership,
    with_group_bounds,
    with_group_total,
    with_previous_value,
)
from flatkin.queries.register import TRADEMARKS
from flatkin.sinks.parquet import write_by_table
from flatkin.workspace import shared_folder, stage
from tests.expected.hierarchies import get_ancestor_chain, find_connected_components
from tests.support import assert_same_rows, collect_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 99 != 0, F.col("id") % 301)
    value = F.when(F.col("id") % 7 > 0, -F.col("id"))
    return stage(spark.range(6000).select("id", key.alias("key"), value.alias("value")))


@pytest.fixture
def exported(spark, built_register):
    return parse_documents(
        spark.read.parquet(f"{built_register.folder}/trademark_lines.parquet"),
        TRADEMARKS,
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda documents: split_records(documents, TRADEMARKS).select(
            "table_name", "record"
        ),
        lambda documents: unwrap(documents, TRADEMARKS).select("document"),
        lambda documents: typed_table(
            documents, TRADEMARKS, "/assignee/*/address", {"city": "string"}
        ),
    ],
    ids=["records", "unwrap", "typed"],
)
def test_core_operators_parse_once_and_read_one_column_in_single_jvm_stage(
    exported, operator
):
    plan = get_executed_plan(operator(exported))
    assert plan.count("parseJson") == 1
    assert "ReadSchema: struct<raw_line:string>" in plan
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))


def test_preview_limit_is_applied_before_shuffle(exported):
    pre_shuffle_plan = get_executed_plan(
        get_first_records(split_records(exported, TRADEMARKS), 2)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_lookup_join_broadcasts_only_tables_of_verified_size(spark, skewed):
    unstaged_df = spark.range(200).withColumnRenamed("id", "key")
    assert "_salt" in get_executed_plan(join_lookup(skewed, unstaged_df, "key", ["id"]))
    assert "_salt" not in get_executed_plan(
        join_lookup(skewed, stage(unstaged_df), "key", ["id"])
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, without_broadcasts, how):
    lookup_df = stage(
        spark.range(200).select(
            F.col("id").alias("key"), (F.col("id") * 2).alias("found")
        )
    )
    assert_same_rows(
        join_lookup(skewed, lookup_df, "key", ["id"], how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_prefilter_by_small_batch_avoids_shuffle(spark, skewed, request):
    batch_df = stage(spark.range(1, 3).withColumnRenamed("id", "key"))
    assert "hashpartitioning" not in get_executed_plan(
        prefilter_by_batch_keys(skewed, batch_df, "key")
    )
    assert {
        row.key for row in prefilter_by_batch_keys(skewed, batch_df, "key").collect()
    } == {1, 2}
    request.getfixturevalue("without_broadcasts")
    assert prefilter_by_batch_keys(skewed, batch_df, "key") is skewed


def test_key_membership_split_preserves_rows_with_no_false_negatives_and_few_false_positives(
    spark,
):
    df = spark.range(20_000).selectExpr("id", "nullif(id, 1) AS key")
    keys_df = spark.range(0, 20_000, 10).withColumnRenamed("id", "key")
    candidates_df, unmatched_df = split_by_key_membership(df, keys_df, "key", 2000)
    assert_same_rows(candidates_df.union(unmatched_df), collect_rows(df))
    assert (
        unmatched_df.where("key % 10 = 0").count() == 0 and candidates_df.count() < 3000
    )
    assert [
        split_df.count()
        for split_df in split_by_key_membership(df, keys_df, "key", 10**9)
    ] == [20_000, 0]


def test_connected_components_keeps_only_last_iteration_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flatkin.workspace.shared_folder", lambda _: str(tmp_path))
    connected_components(spark.range(3).selectExpr("id AS a", "id + 1 AS b"))
    assert len(os.listdir(tmp_path)) == 1


def test_group_totals_match_window_and_distribute_hot_key(skewed, without_broadcasts):
    totals_df = with_group_total(skewed, "key", "total", F.sum, F.col("value"), ["id"])
    expected_total = F.when(
        F.col("key").isNotNull(), F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        totals_df.select("id", "total"),
        collect_rows(skewed.select("id", expected_total)),
    )
    hot_key_partitions = {
        row.task
        for row in totals_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 0
    }
    assert len(hot_key_partitions) >= 4


def test_group_bounds_match_window_and_distribute_hot_key(skewed, without_broadcasts):
    keyed_df = skewed.dropna(subset="key")
    window = Window.partitionBy("key")
    bounds_df = with_group_bounds(keyed_df, "key", "value", ["id"])
    assert_same_rows(
        bounds_df,
        collect_rows(
            keyed_df.select(
                "*", F.min("value").over(window), F.max("value").over(window)
            )
        ),
    )
    assert (
        len(
            {
                row.task
                for row in bounds_df.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
                if row.key == 0
            }
        )
        >= 4
    )


def test_previous_values_match_window_lag_and_distribute_hot_key(
    skewed, without_broadcasts
):
    lagged_df = with_previous_value(skewed, ["key"], ["id"], "value")
    expected_df = skewed.withColumn(
        "previous", F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(lagged_df, collect_rows(expected_df))
    assert (
        len(
            {
                row.task
                for row in lagged_df.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
                if row.key == 0
            }
        )
        >= 2
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_large_table_is_written_by_multiple_tasks(spark, tmp_path, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    df = session.range(200_000, numPartitions=8).selectExpr(
        "'t' AS table_name", "md5(string(id)) AS record"
    )
    assert write_by_table(df, str(tmp_path / "out")) == 200_000
    assert len(list((tmp_path / "out" / "table=t").glob("part-*"))) >= 4


def test_find_roots_handles_long_chain_star_and_cycles(spark):
    parents = {node_id: node_id - 1 for node_id in range(1, 300)} | dict.fromkeys(
        range(300, 600), 150
    )
    parents |= {600: None, 601: 600, 602: 602, 603: 604, 604: 605, 605: 603, 606: 605}
    expected = []
    for node in parents:
        chain = get_ancestor_chain(node, parents)
        expected.append(
            (node, chain[-1], parents[chain[-1]], len(chain) - 1)
            if chain
            else (node, None, None, None)
        )
    assert_same_rows(
        find_roots(
            spark.createDataFrame(list(parents.items()), "node int, parent int")
        ),
        expected,
    )


def test_connected_components_handles_long_path_star_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *[(599, leaf) for leaf in range(300, 599)], (5, 5)]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(170)]
    expected = [
        (node, min(component))
        for node, component in find_connected_components(range(900), edges).items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(conf, master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(
            make_stub_session({"spark.checkpoint.dir": "hdfs:///shared"}, "yarn")
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session({}, "yarn"))
