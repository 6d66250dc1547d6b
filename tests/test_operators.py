import random
from datetime import datetime

import pytest

from tests.helpers import get_final_plan, collect_tuples
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import literal_frame, project
from tillhouse.operators.keys import with_dense_keys, with_unique_keys
from tillhouse.operators.latest import get_earliest_rows, get_latest_rows
from tillhouse.operators.lookup import find_hot_keys, lookup_join
from tillhouse.session import configured

# Simulate large inputs: disable broadcast joins and partition coalescing, and lower the thresholds for skew splitting.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def max_partition_share(df):
    sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_deduplication_keeps_entire_row_including_nulls(spark):
    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 1, 2)
    schema = {
        "id": "string",
        "value": "string",
        "loaded_at": "string",
        "file_id": "bigint",
        "unnamed_0": "bigint",
    }
    rows = [
        ("a", "old", earlier, None, 9),
        ("a", None, later, None, 0),
        ("b", "staged", later, None, 9),
        ("b", "landed", later, 1, 0),
    ]
    df = literal_frame(spark, rows * 2, schema)
    assert dict(collect_tuples(get_latest_rows(df, ["id"], ["value"]))) == {
        "a": None,
        "b": "landed",
    }
    assert dict(collect_tuples(get_earliest_rows(df, ["id"], ["value"]))) == {
        "a": "old",
        "b": "staged",
    }


def test_lookup_join_splits_skewed_partition_against_aggregated_table(spark):
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "md5(string(id)) AS tag", "if(id % 3 = 0, 7, id) AS key"
    )
    lookup_df = (
        spark.range(60_000).selectExpr("id % 50000 AS key").groupBy("key").count()
    )
    with configured(spark, LARGE_DATA_CONF):
        assert "skew=true" not in get_final_plan(df.join(lookup_df, "key", "left"))
        joined_df = lookup_join(df, lookup_df, ["key"])
        assert "skew=true" in get_final_plan(joined_df)
        assert sorted(collect_tuples(joined_df)) == sorted(
            collect_tuples(df.join(lookup_df, "key", "left"))
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salting_distributes_duplicate_rows_without_aqe(spark, how):
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )
    lookup_df = spark.range(50_000).selectExpr("id AS key", "-id AS value")
    (hot_keys,) = find_hot_keys(df, ["key"])
    with configured(spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}):
        salted_df = lookup_join(df, lookup_df, ["key"], how, hot=hot_keys)
        assert max_partition_share(salted_df) < 0.1
        assert sorted(collect_tuples(salted_df)) == sorted(
            collect_tuples(df.join(lookup_df, "key", how))
        )


def test_lookup_join_distributes_null_keys_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, id, NULL) AS key")
    with configured(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        assert (
            max_partition_share(
                lookup_join(df, spark.range(100).toDF("key"), ["key"], spread_by="id")
            )
            < 0.05
        )


def test_dense_keys_follow_sort_order_across_partitions(spark, scratch):
    with configured(spark, LARGE_DATA_CONF):
        rows = sorted(
            collect_tuples(
                with_dense_keys(
                    project(spark.range(5000), id="xxhash64(id)"),
                    "key",
                    "id",
                    10,
                    scratch,
                )
            )
        )
    assert [key for _, key in rows] == list(range(11, 5011))


def test_unique_keys_start_above_max_existing_key(spark):
    keys = [
        key
        for (key,) in collect_tuples(
            with_unique_keys(spark.range(100, numPartitions=7), "key", 41), "key"
        )
    ]
    assert min(keys) == 42 and len(set(keys)) == 100


@pytest.mark.parametrize(
    "layout", [{}, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "6"}]
)
def test_connected_components_of_long_chains_stars_and_cycles(spark, scratch, layout):
    nodes = random.Random(5).sample(range(2**63 - 1), 700)
    chain = nodes[:300]
    star = nodes[300:690]
    cycle = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges_df = literal_frame(
        spark,
        [(max(edge), min(edge)) for edge in edges * 2],
        {"high": "bigint", "low": "bigint"},
    )
    with configured(spark, layout):
        roots = collect_tuples(connected_components(edges_df, scratch))
    assert sorted(roots) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )
