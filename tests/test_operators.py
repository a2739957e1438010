"""Tests that compare ordering, graph and spatial operators with brute-force results on skewed and edge-case input."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from airledger.operators.graph import connected_components
from airledger.operators.joins import join_lookup
from airledger.operators.ordering import (
    add_global_row_number,
    add_running_totals,
    add_lag_column,
)
from tests.building import HOUR, T0, create_dataset, session, stored
from tests.comparing import (
    PLANS,
    SQL_STATEMENTS,
    assert_matches_sql,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def many_partitions(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_running_totals_and_lag_carry_across_buckets(spark):
    times = sorted(Random(1).sample(range(2000), 300))
    df = spark.createDataFrame(
        [(key, time) for key in "ab" for time in times], "key string, time long"
    )
    bucket = F.floor(F.col("time") / 20)
    totals_df = add_running_totals(
        df, ["key"], "time", bucket, {"total": F.col("time")}
    )
    lagged_df = add_lag_column(totals_df, ["key"], "time", bucket, "previous")
    expected = [
        (key, *row)
        for key in "ab"
        for row in zip(times, accumulate(times), [None, *times])
    ]
    assert (
        collect_sorted_tuples(lagged_df, "key", "time", "total", "previous") == expected
    )


def test_global_row_numbers_are_consecutive(spark):
    numbered_df = add_global_row_number(spark.range(1000), [F.desc("id")], "place")
    assert collect_sorted_tuples(numbered_df) == [(n, 1000 - n) for n in range(1000)]


@pytest.mark.parametrize(
    "serial", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_hot_key_is_spread_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark, set_conf, serial
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1")
    fact_df = spark.range(9000, numPartitions=50).selectExpr(
        f"{serial} AS serial", "if(id < 8990, 0, id) AS key"
    )
    joined_df = join_lookup(
        fact_df,
        spark.range(3).selectExpr("id AS key", "'known' AS label"),
        "key",
        "serial",
        how="left",
    )
    assert collect_sorted_tuples(joined_df.groupBy("label").count()) == [
        ("known", 8990),
        (None, 10),
    ]
    assert max(
        collect_sorted_tuples(
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count(),
            "count",
        )
    ) < (3000,)


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(2001, 2000), (7777, 7777)]
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_tuples(summary_df) == [
        (0, 400, 401),
        (1000, 1199, 200),
        (2000, 2001, 2),
    ]


@pytest.mark.parametrize("name", ["site_clusters", "neighbour_agreement"])
def test_spatial_plans_handle_dense_clusters_chains_antimeridian_and_pole(
    spark, tmp_path, name
):
    rng = Random(3)
    positions = [(4.6, -74.1)] * 40
    positions += [(rng.gauss(4.6, 0.005), rng.gauss(-74.1, 0.005)) for _ in range(330)]
    positions += [(50 + 0.0089 * n, 8) for n in range(40)]
    positions += [
        (-17 + n / 1000, rng.choice([1, -1]) * rng.uniform(179.99, 180))
        for n in range(20)
    ]
    positions += [(rng.uniform(89.99, 90), rng.uniform(-180, 180)) for _ in range(20)]
    positions += [(0, 5), (91, 5), (None, 5), (30, 30)]
    readings = [
        stored(
            hour,
            T0 + 9 * hour * HOUR,
            f"s{n}",
            latitude=lat and round(lat, 8),
            longitude=round(lon, 8),
            pm25=value,
        )
        for n, (lat, lon) in enumerate(positions)
        for hour, value in enumerate(rng.choices(range(12), k=27))
    ]
    folder = create_dataset(spark, tmp_path, station_readings=readings).folder
    assert_matches_sql(PLANS[name](spark, folder), SQL_STATEMENTS[name], folder)
