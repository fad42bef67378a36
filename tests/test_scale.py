"""Scalability tests: force large-data and skew code paths on small inputs, and check physical plans."""

from __future__ import annotations

import random
import re
import statistics
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetwake.operators import joins, network
from fleetwake.operators.aggregate import filter_by_day
from fleetwake.operators.components import connected_components
from fleetwake.operators.median import exact_median
from fleetwake.plans.silver import store_pings
from fleetwake.queries import audits, fleet, gold, maps, silver
from fleetwake.queries.dataset import REPORTING_DAY, load
from fleetwake.sources.scratch import get_shared_folder
from fleetwake.sources.tables import read_table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    executed_plan,
)
from tests.made_up import Ping, utc_time, make_df, make_ping_df

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_zone_counts_match_reference_without_broadcast_join(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with configured(spark, NO_BROADCASTS):
        counts_df = maps.zone_observed_density(spark, awkward_data)
        assert_matches_sql(counts_df, awkward_data, maps.ZONE_OBSERVED_DENSITY_SQL)
    assert "Broadcast" not in executed_plan(counts_df)


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(40_000))
    )
    lookup_df = spark.range(50_000).groupBy(F.col("id").alias("key")).count()
    skew_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    with configured(spark, NO_BROADCASTS | skew_conf):
        joined_df = joins.join_lookup(
            skewed_df, lookup_df, ["key"], joins.BROADCAST_ROWS + 1
        )
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in executed_plan(joined_df)


@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        (network.corridor_overlap, maps.LINE_CORRIDOR_OVERLAP_SQL),
        (network.line_networks, maps.LINE_NETWORK_GROUPS_SQL),
    ],
    ids=["overlap", "networks"],
)
def test_network_operators_match_reference_when_hubs_are_split_into_blocks(
    spark, awkward_data, operator, statement
):
    with configured(spark, NO_BROADCASTS):
        assert_matches_sql(
            operator(load(spark, awkward_data, "ping_history"), block_lines=2),
            awkward_data,
            statement,
        )


def test_connected_components_merges_across_partitions(spark):
    chain_nodes = range(-300, 0)
    star_nodes = range(0, 200)
    isolated_nodes = range(500, 503)
    edges = (
        [(node, node + 1) for node in chain_nodes[:-1]]
        + [(node, 77) for node in star_nodes]
        + [(500, 500), (3, 77)]
    )
    random.Random(1).shuffle(edges)
    nodes_df = make_df(
        spark,
        "node bigint",
        [(node,) for node in (*chain_nodes, *star_nodes, *isolated_nodes)],
    )
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.glob("*"))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        components_df = connected_components(
            nodes_df, make_df(spark, "a bigint, b bigint", edges)
        )

    expected = [
        (node, component[0], len(component))
        for component in (chain_nodes, star_nodes)
        for node in component
    ]
    assert_rows_equal(
        components_df, expected + [(node, node, 1) for node in isolated_nodes]
    )
    assert [
        path.name.split("-")[1] for path in set(scratch_dir.glob("*")) - paths_before
    ] == ["labels"]


def test_exact_median_handles_middle_values_in_different_bins(spark):
    rng = random.Random(2)
    groups = {
        f"spread{size}": [rng.randint(-(10**7), 10**7) for _ in range(size)]
        for size in (1, 2, 3, 400, 401)
    }
    groups |= {
        "repeated": [5] * 1_000 + [-(2**40), 2**40],
        "border": [65_535, 65_535, 65_536, 65_536],
    }
    histogram = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    medians_df = exact_median(
        make_df(spark, "key string, value bigint, n bigint", histogram),
        "key",
        "value",
        "n",
    )
    assert_rows_equal(
        medians_df,
        [(key, float(statistics.median(values))) for key, values in groups.items()],
    )


def test_filter_by_day_prunes_silver_partitions(spark, lake):
    store_pings(make_ping_df(spark, [Ping(), Ping(time=utc_time(day=19))]), lake.silver)
    plan = executed_plan(filter_by_day(read_table(spark, lake.silver), REPORTING_DAY))
    assert re.search(
        r"PartitionFilters: .*date#\d+ >= 2025-11-20.*date#\d+ <= 2025-11-20", plan
    )


def test_line_slice_uses_predicate_pushdown_and_column_pruning(spark, awkward_data):
    plan = executed_plan(fleet.line_slice(spark, awkward_data))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "GreaterThanOrEqual(signal_timestamp" in pushed_filters
        and "In(line_number" in pushed_filters
    )
    assert (
        "ReadSchema: struct<line_number:string,vehicle_id:string,signal_timestamp:timestamp>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        silver.clean_pings,
        gold.line_hour_stats,
        audits.layer_reconciliation,
        audits.duplicate_ping_report,
    ],
    ids=lambda query: query.__name__,
)
def test_each_payload_is_parsed_once(spark, awkward_data, query):
    assert executed_plan(query(spark, awkward_data)).count("from_json(") == 1


def test_deduplication_and_hotspot_ranking_reduce_rows_before_shuffle(
    spark, awkward_data
):
    assert "partial_min(" in executed_plan(silver.clean_pings(spark, awkward_data))
    assert "row_number(), 10, Partial" in executed_plan(
        maps.hourly_hotspots(spark, awkward_data)
    )
