"""Test the generic operators against NumPy or plain Python, with thresholds low enough to cover every hot-key path."""

import collections
import itertools
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_distinct, lit, sort_array

from floodrate.operators.clipping import clipped_means
from floodrate.operators.components import connected_components
from floodrate.operators.histogram import histogram
from floodrate.operators.joins import (
    join_group_summary,
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    salted_lookup_join,
    tiled_join,
)
from floodrate.operators.least_squares import solve_system
from floodrate.operators.parallel import run_concurrently
from floodrate.operators.ranking import exact_percentiles, compress_value_counts
from floodrate.operators.sequences import with_lag_lead
from tests.compare import assert_rows, get_final_plan, max_partition_fraction

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


def make_groups_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return spark.createDataFrame(rows, "key string, value double")


def test_histogram_matches_numpy(spark):
    groups = {
        "edges": [n / 100 for n in range(-100, 201)],
        "equal": [2.0] * 3,
        None: [0.1, 0.3, 0.7],
    }
    expected = []
    for key, values in groups.items():
        counts, edges = (array.tolist() for array in np.histogram(values, 100))
        expected += zip([key] * 100, range(100), edges, edges[1:], counts)
    groups["edges"] += [math.inf, -math.inf, math.nan, None]
    assert_rows(histogram(make_groups_df(spark, groups), ["key"], "value"), expected)


@pytest.mark.parametrize("few_values", [False, True])
def test_weighted_percentiles_are_exact(spark, few_values):
    rng = random.Random(1)
    quantiles = {"least": 0.0, "p10": 0.1, "half": 0.5, "most": 1.0}
    rows = [("one", 5.0, 1), ("two", -1e9, 1), ("two", 1e9, 1)] + [
        (
            rng.choice(["a", None]),
            rng.choice([0.0, rng.gauss(0, 0.001), rng.gauss(0, 500)]),
            rng.randrange(1, 9),
        )
        for _ in range(800)
    ]
    expanded = collections.defaultdict(list)
    for key, value, weight in rows:
        expanded[key] += [value] * weight
    df = spark.createDataFrame(
        [*rows, ("a", None, 9)], "key string, value double, weight bigint"
    )
    assert_rows(
        exact_percentiles(df, ["key"], "value", quantiles, "weight", few_values),
        [
            (key, len(group), *np.quantile(group, list(quantiles.values())).tolist())
            for key, group in expanded.items()
        ],
    )


def test_compress_value_counts_preserves_total_and_bounds_rank_error(spark):
    rng = random.Random(1)
    counts = [rng.choice([1] * 50 + [900]) for _ in range(3000)]
    df = spark.createDataFrame(
        [(0, *pair) for pair in enumerate(counts)], "key int, value int, count bigint"
    )
    compressed = dict(
        compress_value_counts(df, ["key"], "value", 0.02).drop("key").collect()
    )
    rank_errors = itertools.accumulate(
        count - compressed.get(value, 0) for value, count in enumerate(counts)
    )
    assert sum(compressed.values()) == sum(counts) and len(compressed) <= 51
    assert max(map(abs, rank_errors)) <= 0.02 * sum(counts)


def test_tiled_join_matches_inner_join_and_reduces_skew(spark, configured):
    left_df = spark.range(300).selectExpr("if(id < 200, 0, id) AS key", "id AS a")
    right_df = spark.range(250).selectExpr("if(id < 100, 0, id) AS key", "id AS b")
    with configured(NO_BROADCAST_CONF):
        joined_df = tiled_join(left_df, right_df, ["key"], tile_side=20)
        assert_rows(joined_df, left_df.join(right_df, "key").collect())
        assert max_partition_fraction(joined_df) < 0.2


def test_salted_lookup_matches_left_join_and_reduces_skew(spark, configured):
    df = spark.range(6000).selectExpr(
        "if(id < 4000, 0, nullif(id % 100, 99)) AS key", "id"
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS found")
    hot_keys = find_hot_keys(df, ["key"], lit(1), work_per_piece=100)
    with configured({"spark.sql.shuffle.partitions": 16}):
        joined_df = salted_lookup_join(df, lookup_df, ["key"], hot_keys, ["id"], "left")
        assert_rows(joined_df, df.join(lookup_df, "key", "left").collect())
        assert max_partition_fraction(joined_df) < 0.2
    with pytest.raises(TypeError):
        salted_lookup_join(
            df,
            lookup_df.withColumn("key", col("key").cast("int")),
            ["key"],
            hot_keys,
            ["id"],
        )


def test_lookup_join_on_aggregate_allows_aqe_skew_handling(spark, configured):
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "md5(string(id)) AS text"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with configured(NO_BROADCAST_CONF | skew_conf):
        assert "skew=true" in get_final_plan(
            lookup_join(df, df.groupBy("key").count(), ["key"]).agg(F.max("text"))
        )


def test_broadcasts_only_tables_within_byte_limit(spark, configured):
    dfs = [
        spark.range(10),
        spark.range(11),
        spark.range(1).withColumn("text", lit("x" * 200)),
    ]
    with configured(NO_BROADCAST_CONF):
        plans = [
            get_final_plan(
                spark.range(99).join(broadcast_if_small(df, max_bytes=160), "id")
            )
            for df in dfs
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False, False]


def test_summary_join_salts_by_group_count_when_too_large_to_broadcast(
    spark, configured
):
    df = spark.range(1_200_000).selectExpr("if(id % 4 > 0, 0, id % 1000) AS key", "id")
    with configured(NO_BROADCAST_CONF):
        joined_df = join_group_summary(
            df,
            df.groupBy("key").count(),
            ["key"],
            "count",
            ["id"],
            max_broadcast_bytes=0,
        )
        counts_df = joined_df.groupBy("key", "count").agg(count_distinct("id"))
        assert_rows(
            counts_df,
            [
                (0, 901_200, 901_200),
                *((key, 1_200, 1_200) for key in range(4, 1000, 4)),
            ],
        )
        assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("rows_per_sort", [20, 10_000])
def test_lag_lead_across_range_boundaries(spark, rows_per_sort):
    groups = {
        "hot": [None, *range(300)],
        None: list(range(100)),
        "cold": [3, 5],
        "single": [1],
    }
    expected = [
        (key, step, *window_values)
        for key, steps in groups.items()
        for step, *window_values in zip(
            steps, itertools.count(1), [None, *steps], [*steps[1:], None]
        )
    ]
    df = spark.createDataFrame(
        [row[:2] for row in reversed(expected)], "key string, step int"
    )
    assert_rows(
        with_lag_lead(df, ["key"], ["step"], col("step"), rows_per_sort=rows_per_sort),
        expected,
    )


@pytest.mark.parametrize("finishing_edges", [0, 40, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, finishing_edges):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((100, leaf) for leaf in range(101, 300)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    df = spark.createDataFrame(
        [*edges, *edges[:9], (999, 999), (1, None)], "a bigint, b bigint"
    )
    result_df = (
        connected_components(df, finishing_edges)
        .groupBy("component")
        .agg(sort_array(collect_list("node")))
    )
    assert_rows(
        result_df.drop("component"),
        [([-3, -2, -1],), (list(range(60)),), (list(range(100, 300)),)],
    )


@pytest.mark.parametrize("max_values_in_row", [3, 10_000])
def test_sigma_clipping_iterates_until_convergence(spark, max_values_in_row):
    groups = {
        "cascade": [1.0, 1.1] * 20 + [10.0**power for power in range(1, 5)],
        None: [1.0, 2.0, 3.0, 4.0] * 5 + [-90.0],
        "equal": [0.1] * 30,
        "single": [7.0],
    }
    expected = []
    for key, values in groups.items():
        history = [values]
        while len(values) > 1 and (len(history) < 2 or history[-1] != history[-2]):
            mean, threshold = (
                statistics.mean(history[-1]),
                3 * statistics.stdev(history[-1]) + 1e-9,
            )
            history.append(
                [value for value in history[-1] if abs(value - mean) <= threshold]
            )
        expected.append(
            (
                key,
                len(values),
                len(history[-1]),
                max(len(history) - 2, 0),
                statistics.mean(history[-1]),
            )
        )
    assert_rows(
        clipped_means(
            make_groups_df(spark, groups),
            ["key"],
            "value",
            max_values_in_row=max_values_in_row,
        ),
        expected,
    )


def test_only_undetermined_coefficients_are_flagged():
    design = np.array([[1, 2, 1e6, 0], [1, 2, 3e6, 0], [1, 2, 4e6, 0]])
    solution, undetermined = solve_system(
        design.T @ design, design.T @ (design @ [1, 1, 2e-6, 0])
    )
    assert undetermined.tolist() == [True, True, False, True] and solution[
        2
    ] == pytest.approx(2e-6)


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
