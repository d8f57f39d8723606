"""Tests for cost changes: known values, hot keys, and estimates and model fits not expressible in SQL."""

import collections
import math
import random
from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from floodrate.functions.costs import capped_ratio
from floodrate.functions.dates import policy_year
from floodrate.plans.changes import jobs, pairing, queries, sql
from floodrate.plans.changes.distribution import (
    change_histograms,
    summarize_changes,
    estimate_percentiles,
)
from floodrate.plans.changes.terms import renewal_terms
from floodrate.sources.tables import read_table, table_path
from tests.compare import (
    assert_matches_sql,
    assert_near_rank,
    assert_rows,
    find_plan_nodes,
    run_sql,
)
from tests.tables import read_files, make_year_overrides, terms, write_tables

PAIR_STATISTICS = {
    queries.national_rate_change_distribution: sql.NATIONAL_CHANGE_HISTOGRAMS,
    queries.state_cost_change_summary: sql.CHANGE_SUMMARY,
    queries.cost_change_by_base_decile: sql.CHANGES_BY_BASE_DECILE,
    queries.legacy_rate_vs_cost_change: sql.RATE_CHANGE_CORRELATION,
    queries.increase_hotspot_regions: sql.HOTSPOT_REGIONS,
    queries.tract_cost_trajectories: sql.TRACT_TRAJECTORIES,
    queries.top_increase_tracts: sql.STEEPEST_TRACTS,
}


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed dataset: regular keys plus one hot key with thousands of distinct positive and negative costs."""
    rng = random.Random(1)
    costs = [rng.choice([0, *[round(rng.gauss(2000, 1500))] * 30]) for _ in range(3000)]
    regular_rows = [
        make_year_overrides(n % 2, 900 + n, originalNBDate=date(2000, 1, 1 + n // 4))
        for n in range(100)
    ]
    rows = terms(
        *(make_year_overrides(n % 2, cost) for n, cost in enumerate(costs)),
        *regular_rows,
    )
    return write_tables(tmp_path_factory.mktemp("crowded"), policies=rows)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def paired_dir(request):
    return request.getfixturevalue(request.param)


def test_capped_ratio_matches_known_values(spark):
    cases = [
        (1000, 1250, 0.25),
        (1000, 0, -1.0),
        (100, 500, 2.0),
        (100, -900, -10.0),
        (-100, 100, -2.0),
    ]
    cases += [
        (0, 100, 2.0),
        (0, 0, 2.0),
        (0, -100, -math.inf),
        (None, 100, None),
        (0, None, None),
    ]
    pairs = spark.createDataFrame(
        [case[:2] for case in cases], "base bigint, later bigint"
    )
    assert_rows(
        pairs.withColumn("ratio", capped_ratio(col("base"), col("later"))), cases
    )


def test_policy_year_uses_365_day_periods(spark):
    expected = {
        date(2021, 2, 28): -1,
        date(2022, 2, 28): 0,
        date(2022, 3, 1): 1,
        date(2024, 2, 29): 3,
        None: None,
    }
    days = spark.createDataFrame(list(zip(expected)), "day date")
    assert_rows(days.withColumn("year", policy_year(col("day"))), expected.items())


@pytest.mark.parametrize("query", PAIR_STATISTICS)
def test_pair_statistics_match_sql_when_all_keys_are_hot(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(pairing, "ORDINARY_KEY_TERMS", 0)
    assert_matches_sql(query(spark, awkward_dir), PAIR_STATISTICS[query], awkward_dir)


@pytest.mark.parametrize("query", list(PAIR_STATISTICS)[:2])
def test_pair_statistics_are_exact_for_hot_key_with_many_distinct_costs(
    spark, crowded_dir, query
):
    assert_matches_sql(query(spark, crowded_dir), PAIR_STATISTICS[query], crowded_dir)


def test_hot_key_is_aggregated_without_materializing_pairs(spark, tmp_path):
    """A key with 500,000 terms in each of two years would produce 250 billion pairs."""
    two_terms = read_table(
        spark,
        write_tables(
            tmp_path,
            policies=terms(make_year_overrides(0, 0), make_year_overrides(1, 0)),
        ),
        "policies",
    )
    policies = two_terms.withColumn("n", explode(sequence(lit(0), lit(499_999))))
    pairs = pairing.Pairing(
        renewal_terms(policies.withColumn("policyCost", col("n") % 1000 + 1000)), [1]
    )
    summary = summarize_changes(pairs).first()
    pair_weight = 500**2
    assert (summary.pair_count, summary.median_ratio) == (1000**2 * pair_weight, 0.0)
    assert (
        summary.increased_count
        == summary.decreased_count
        == math.comb(1000, 2) * pair_weight
    )
    costs = np.arange(1000, 2000)
    expected, _ = np.histogram((costs[:, None] - costs) / costs, 100)
    assert_rows(
        change_histograms(pairs).select("bin", "pair_count"),
        enumerate((expected * pair_weight).tolist()),
    )


def test_histograms_support_decimal_costs(spark, awkward_dir):
    decimal_cost = (col("policyCost") * Decimal("0.25")).cast("decimal(12, 2)")
    policies = read_table(spark, awkward_dir, "policies").withColumn(
        "policyCost", decimal_cost
    )
    histograms = change_histograms(
        pairing.Pairing(renewal_terms(policies), ordinary_key_terms=20)
    )
    assert_matches_sql(histograms, sql.NATIONAL_CHANGE_HISTOGRAMS, awkward_dir)


def test_rerun_overwrites_only_selected_states(spark, tmp_path):
    def publish(name, rows, **kwargs):
        path = table_path(
            write_tables(tmp_path / name, policies=terms(*rows)), "policies"
        )
        return jobs.publish_national_histograms(
            spark, path, str(tmp_path), years=[1], bins=2, **kwargs
        )

    publish(
        "first",
        [
            make_year_overrides(year, 100, propertyState=state)
            for year in (0, 1)
            for state in ("FL", "TX")
        ],
    )
    florida_rows = [("FL", 1, 0, 0.0, 0.5, 0), ("FL", 1, 1, 0.5, 1.0, 0)]
    rerun = publish("second", [], states=["FL"])
    assert_rows(rerun, florida_rows)
    stored = spark.read.parquet(f"{tmp_path}/change_histograms").select(*rerun.columns)
    assert_rows(
        stored, [*florida_rows, ("TX", 1, 0, -0.5, 0.0, 0), ("TX", 1, 1, 0.0, 0.5, 1)]
    )


def test_svg_histograms_render_every_bin_to_scale(spark, awkward_dir, tmp_path):
    figures = jobs.draw_histograms(
        spark, table_path(awkward_dir, "policies"), str(tmp_path)
    ).collect()
    assert read_files(tmp_path / "figures") == {
        figure.filename: figure.svg.encode() for figure in figures
    }
    rendered_bins = []
    for state, year, _, svg in figures:
        bars = ElementTree.fromstring(svg).findall("{*}svg/{*}g")
        counts = [int(bar.findtext("{*}title").split()[0]) for bar in bars]
        heights = [count / max(*counts, 1) for count in counts]
        assert [
            float(bar.find("{*}rect").get("height")) for bar in bars
        ] == pytest.approx(heights, abs=1e-4)
        assert [bar.get("transform") for bar in bars] == [
            f"translate({index})" for index in range(100)
        ]
        rendered_bins += [
            (state, year, *bin_and_count) for bin_and_count in enumerate(counts)
        ]
    bins_sql = f"SELECT propertyState, policy_year, bin, pair_count FROM ({sql.NATIONAL_CHANGE_HISTOGRAMS})"
    assert_rows(rendered_bins, run_sql(bins_sql, awkward_dir).fetchall())
    assert_rows(queries.cost_change_figures(spark, awkward_dir), figures)


def test_approx_quantiles_are_within_rank_tolerance(spark, paired_dir):
    pairs = run_sql(
        f"SELECT propertyState, policy_year, ratio FROM ({sql.FINITE_PAIRS})",
        paired_dir,
    ).df()
    groups = dict(iter(pairs.groupby(["propertyState", "policy_year"])))
    for state, year, count, *estimates in queries.approx_cost_change_quantiles(
        spark, paired_dir
    ).collect():
        ratios = groups.pop((state, year)).ratio
        assert count == len(ratios)
        assert_near_rank(estimates, [0.05, 0.25, 0.5, 0.75, 0.95], ratios)
    assert not groups


def test_hot_key_does_not_affect_estimates_for_other_states(
    spark, sample_dir, crowded_dir
):
    sample_df, skewed_df = (
        read_table(spark, data_dir, "policies")
        for data_dir in (sample_dir, crowded_dir)
    )
    before, after = (
        estimate_percentiles(pairing.Pairing(renewal_terms(policies)))
        .filter("propertyState != 'FL'")
        .collect()
        for policies in (sample_df, sample_df.unionByName(skewed_df))
    )
    assert len(before) > 50 and sorted(before) == sorted(after)


@pytest.mark.parametrize(
    "query",
    [
        queries.rate_change_distribution,
        queries.national_rate_change_distribution,
        queries.approx_rate_change_preview,
        queries.cost_change_pairs,
    ],
)
def test_policies_are_scanned_once_with_hot_key(spark, crowded_dir, plans_run, query):
    query(spark, crowded_dir).collect()
    assert (
        sum(
            "policies.parquet" in scan.toString()
            for scan in find_plan_nodes(plans_run, "Scan parquet")
        )
        == 1
    )


def test_regular_key_join_is_partitioned_by_output_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pairing, "RUNS_PER_TASK", 10_000)
    rows = terms(
        *(
            make_year_overrides(n % 2, n + 1, censusTract=str(key))
            for key in range(20)
            for n in range(200)
        )
    )
    policies = read_table(spark, write_tables(tmp_path, policies=rows), "policies")
    assert pairing.Pairing(renewal_terms(policies)).runs().rdd.getNumPartitions() >= 20


def test_preview_approximates_cumulative_distribution(spark, paired_dir):
    ratios = (
        run_sql(
            f"SELECT ratio FROM ({sql.FINITE_PAIRS}) WHERE policy_year = 1", paired_dir
        )
        .df()
        .ratio
    )
    percents, shares = zip(
        *sorted(queries.approx_rate_change_preview(spark, paired_dir).collect())
    )
    assert (
        percents == tuple(range(-100, 201, 5))
        and list(shares) == sorted(shares)
        and shares[-1] == 1
    )
    assert shares == pytest.approx(
        [(ratios <= percent / 100).mean() for percent in percents], abs=0.016
    )


def test_bootstrap_intervals_match_clustered_standard_error(spark, sample_dir):
    pairs = run_sql(sql.FINITE_PAIRS, sample_dir).df()
    intervals = queries.bootstrap_change_intervals(spark, sample_dir).collect()
    assert len(intervals) == 4
    for year, count, mean, lower, upper in intervals:
        group = pairs[pairs.policy_year == year]
        residual_sums = (
            (group.ratio - mean)
            .groupby([group.propertyState, group.censusTract, group.originalNBDate])
            .sum()
        )
        std_error = math.sqrt((residual_sums**2).sum()) / count
        assert (count, mean) == (len(group), pytest.approx(group.ratio.mean()))
        assert (lower, upper) == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.6 * std_error
        )
    assert_rows(queries.bootstrap_change_intervals(spark, sample_dir), intervals)


@pytest.mark.parametrize("ordinary_key_terms", [10, pairing.ORDINARY_KEY_TERMS])
def test_regression_matches_numpy_least_squares(
    spark, data_dir, monkeypatch, ordinary_key_terms
):
    monkeypatch.setattr(pairing, "ORDINARY_KEY_TERMS", ordinary_key_terms)
    features = """1 AS intercept, base_cost / 1000 AS base_cost, ratedFloodZone[1] IN ('A', 'V') AS high_risk,
        coalesce(subsidizedRateType = 'P', false) AS subsidized, primaryResidenceIndicator IS TRUE AS "primary" """
    pairs_sql = f"SELECT policy_year, ratio, {features} FROM ({sql.FINITE_PAIRS}) JOIN policies ON id = base_id"
    expected = []
    for year, group in run_sql(pairs_sql, data_dir).df().groupby("policy_year"):
        design_matrix = group.iloc[:, 2:].astype(float)
        coefficients = np.linalg.lstsq(design_matrix, group.ratio)[0].tolist()
        expected += [
            (year, term, len(group), coefficient)
            for term, coefficient in zip(design_matrix, coefficients)
        ]
    assert_rows(queries.cost_change_regression(spark, data_dir), expected)


def test_regression_returns_null_coefficients_for_collinear_features(spark, tmp_path):
    collinear_rows = [
        make_year_overrides(
            0,
            100 + n * n,
            ratedFloodZone="AX"[n % 3 > 0],
            subsidizedRateType="NP"[n % 2],
        )
        | {"primaryResidenceIndicator": n % 2 == 1}
        for n in range(12)
    ]
    fit = queries.cost_change_regression(
        spark,
        write_tables(
            tmp_path, policies=terms(*collinear_rows, make_year_overrides(1, 150))
        ),
    )
    assert_rows(fit.drop("term"), [(1, 12, None)] * 5)


def test_cost_index_matches_fixed_effects_regression(spark, data_dir):
    observations_sql = f"""
        SELECT propertyState, concat(originalNBDate, censusTract) AS key, policy_year, avg(ln(policyCost)) AS level
        FROM ({sql.RENEWAL_TERMS}) WHERE policy_year <= 4 AND policyCost > 0 GROUP BY 1, 2, 3
        QUALIFY count(*) OVER (PARTITION BY propertyState, key) > 1"""
    expected = []
    for state, group in (
        run_sql(observations_sql, data_dir).df().groupby("propertyState")
    ):
        years = group.policy_year.to_numpy()
        keys = group.key.to_numpy()
        design_matrix = np.hstack(
            [years[:, None] == np.arange(5), keys[:, None] == np.unique(keys)]
        )
        effects = np.linalg.lstsq(design_matrix.astype(float), group.level)[0]
        connected_years = [0]
        for _ in range(5):
            connected_years = years[
                np.isin(keys, keys[np.isin(years, connected_years)])
            ]
        for year, count in collections.Counter(years.tolist()).items():
            cost_index = (
                100 * math.exp(effects[year] - effects[0])
                if year in connected_years
                else None
            )
            expected.append((state, year, count, cost_index))
    assert_rows(queries.renewal_cost_index(spark, data_dir), expected)


def test_cost_index_is_null_for_years_not_connected_to_base_year(spark, tmp_path):
    costs_by_tract = {
        "a": {0: 100, 1: 200},
        "b": {1: 50, 2: 150},
        "c": {3: 100, 4: 100},
        "d": {3: 100},
    }
    rows = [
        make_year_overrides(year, cost, censusTract=tract)
        for tract, costs in costs_by_tract.items()
        for year, cost in costs.items()
    ]
    cost_index = queries.renewal_cost_index(
        spark, write_tables(tmp_path, policies=terms(*rows))
    )
    assert_rows(
        cost_index.select("policy_year", "cost_index"),
        enumerate([100.0, 200.0, 600.0, None, None]),
    )


def test_estimates_and_model_fits_handle_empty_input(spark, empty_dir):
    assert {
        row.cumulative_share
        for row in queries.approx_rate_change_preview(spark, empty_dir).collect()
    } == {None}
    model_queries = [
        queries.bootstrap_change_intervals,
        queries.cost_change_regression,
        queries.renewal_cost_index,
    ]
    assert all(
        query(spark, empty_dir).isEmpty()
        for query in [queries.approx_cost_change_quantiles, *model_queries]
    )
