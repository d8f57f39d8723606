"""Tests for policy table rewrites, approximate aggregations and sampling."""

import collections
import math
import random

import pandas as pd
import pytest

from floodrate.plans.rates.sql import ZONE_TYPE
from floodrate.plans.records import jobs, portfolio, queries
from floodrate.sources.sinks import write_csv
from floodrate.sources.tables import read_table, table_path
from tests.compare import assert_near_rank, assert_rows, get_final_plan, run_sql
from tests.tables import read_rows


def test_csv_round_trips_special_characters_in_spark_and_pandas(spark, tmp_path):
    # Generate text from characters that CSV tools are known to corrupt.
    rng, alphabet = random.Random(1), [
        *"a,\"\\\n\r\t #'水\0",
        "null",
        "\ufeff",
        "\u2028",
    ]
    rows = [
        (n, *("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in "ab"))
        for n in range(4000)
    ]
    written_df = write_csv(
        spark.createDataFrame(rows, "n int, a string, b string"), str(tmp_path)
    )
    assert_rows(written_df, [(n, a or None, b or None) for n, a, b in rows])
    parts = (
        pd.read_csv(path, dtype=str, na_filter=False, engine="python")
        for path in tmp_path.glob("*.csv")
    )
    assert_rows(
        pd.concat(parts).itertuples(index=False), [(str(n), a, b) for n, a, b in rows]
    )


def test_quarantine_accepts_or_rejects_every_record_unchanged(
    spark, awkward_dir, tmp_path
):
    rejected_df = jobs.quarantine_policies(
        spark, table_path(awkward_dir, "policies"), str(tmp_path)
    )
    combined_df = spark.read.parquet(f"{tmp_path}/accepted").union(
        rejected_df.drop("reasons")
    )
    assert_rows(
        combined_df, [row.values() for row in read_rows(awkward_dir, "policies")]
    )


def test_partition_by_state_overwrites_output_and_supports_pruning(
    spark, awkward_dir, tmp_path, configured
):
    stale_partition = tmp_path / "policies_by_state" / "state=ZZ"
    stale_partition.mkdir(parents=True)
    with configured({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        jobs.partition_policies(
            spark, table_path(awkward_dir, "policies"), str(tmp_path)
        )
    written_df = spark.read.parquet(f"{tmp_path}/policies_by_state")
    assert not stale_partition.exists()
    assert_rows(
        written_df.drop("state", "effective_year"),
        [row.values() for row in read_rows(awkward_dir, "policies")],
    )
    assert "PartitionFilters: [isnotnull(state" in get_final_plan(
        written_df.where("state = 'TX'")
    )


def test_distinct_policy_estimates_match_exact_counts(spark, any_dir):
    exact_counts_sql = """
        SELECT ['state_year', 'state', 'year', 'total'][grouping(propertyState, y) + 1], coalesce(propertyState, 'ALL'),
            coalesce(y, 0), count(*), count(DISTINCT (censusTract, originalNBDate))
        FROM (SELECT *, year(policyEffectiveDate) AS y FROM policies)
        WHERE propertyState <> '' AND censusTract <> '' AND originalNBDate IS NOT NULL AND y IS NOT NULL
        GROUP BY CUBE (propertyState, y) HAVING count(*) > 0"""
    assert_rows(
        queries.approx_distinct_policies(spark, any_dir),
        run_sql(exact_counts_sql, any_dir).fetchall(),
    )


def test_sketch_estimates_are_accurate_for_large_groups(spark):
    df = spark.range(300_000).selectExpr(
        "'FL' AS propertyState",
        "lpad(id % 100, 11, '0') AS censusTract",
        "date_add(DATE '2000-01-01', int(id div 100)) AS originalNBDate",
        "DATE '2022-01-01' AS policyEffectiveDate",
        "1 AS occupancyType",
        "id + 1 AS policyCost",
    )
    estimates = portfolio.estimate_distinct_policies(df).drop("term_count").collect()
    assert [row.policy_estimate for row in estimates] == pytest.approx(
        [300_000] * 4, rel=0.03
    )
    assert_rows(
        portfolio.estimate_distinct_policies(df.union(df).repartition(7)).drop(
            "term_count"
        ),
        estimates,
    )
    national_row = (
        portfolio.estimate_cost_percentiles(df).where("level = 'nation'").first()
    )
    assert national_row.policy_count == 300_000
    assert_near_rank(national_row[-3:], [0.1, 0.5, 0.9], range(1, 300_001))


def test_cost_percentile_estimates_are_within_rank_tolerance(spark, any_dir):
    costs_sql = """
        SELECT level, coalesce(censusTract[1:digits], 'US'), year(policyEffectiveDate), list(policyCost)
        FROM policies, (VALUES ('tract', 11), ('county', 5), ('state', 2), ('nation', NULL)) AS levels(level, digits)
        WHERE occupancyType IN (1, 11) AND regexp_full_match(censusTract, '[0-9]{11}') AND policyCost > 0
            AND policyEffectiveDate IS NOT NULL
        GROUP BY ALL"""
    costs_by_group = {row[:3]: row[3] for row in run_sql(costs_sql, any_dir).fetchall()}
    for row in queries.approx_cost_percentile_rollup(spark, any_dir).collect():
        assert row.policy_count == len(costs_by_group[row[:3]])
        assert_near_rank(row[-3:], [0.1, 0.5, 0.9], costs_by_group.pop(row[:3]))
    assert not costs_by_group


def test_stratified_sample_is_proportional_unbiased_and_reproducible(spark, data_dir):
    ids_sql = f"SELECT coalesce(propertyState, ''), coalesce({ZONE_TYPE}, ''), list(id ORDER BY id) FROM policies"
    strata = {
        row[:2]: row[2]
        for row in run_sql(f"{ids_sql} GROUP BY ALL", data_dir).fetchall()
    }
    sample = queries.stratified_policy_sample(spark, data_dir).collect()

    sample_sizes = collections.Counter(row[1:3] for row in set(sample))
    assert sample_sizes == {
        stratum: math.ceil(len(ids) / 50) for stratum, ids in strata.items()
    }
    assert all(
        row[4:]
        == (len(strata[row[1:3]]), len(strata[row[1:3]]) / sample_sizes[row[1:3]])
        for row in sample
    )
    relative_ranks = [
        (strata[row[1:3]].index(row.id) + 0.5) / row.stratum_size for row in sample
    ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(relative_ranks))
    )
    assert_rows(
        portfolio.sample_policies(
            read_table(spark, data_dir, "policies").repartition(5)
        ),
        sample,
    )
