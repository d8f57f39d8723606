"""Tests for the job entry points, the CLI, and the physical plans of the main analyses."""

import json
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from floodrate import cli, workspace
from floodrate.plans.changes import queries as changes
from floodrate.plans.changes.jobs import publish_state_histograms
from floodrate.plans.cohorts import RATING_COLUMNS
from floodrate.plans.pages import queries as pages
from floodrate.plans.rates import queries as rates
from floodrate.plans.rates import sql as rates_sql
from floodrate.plans.rates.jobs import publish_tract_summary
from floodrate.plans.records.jobs import partition_policies, quarantine_policies
from floodrate.plans.report.jobs import publish_report, read_section
from floodrate.plans.steps import queries as steps
from floodrate.schemas import SchemaError
from floodrate.sources.tables import read_table, table_path
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_final_plan,
    find_plan_nodes,
    run_sql,
)
from tests.tables import (
    read_files,
    make_year_overrides,
    terms,
    write_files,
    write_table,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        publish_tract_summary,
        publish_state_histograms,
        partition_policies,
        quarantine_policies,
        publish_report,
    ],
)
def test_schema_error_reports_invalid_column_before_writing(
    spark, awkward_dir, tmp_path, job
):
    policies = read_table(spark, awkward_dir, "policies")
    cases = {
        "policyEffectiveDate is missing": policies.drop("policyEffectiveDate"),
        "policyEffectiveDate is string, not date": policies.withColumn(
            "policyEffectiveDate", lit("2021")
        ),
    }
    for message, invalid_df in cases.items():
        invalid_df.write.parquet(f"{tmp_path}/in", mode="overwrite")
        with pytest.raises(SchemaError, match=message):
            job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_tract_summary_accepts_compatible_types_and_overwrites_output(
    spark, sample_dir, awkward_dir, tmp_path
):
    compatible_types = {
        "policyEffectiveDate": "timestamp_ntz",
        "basicBuildingRate": "double",
        "occupancyType": "bigint",
    }
    policies = read_table(spark, awkward_dir, "policies").select(*RATING_COLUMNS)
    cast_df = policies.withColumns(
        {name: col(name).cast(dtype) for name, dtype in compatible_types.items()}
    )
    cast_df.write.parquet(f"{tmp_path}/in")

    publish_tract_summary(spark, table_path(sample_dir, "policies"), str(tmp_path))
    assert cli.main(["tract-summary", f"{tmp_path}/in", str(tmp_path)]) == 0
    sql_by_output = {
        "tract_summary": rates_sql.TRACT_MEANS,
        "monthly_counts": rates_sql.COUNTS_BY_MONTH,
        "subsidy_counts": rates_sql.COUNTS_BY_SUBSIDY,
    }
    for name, expected_sql in sql_by_output.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}"), expected_sql, awkward_dir
        )


def test_count_queries_return_sorted_rows(spark, sample_dir):
    sql_by_query = {
        rates.monthly_policy_counts: rates_sql.COUNTS_BY_MONTH,
        rates.subsidy_type_counts: rates_sql.COUNTS_BY_SUBSIDY,
    }
    for query, expected_sql in sql_by_query.items():
        assert (
            list(map(tuple, query(spark, sample_dir).collect()))
            == run_sql(expected_sql, sample_dir).fetchall()
        )


def test_read_section_uses_latest_complete_edition(spark, tmp_path):
    for renewal_count in (1, 3):
        data_dir = write_tables(
            tmp_path / "in",
            policies=terms(
                make_year_overrides(0, 100),
                *[make_year_overrides(1, 150)] * renewal_count,
            ),
        )
        overview = publish_report(
            spark, table_path(data_dir, "policies"), str(tmp_path), years=[1]
        )
    (tmp_path / "editions" / "3" / "change_histograms").mkdir(parents=True)
    histograms = read_section(spark, str(tmp_path), "change_histograms")
    assert_rows(
        overview.select("propertyState", "pair_count", "median_ratio"), [("FL", 3, 0.5)]
    )
    assert_rows(histograms.groupBy("propertyState").sum("pair_count"), [("FL", 3)])


def test_cli_commands_on_local_directories(spark, tmp_path, capsys):
    # Synthetic manifest whose landed file is stale.
    manifest = [
        {
            "name": "a.csv",
            "url": "u",
            "checksum": "9dd4e461268c8034f5c8564e155c67a6",
            "checksum_algorithm": "md5",
        }
    ]
    manifest_dir = write_files(
        tmp_path / "plans", {"plan.json": json.dumps(manifest).encode()}
    )
    landing_dir = write_files(tmp_path / "landed", {"a.csv": b"old"})
    data_dir = write_tables(
        tmp_path / "tables",
        remote_files=[{"url": "u", "http_status": 200, "content": b"x"}],
    )
    sync_args = [
        "sync",
        manifest_dir,
        landing_dir,
        table_path(data_dir, "remote_files"),
        f"{tmp_path}/out",
    ]

    assert (
        cli.main(["audit", manifest_dir, landing_dir, f"{tmp_path}/out", "--strict"])
        == 1
    )
    assert "expected digest 9dd4" in capsys.readouterr().err
    assert cli.main(sync_args) == 0 and list(
        read_files(tmp_path / "out" / "downloads").values()
    ) == [b"x"]
    write_files(tmp_path / "plans", {"broken.json": b"{"})
    assert cli.main(sync_args) == 2
    assert cli.main(["convert-html", f"{tmp_path}/absent"]) == 1


def test_cli_reports_missing_table_in_one_line(spark, tmp_path, capsys):
    assert cli.main(["tract-summary", f"{tmp_path}/absent", str(tmp_path)]) == 1
    assert f"floodrate: No Parquet data at {tmp_path}/absent" in capsys.readouterr().err


def test_cli_reads_html_tables_and_streams_from_given_paths(spark, tmp_path):
    # Synthetic data dictionary.
    pages_dir = write_files(
        tmp_path / "pages",
        {"a.html": b"<table><tr><th>Name<th>Type<tr><td>007<td>text</table>"},
    )
    assert (
        cli.main(
            [
                "convert-html",
                pages_dir,
                "--output-dir",
                f"{tmp_path}/out",
                "--no-infer-types",
            ]
        )
        == 0
    )
    assert (tmp_path / "out" / "a.csv").read_text() == "Name,Type\n007,text\n"
    assert cli.main(["dictionaries", pages_dir, f"{tmp_path}/out"]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out/field_definitions").first().field_name
        == "007"
    )

    for name, term in {
        "later": make_year_overrides(2, 150),
        "base": make_year_overrides(0, 100),
    }.items():
        write_table(tmp_path / "arrivals" / f"{name}.parquet", "policies", terms(term))
        assert (
            cli.main(
                [
                    "follow-changes",
                    f"{tmp_path}/arrivals",
                    f"{tmp_path}/out",
                    "--years",
                    "2",
                ]
            )
            == 0
        )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/pairs").select("policy_year", "ratio"),
        [(2, 0.5)],
    )


def test_cli_lists_and_runs_queries_by_name(spark, awkward_dir, tmp_path, capsys):
    assert (
        cli.main(["list"]) == 0
        and "tract_rate_summary: Publish" in capsys.readouterr().out
    )
    assert cli.main(["query", "no_such_query", awkward_dir, str(tmp_path)]) == 1
    assert cli.main(["query", "subsidy_type_counts", awkward_dir, str(tmp_path)]) == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/subsidy_type_counts"),
        rates_sql.COUNTS_BY_SUBSIDY,
        awkward_dir,
    )


def test_catalogue_lists_every_query():
    catalogue = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE)) == sorted(
        cli.all_queries()
    )


def test_scratch_storage_requires_shared_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark, "run").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_tract_means_use_one_shuffle_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir, configured
):
    with configured({"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_final_plan(steps.mean_rates_by_tract(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "GreaterThanOrEqual(policyEffectiveDate,2021-04-01)" in plan
    assert set(
        re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2].splitlines()[0])
    ) == set(RATING_COLUMNS)


def test_pairing_pushes_down_date_filters_for_selected_years(
    spark, sample_dir, plans_run
):
    changes.top_increase_tracts(spark, sample_dir).collect()
    (scan,) = (node.toString() for node in find_plan_nodes(plans_run, "Scan parquet"))
    assert "LessThan(policyEffectiveDate,2022-03-01)" in scan
    assert "GreaterThanOrEqual(policyEffectiveDate,2025-02-28)" in scan


@pytest.mark.parametrize(
    "query",
    [
        rates.attach_tract_means,
        changes.cost_change_pairs,
        changes.tract_cost_trajectories,
    ],
)
def test_joins_are_equi_joins_without_python_udfs(spark, awkward_dir, query):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_final_plan(query(spark, awkward_dir))
    )


def test_pages_are_parsed_once(spark, awkward_dir):
    for query in (pages.html_label_cleanup, steps.clean_table_cells):
        assert get_final_plan(query(spark, awkward_dir)).count("MapInArrow") == 1


def test_special_state_values_round_trip_as_partition_values(spark, tmp_path):
    states = [
        "__HIVE_DEFAULT_PARTITION__",
        "null",
        "..",
        "*",
        "{a,b}",
        "a:b",
        "%41",
        "007",
        "_x",
        "a\n",
    ]
    data_dir = write_tables(
        tmp_path, policies=terms(*({"propertyState": state} for state in states))
    )
    totals = partition_policies(spark, table_path(data_dir, "policies"), str(tmp_path))
    histograms = changes.national_rate_change_distribution(spark, data_dir)
    assert_rows(totals.select("state"), zip(states))
    assert_rows(histograms.select("propertyState").distinct(), zip(states))
