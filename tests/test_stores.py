"""Tests for stored tables and streaming jobs: crashes after any write, restarts, replays and late-arriving data."""

import collections
import itertools
import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from floodrate.plans.changes.sql import COST_CHANGE_PAIRS
from floodrate.plans.updates import sql as updates_sql
from floodrate.plans.updates.jobs import split_by_arrival_time, publish_version_history
from floodrate.plans.updates.stores import PolicyStore, TractSummaryStore
from floodrate.plans.updates.study import CostChangeStudy
from floodrate.schemas import POLICIES
from floodrate.sources.batches import AppendTable, UpsertTable
from floodrate.sources.tables import read_table, table_path
from floodrate.streaming import jobs, queries, sql
from floodrate.streaming.arrivals import FileStreamSource, replay
from floodrate.streaming.terms import TermStateStore
from tests import plain_landing, plain_pages
from tests.compare import assert_matches_sql, assert_rows, find_plan_nodes, run_sql
from tests.tables import read_rows, write_table


class SimulatedCrash(Exception):
    """Injected failure that simulates a killed job."""


@pytest.fixture
def stop_after(monkeypatch):
    """Return a function that schedules a single crash after the next n writes to a stored table."""

    def schedule_crash(write_count):
        original_append = AppendTable.append
        counter = itertools.count(1)

        def append_then_crash(*args, **kwargs):
            original_append(*args, **kwargs)
            if next(counter) == write_count:
                raise SimulatedCrash

        monkeypatch.setattr(AppendTable, "append", append_then_crash)

    return schedule_crash


def verdicts(data_dir):
    statuses = collections.defaultdict(list)
    for _, _, name, *_, verification in plain_landing.audit(data_dir):
        statuses[name].append(verification)
    for name in plain_landing.read_landed_files(data_dir):
        file_status = next(
            (status for status in ("ok", "mismatch") if status in statuses[name]),
            "unchecked",
        )
        counts = (
            len(statuses[name]),
            statuses[name].count("ok"),
            statuses[name].count("mismatch"),
        )
        yield name, *counts, file_status if statuses[name] else "unlisted"


def page_log(data_dir):
    for source, table in plain_pages.read_page_tables(data_dir).items():
        cells = list(itertools.chain(*table.data)) if table else []
        metadata = (
            ("converted", table.names(), table.types())
            if table
            else ("no_table", None, None)
        )
        yield source, *metadata, len(cells), sum(
            cell in plain_pages.NULL_VALUES for cell in cells
        )


def test_upsert_handles_replays_incomplete_batches_and_compaction(spark, tmp_path):
    def make_df(**values):
        return spark.createDataFrame(list(values.items()), "key string, value int")

    table = UpsertTable(spark, str(tmp_path), ["key"], compact_after=2)
    table.upsert(make_df(a=0, b=0))
    table.upsert(make_df(b=1, c=1))
    table.upsert(make_df(a=9), batch=1)
    (tmp_path / "changes" / "batch=2").mkdir()
    (tmp_path / "changes" / "batch=2" / "part-0.parquet").write_bytes(
        b"a made-up half-written file"
    )
    assert_rows(table.read(), [("a", 0), ("b", 1), ("c", 1)])

    table.upsert(make_df(c=2))
    table.upsert(make_df(a=3))
    reopened = UpsertTable(spark, str(tmp_path), ["key"])
    assert reopened.snapshots.batches() == [0, 2]
    assert_rows(reopened.read(), [("a", 3), ("b", 1), ("c", 2)])


def test_merge_handles_out_of_order_updates_replays_and_crash(
    spark, awkward_dir, tmp_path, stop_after
):
    policies, updates = (
        read_table(spark, awkward_dir, name) for name in ("policies", "policy_updates")
    )
    store = PolicyStore(spark, str(tmp_path))
    store.create(policies)
    stop_after(1)
    with pytest.raises(SimulatedCrash):
        store.merge(updates)
    assert_rows(store.read().drop("last_update_id"), policies.collect())

    for day in (15, 8, 1):
        store.merge(updates.filter(f"day(released_at) = {day}"))
    assert_rows(
        store.quarantine.read().drop("batch"),
        updates.filter("id is null").distinct().collect(),
    )
    store.create(policies.limit(0))
    store.merge(updates.filter("day(released_at) = 8"))
    assert_matches_sql(store.read(), updates_sql.MERGED_POLICIES, awkward_dir)
    assert_rows(
        store.quarantine.read().drop("batch"),
        updates.filter("id is null").distinct().collect(),
    )


def test_duplicate_updates_with_null_id_are_quarantined_once(
    spark, awkward_dir, tmp_path
):
    policies, updates = (
        read_table(spark, awkward_dir, name) for name in ("policies", "policy_updates")
    )
    store = PolicyStore(spark, str(tmp_path))
    null_id_updates = updates.filter("id is null").distinct()
    store.create(policies)
    store.merge(null_id_updates.union(null_id_updates))
    assert_rows(store.quarantine.read().drop("batch"), null_id_updates.collect())


def test_reading_merged_table_shuffles_only_changed_rows(
    spark, awkward_dir, tmp_path, plans_run
):
    store = PolicyStore(spark, path := str(tmp_path / "it's stored"))
    store.create(read_table(spark, awkward_dir, "policies"))
    store.merge(read_table(spark, awkward_dir, "policy_updates"))
    plans_run.clear()
    assert_matches_sql(
        PolicyStore(spark, path).read(), updates_sql.MERGED_POLICIES, awkward_dir
    )
    for shuffle in find_plan_nodes(plans_run, "Exchange"):
        assert "snapshots" not in shuffle.toString() or "LeftSemi" in shuffle.toString()
    assert not spark.catalog.listTables()


def test_study_handles_crash_out_of_order_batches_and_replays(
    spark, awkward_dir, tmp_path, stop_after
):
    early_updates, late_updates = split_by_arrival_time(
        read_table(spark, awkward_dir, "policy_updates"), 2
    )
    study = CostChangeStudy(spark, str(tmp_path))
    study.create(read_table(spark, awkward_dir, "policies"))
    stop_after(2)
    with pytest.raises(SimulatedCrash):
        study.apply(late_updates)
    assert study.restatements().isEmpty()
    assert_matches_sql(study.pairs(), COST_CHANGE_PAIRS, awkward_dir)

    study = CostChangeStudy(spark, str(tmp_path))
    study.apply(early_updates)
    study.apply(late_updates)
    assert study.restatements(since=2).isEmpty()
    assert_matches_sql(study.restatements(), updates_sql.RESTATED_PAIRS, awkward_dir)
    assert_matches_sql(study.pairs(), updates_sql.UPDATED_PAIRS, awkward_dir)
    assert_matches_sql(study.histograms(), updates_sql.UPDATED_HISTOGRAMS, awkward_dir)


def test_term_state_lookup_reads_only_relevant_partitions(spark, tmp_path):
    def make_batch(*terms):
        rows = [(term_id, date(2010, month, 1), year) for term_id, month, year in terms]
        return spark.createDataFrame(
            rows, "id string, originalNBDate date, policy_year int"
        )

    batches = [
        make_batch(("a", 5, 0), ("b", 6, 0)),
        make_batch(),
        make_batch(("c", 5, 1), ("d", 5, 0)),
        make_batch(("e", 5, 2)),
    ]
    state_store = TermStateStore(spark, str(tmp_path), batches[0].schema, merge_every=2)
    added = [state_store.add(terms, batch_id) for batch_id, terms in enumerate(batches)]
    for pruned_glob in (
        "recent/batch=0/*/*.parquet",
        "*/*/slot=-6/*.parquet",
        "recent/batch=2/slot=5/*.parquet",
    ):
        for path in tmp_path.glob(pruned_glob):
            path.write_bytes(b"made-up damage that shows if the file is read")
    assert_rows(state_store.partners(added[3], 3).select("id"), [("a",), ("d",)])


def test_summary_refresh_completes_interrupted_batch_and_ignores_replay(
    spark, awkward_dir, tmp_path, stop_after
):
    early_updates, late_updates = split_by_arrival_time(
        read_table(spark, awkward_dir, "policy_updates"), 2
    )
    TractSummaryStore(spark, str(tmp_path)).create(
        read_table(spark, awkward_dir, "policies")
    )
    stop_after(1)
    with pytest.raises(SimulatedCrash):
        TractSummaryStore(spark, str(tmp_path)).apply(late_updates)

    store = TractSummaryStore(spark, str(tmp_path))
    store.apply(early_updates)
    store.apply(late_updates)
    assert_matches_sql(store.read(), updates_sql.UPDATED_TRACT_SUMMARY, awkward_dir)
    rows_per_batch = dict(
        spark.read.parquet(f"{tmp_path}/totals/changes")
        .groupBy("batch")
        .count()
        .collect()
    )
    assert (
        rows_per_batch.keys() == {1, 2}
        and max(rows_per_batch.values()) < store.read().count()
    )


def test_history_is_stored_with_all_policy_columns(spark, awkward_dir, tmp_path):
    paths = (table_path(awkward_dir, name) for name in ("policies", "policy_updates"))
    assert set(POLICIES) <= set(
        publish_version_history(spark, *paths, str(tmp_path)).columns
    )


@pytest.mark.parametrize(
    "job, fixed, streamed, expected",
    [
        (
            jobs.start_tract_summary_stream,
            [],
            "policies",
            sql.TRACT_SUMMARY_WITH_COUNTS,
        ),
        (jobs.start_cost_changes_stream, [], "policies", sql.FLORIDA_PAIRS),
        (jobs.start_release_counts_stream, [], "policy_updates", sql.RELEASE_COUNTS),
        (
            jobs.start_policy_updates_stream,
            ["policies"],
            "policy_updates",
            updates_sql.MERGED_POLICIES,
        ),
        (jobs.start_file_verification_stream, ["manifests"], "landed_files", verdicts),
        (jobs.follow_pages, [], "html_pages", page_log),
    ],
    ids=["summary", "pairs", "releases", "merge", "files", "pages"],
)
def test_stream_resumes_after_crash(
    spark, awkward_dir, tmp_path, stop_after, job, fixed, streamed, expected
):
    """Crash between writing a batch and committing it, then add more input files before restarting."""
    source = FileStreamSource(str(tmp_path / "in"), batch_bytes=1)
    rows = read_rows(awkward_dir, streamed)

    def write_part_and_run(part):
        write_table(tmp_path / "in" / f"{part}.parquet", streamed, rows[part::3])
        static_tables = (read_table(spark, awkward_dir, name) for name in fixed)
        return job(spark, *static_tables, source, str(tmp_path / "out")).result()

    assert not write_part_and_run(2).isEmpty()
    stop_after(1)
    with pytest.raises(StreamingQueryException):
        write_part_and_run(1)
    result = write_part_and_run(0).drop("reason")
    if callable(expected):
        assert_rows(result, expected(awkward_dir))
    else:
        assert_matches_sql(
            result.select(*run_sql(expected, awkward_dir).columns),
            expected,
            awkward_dir,
        )


def test_replayed_files_are_verified(spark, sample_dir):
    assert_rows(
        queries.stream_verify_landed_files(spark, sample_dir), verdicts(sample_dir)
    )


def test_replayed_pages_are_converted(spark, sample_dir):
    assert_rows(
        queries.stream_convert_html_pages(spark, sample_dir), page_log(sample_dir)
    )


def test_replay_runs_multiple_micro_batches_and_stores_all_cells(
    spark, awkward_dir, tmp_path
):
    source = replay(read_table(spark, awkward_dir, "html_pages"), str(tmp_path / "in"))
    job = jobs.follow_pages(spark, source, str(tmp_path / "out"))
    log = job.result().filter("cell_count > 0").select("source", "cell_count")
    assert (
        len(
            {
                json.loads(progress.json)["batchId"]
                for progress in job.query.recentProgress
            }
        )
        >= 3
    )
    assert_rows(
        AppendTable(spark, f"{tmp_path}/out/cells").read().groupBy("source").count(),
        log.collect(),
    )
