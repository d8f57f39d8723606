"""Streaming jobs. Each starts a query that updates an output table after every micro-batch.

Checkpoints are stored alongside the output and writes are keyed by batch ID, so a job restarted on the same folders
has exactly-once semantics. No watermark is set, so late data is never dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, to_date, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from floodrate import schemas
from floodrate.plans.changes.pairs import (
    TERM_COLUMNS,
    build_incremental_pairs,
    with_cost_changes,
)
from floodrate.plans.changes.terms import (
    BASE_YEAR,
    JOIN_KEY,
    LATER_YEARS,
    in_years,
    renewal_terms,
)
from floodrate.plans.cohorts import DEFAULT_STATE, rating_cohort
from floodrate.plans.landing.audit import (
    count_expected_checksums,
    summarize_checksum_results,
)
from floodrate.plans.landing.manifests import get_expected_checksums, parse_manifests
from floodrate.plans.pages.tables import (
    count_cells,
    explode_typed_bands,
    explode_typed_cells,
    extract_typed_tables,
)
from floodrate.plans.rates.summary import (
    TRACT_ZONE_KEYS,
    aggregate_rate_totals,
    summarize_totals,
)
from floodrate.plans.updates.stores import PolicyStore
from floodrate.sources.batches import BATCH_COLUMN, AppendTable, UpsertTable
from floodrate.sources.paths import join_path
from floodrate.streaming.arrivals import FileStreamSource
from floodrate.streaming.terms import TermStateStore
from floodrate.workspace import cached, reliable_checkpoint

# An update is late if it arrives more than this many hours after its release.
ON_TIME_HOURS = 24

PAIRS_SCHEMA = """propertyState string, censusTract string, originalNBDate date, base_id bigint, base_cost bigint,
    later_id bigint, policy_year int, later_cost bigint, cost_change bigint, ratio double"""
VERDICTS_SCHEMA = "filename string, entry_count bigint, ok_count bigint, mismatch_count bigint, verdict string"
PAGE_LOG_SCHEMA = """source string, status string, reason string, headers array<string>, column_types array<string>,
    cell_count bigint, null_cells bigint"""


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def start_tract_summary_stream(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str
) -> RunningJob:
    """Incrementally update ``tract_summary`` as policy files arrive.

    The streaming state is a few sums per group, and each micro-batch upserts only the groups that changed.
    """
    summary = summarize_totals(
        aggregate_rate_totals(rating_cohort(arrivals.read(spark, schemas.POLICIES)))
    )
    return _start_upsert_stream(
        arrivals, summary, TRACT_ZONE_KEYS, output_dir, "tract_summary"
    )


def start_release_counts_stream(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str
) -> RunningJob:
    """Track each release's completeness and lateness in ``release_counts``, deduplicating on ``update_id``."""
    updates = arrivals.read(spark, schemas.POLICY_UPDATES).select(
        "update_id",
        to_date("released_at").alias("release_date"),
        to_date("received_at").alias("received_date"),
        expr(f"received_at > released_at + INTERVAL {ON_TIME_HOURS} HOURS").alias(
            "late"
        ),
        "withdrawn",
        "policyCost",
    )
    group_keys = ["release_date", "received_date"]
    counts = (
        updates.dropDuplicates(["update_id"])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("update_count"),
            count_if("withdrawn").alias("withdrawn_count"),
            count_if("late").alias("late_count"),
            F.sum(zeroifnull("policyCost")).alias("total_cost"),
        )
    )
    return _start_upsert_stream(
        arrivals, counts, group_keys, output_dir, "release_counts"
    )


def start_policy_updates_stream(
    spark: SparkSession,
    policies: DataFrame,
    arrivals: FileStreamSource,
    output_dir: str,
) -> RunningJob:
    """Merge incoming updates into the policy table, which is initialized from ``policies`` on the first run."""
    store = PolicyStore(spark, output_dir)
    store.create(policies)
    stream = arrivals.read(spark, schemas.POLICY_UPDATES)
    return RunningJob(
        arrivals.start(stream, lambda batch_df, _: store.merge(batch_df), output_dir),
        store.read,
    )


def start_cost_changes_stream(
    spark: SparkSession,
    arrivals: FileStreamSource,
    output_dir: str,
    state: str = DEFAULT_STATE,
    years: Sequence[int] = LATER_YEARS,
) -> RunningJob:
    """Append each cost change pair for ``state`` to ``pairs`` once both of its policy terms have arrived.

    Terms are buffered in the ``terms`` table because a stream-stream join would hold all state for a key in one task.
    """
    terms = renewal_terms(arrivals.read(spark, schemas.POLICIES), [state]).filter(
        in_years([BASE_YEAR, *years])
    )
    stream = terms.select(*TERM_COLUMNS)
    term_store = TermStateStore(spark, join_path(output_dir, "terms"), stream.schema)
    pairs = AppendTable(spark, join_path(output_dir, "pairs"), PAIRS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_terms = term_store.add(batch_df, batch_id)
        matches = reliable_checkpoint(
            term_store.partners(new_terms, batch_id).join(
                new_terms, JOIN_KEY, "left_semi"
            )
        )
        pairs.append(
            with_cost_changes(build_incremental_pairs(new_terms, matches, years)),
            batch_id,
        )

    return RunningJob(
        arrivals.start(stream, process_batch, output_dir),
        lambda: pairs.read().drop(BATCH_COLUMN),
    )


def start_file_verification_stream(
    spark: SparkSession,
    manifests: DataFrame,
    arrivals: FileStreamSource,
    output_dir: str,
) -> RunningJob:
    """Verify each incoming file against the manifest checksums and append the result to ``verdicts``."""
    expected_checksums = reliable_checkpoint(
        count_expected_checksums(get_expected_checksums(parse_manifests(manifests)))
    )
    audit_log = AppendTable(spark, join_path(output_dir, "verdicts"), VERDICTS_SCHEMA)
    stream = arrivals.read(spark, schemas.LANDED_FILES)
    query = arrivals.start(
        stream,
        lambda batch_df, batch_id: audit_log.append(
            summarize_checksum_results(expected_checksums, batch_df), batch_id
        ),
        output_dir,
    )
    return RunningJob(query, lambda: audit_log.read().drop(BATCH_COLUMN))


def follow_pages(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str
) -> RunningJob:
    """Parse incoming HTML pages, appending cleaned table cells to ``cells`` and each page's status to ``page_log``."""
    cells = AppendTable(spark, join_path(output_dir, "cells"))
    page_log = AppendTable(spark, join_path(output_dir, "page_log"), PAGE_LOG_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(extract_typed_tables(batch_df)) as tables:
            cells.append(explode_typed_cells(explode_typed_bands(tables)), batch_id)
            page_log.append(count_cells(tables), batch_id)

    query = arrivals.start(
        arrivals.read(spark, schemas.HTML_PAGES), process_batch, output_dir
    )
    return RunningJob(query, lambda: page_log.read().drop(BATCH_COLUMN))


def _start_upsert_stream(
    arrivals: FileStreamSource,
    aggregates: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    table_name: str,
) -> RunningJob:
    table = UpsertTable(
        aggregates.sparkSession,
        join_path(output_dir, table_name),
        keys,
        schema=aggregates.schema,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= table.next_batch():
            table.upsert(batch_df, batch_id)
        else:
            # This replayed batch is already written, but it must still be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()

    return RunningJob(
        arrivals.start(aggregates, upsert_batch, output_dir, mode="update"), table.read
    )
