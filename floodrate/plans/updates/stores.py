"""Stored tables that are maintained incrementally from batches of updates.

Withdrawn records are kept as tombstones, so that a late-arriving older update cannot restore them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from floodrate.plans.rates.summary import (
    TOTAL_COLUMNS,
    TRACT_ZONE_KEYS,
    aggregate_rate_totals,
    summarize_totals,
)
from floodrate.plans.updates.contributions import (
    compute_contributions,
    to_signed_deltas,
)
from floodrate.plans.updates.versions import (
    RELEASE_ORDER,
    get_active_records,
    policies_to_versions,
    updates_to_versions,
    get_latest_versions,
)
from floodrate.sources.batches import AppendTable, UpsertTable
from floodrate.sources.paths import join_path


class PolicyStore:
    """The policy table stored at ``path``. A merge writes only the affected records and commits atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = UpsertTable(
            spark, join_path(path, "policies"), ["id"], RELEASE_ORDER, bucketed=True
        )
        self.quarantine = AppendTable(spark, join_path(path, "updates_without_id"))

    def create(self, policies: DataFrame) -> None:
        """Initialize the table with the original records. No-op if already initialized."""
        self._versions.upsert(policies_to_versions(policies), batch=0)

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates and quarantine those without an id. Idempotent and independent of arrival order."""
        batch = self._versions.next_batch()
        without_id = updates.filter(col("id").isNull()).dropDuplicates(["update_id"])
        if earlier_batches := [
            number for number in self.quarantine.batches() if number < batch
        ]:
            without_id = without_id.join(
                self.quarantine.read(earlier_batches), "update_id", "left_anti"
            )
        self.quarantine.append(without_id, batch, replace=True)
        self._versions.upsert(get_latest_versions(updates_to_versions(updates)), batch)

    def read(self) -> DataFrame:
        """Return the active records, each with its ``last_update_id``."""
        return get_active_records(self._versions.read())


class Ledger(UpsertTable):
    """Tracks each record's latest (``contributes``) and previous (``replaces``) contribution to a stored result."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["id"])

    def open(self, initial_versions: DataFrame) -> None:
        """Write the original records with a non-null contribution as batch 0. No-op if already initialized."""
        contributing = initial_versions.filter("contributes is not null")
        self.upsert(
            contributing.withColumn("replaces", when(lit(False), col("contributes"))),
            batch=0,
        )

    def enter(self, versions: DataFrame) -> None:
        """Upsert each record's latest version as the next batch, if it is newer than the stored version."""
        existing = self.read(only=versions).select(
            "id",
            struct(*RELEASE_ORDER).alias("known_release"),
            col("contributes").alias("replaces"),
        )
        is_newer = isnull("known_release") | (
            struct(*RELEASE_ORDER) > col("known_release")
        )
        self.upsert(
            get_latest_versions(versions)
            .join(existing, "id", "left")
            .filter(is_newer)
            .drop("known_release")
        )


class TractSummaryStore:
    """The tract rate summary stored at ``path``, refreshed incrementally without rescanning the policy table.

    Stores each group's exact totals and a narrow ledger of every record's contribution to them. A batch is first
    written to the ledger, together with the contributions that it replaces, and the deltas are then applied to the
    affected groups under the same batch number. If a run is interrupted in between, the next run completes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = Ledger(spark, join_path(path, "ledger"))
        self._totals = UpsertTable(spark, join_path(path, "totals"), TRACT_ZONE_KEYS)

    def create(self, policies: DataFrame) -> None:
        """Initialize the summary from the original records. No-op if already initialized."""
        self._ledger.open(compute_contributions(policies_to_versions(policies)))
        self._totals.upsert(
            aggregate_rate_totals(self._ledger.read().select("contributes.*")), batch=0
        )

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates. Updates no newer than the ledger's version, including replays, are ignored."""
        self._post()
        self._ledger.enter(compute_contributions(updates_to_versions(updates)))
        self._post()

    def read(self) -> DataFrame:
        """Return the current summary, excluding groups with no remaining policies."""
        return summarize_totals(self._totals.read())

    def _post(self) -> None:
        for batch in range(self._totals.next_batch(), self._ledger.next_batch()):
            deltas = to_signed_deltas(self._ledger.changes.read([batch]))
            delta_totals = aggregate_rate_totals(deltas, weight="sign")
            old_totals = self._totals.read(only=deltas)
            sums = (
                F.sum(name).cast(old_totals.schema[name].dataType).alias(name)
                for name in TOTAL_COLUMNS
            )
            self._totals.upsert(
                old_totals.unionByName(delta_totals)
                .groupBy(*TRACT_ZONE_KEYS)
                .agg(*sums),
                batch,
            )
