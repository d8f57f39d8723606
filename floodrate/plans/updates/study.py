"""The stored cost change study, restated incrementally as corrections and withdrawals arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from floodrate.functions.costs import capped_ratio
from floodrate.functions.dates import policy_year
from floodrate.plans.changes.distribution import change_histograms
from floodrate.plans.changes.pairing import Pairing
from floodrate.plans.changes.pairs import (
    build_incremental_pairs,
    build_term_pairs,
    with_cost_changes,
)
from floodrate.plans.changes.terms import JOIN_KEY, KEY
from floodrate.plans.cohorts import all_of, renewal_rules
from floodrate.plans.updates.stores import Ledger
from floodrate.plans.updates.versions import (
    RELEASE_ORDER,
    policies_to_versions,
    updates_to_versions,
)
from floodrate.sources.batches import BATCH_COLUMN, AppendTable
from floodrate.sources.paths import join_path
from floodrate.workspace import reliable_checkpoint

PAIR_ID_COLUMNS = ["base_id", "later_id", "propertyState", "policy_year"]


class CostChangeStudy:
    """The national pairs and their histograms, stored at ``path`` in numbered editions.

    Edition 0 contains all pairs. Later editions append only deltas for the changed terms: the old pairs with ``sign``
    -1 and the new pairs with ``sign`` 1. The histograms are written last and commit the edition, so an interrupted run
    leaves the previous edition readable, and the next run completes the pending one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._terms = Ledger(spark, join_path(path, "terms"))
        self._pairs = AppendTable(spark, join_path(path, "pairs"))
        self._histograms = AppendTable(spark, join_path(path, "change_histograms"))

    def create(self, policies: DataFrame) -> None:
        """Initialize the study from the original records. No-op if already initialized."""
        self._terms.open(_compute_term_contributions(policies_to_versions(policies)))
        self._publish()

    def apply(self, updates: DataFrame) -> None:
        """Publish a new edition from a batch of updates, ignoring any that were already applied or superseded."""
        self._publish()
        self._terms.enter(_compute_term_contributions(updates_to_versions(updates)))
        self._publish()

    def histograms(self) -> DataFrame:
        """Return each state's cost change histograms from the latest edition."""
        return self._histograms.read(self._histograms.batches()[-1:]).drop(BATCH_COLUMN)

    def pairs(self) -> DataFrame:
        """Return the pairs as of the latest edition."""
        deltas = self._pairs.read(self._histograms.batches()).drop(BATCH_COLUMN)
        return with_cost_changes(_net_deltas(deltas).drop("sign"))

    def restatements(self, since: int = 0) -> DataFrame:
        """Return the pairs that differ between edition ``since`` and the latest, with their old and new costs."""
        deltas = self._pairs.read(self._histograms.batches()).filter(
            col(BATCH_COLUMN) > since
        )
        costs = struct("base_cost", "later_cost")
        net_deltas = _net_deltas(
            deltas.select(*PAIR_ID_COLUMNS, "base_cost", "later_cost", "sign")
        )
        pair_costs = net_deltas.groupBy(*PAIR_ID_COLUMNS).agg(
            F.max(when(col("sign") < 0, costs)).alias("old"),
            F.max(when(col("sign") > 0, costs)).alias("new"),
        )
        change_type = (
            when(isnull("old"), "added")
            .when(isnull("new"), "removed")
            .otherwise("revised")
        )
        return pair_costs.select(
            *PAIR_ID_COLUMNS,
            change_type.alias("change"),
            *_cost_columns("old"),
            *_cost_columns("new"),
        )

    def _publish(self) -> None:
        edition = self._terms.next_batch() - 1
        if edition in self._histograms.batches():
            return
        current_terms = _extract_terms(self._terms.read(), "contributes")
        if edition == 0:
            deltas = build_term_pairs(current_terms).withColumn("sign", lit(1))
        else:
            changes = self._terms.changes.read([edition]).filter(
                "not contributes <=> replaces"
            )
            old = _extract_terms(changes, "replaces")
            new = _extract_terms(changes, "contributes")
            unchanged = reliable_checkpoint(
                current_terms.join(old.union(new), JOIN_KEY, "left_semi").join(
                    changes, "id", "left_anti"
                )
            )
            signed_pairs = (
                build_incremental_pairs(terms, unchanged).withColumn("sign", lit(sign))
                for terms, sign in ((old, -1), (new, 1))
            )
            deltas = DataFrame.union(*signed_pairs)
        self._pairs.append(deltas, edition)
        self._histograms.append(change_histograms(Pairing(current_terms)), edition)


def _compute_term_contributions(versions: DataFrame) -> DataFrame:
    """Return each version with its term in ``contributes``, or null if withdrawn or outside the renewal cohort."""
    year = policy_year(col("policyEffectiveDate")).cast("int").alias("policy_year")
    in_cohort = all_of([~col("withdrawn"), *renewal_rules().values()])
    term = when(in_cohort, struct(*KEY, "policyEffectiveDate", year, "policyCost"))
    return versions.select("id", *RELEASE_ORDER, term.alias("contributes"))


def _extract_terms(ledger_rows: DataFrame, column: str) -> DataFrame:
    return ledger_rows.filter(col(column).isNotNull()).select("id", f"{column}.*")


def _net_deltas(deltas: DataFrame) -> DataFrame:
    """Sum ``sign`` over otherwise identical rows and drop those that net to zero."""
    return (
        deltas.groupBy(*deltas.drop("sign").columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def _cost_columns(side: str) -> list[Column]:
    base_cost = col(f"{side}.base_cost")
    later_cost = col(f"{side}.later_cost")
    metrics = {
        "base_cost": base_cost,
        "later_cost": later_cost,
        "ratio": capped_ratio(base_cost, later_cost),
    }
    return [metric.alias(f"{side}_{name}") for name, metric in metrics.items()]
